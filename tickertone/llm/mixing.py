"""Mix sources to target shares of words by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.frames import packed, same, small, stored, unpacked, words_in

# Documents per draw group: a source's cut falls into one group, which alone is ordered row by row.
GROUP_ROWS = 1_000


def _fill_level(df: DataFrame, within: list[str], total: str, cap: str, slope: str) -> DataFrame:
    """Add ``level``, the factor at which the sum of min(cap, level * slope) reaches ``total``.

    Entries reach their caps in the order of cap / slope.  Capping the first few
    and sharing the rest of the total among the others never gives a higher
    level than the true one, and gives exactly that for the right few.
    """
    w = Window.partitionBy(*within).orderBy(F.try_divide(F.col(cap), F.col(slope)).asc_nulls_first(), cap, slope)
    before, after = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(0, Window.unboundedFollowing)
    left = F.col(total) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    tried = df.withColumn("tried", F.try_divide(left, F.sum(slope).over(after)))
    return tried.withColumn("level", F.max("tried").over(Window.partitionBy(*within))).drop("tried")


def source_targets(sizes: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``share`` and ``source_size``.

    All sources together keep their present size; each gets its share of it, at
    most ``max_repeats`` times its own size, and what the capped ones cannot
    take is shared among the others in the same proportions.
    """
    whole = sizes.select(
        "*",
        F.sum("source_size").over(Window.partitionBy(F.lit(0))).cast("double").alias("total"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("most"),
        F.lit(0).alias("everything"),
    )
    level = _fill_level(whole, ["everything"], "total", "most", "share")
    target = F.least("most", F.coalesce(F.col("level") * F.col("share"), F.col("most")))
    return level.select("source", "source_size", target.alias("target"))


def _class_chances(classes: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Certain copies and remaining fraction for each source and favour class."""
    joined = classes.join(targets, same(classes, targets, {"source": "target_source"})).select(
        "source", "favour", "words", "n", "source_size", "target",
        (F.col("words") * F.lit(float(max_repeats))).alias("most"),
        (F.col("words") * F.col("favour")).alias("slope"),
    )
    each, most = Window.partitionBy("source"), F.lit(float(max_repeats))
    expected = F.when(F.col("source_size") == 0, 0.0).otherwise(
        F.least(most, F.coalesce(F.col("level") * F.col("favour"), most))
    )
    chances = (
        _fill_level(joined, ["source"], "target", "most", "slope")
        .withColumn("expected", expected)
        .withColumn("certain", F.floor("expected"))
        .withColumn("fraction", F.col("expected") - F.col("certain"))
    )
    undecided = F.when(F.col("fraction") > 0, F.col("n"))
    usual = F.try_divide(F.sum(F.col("fraction") * F.col("n")).over(each), F.sum(undecided).over(each))
    return chances.select(
        F.col("source").alias("class_source"), F.col("favour").alias("class_favour"),
        "source_size", "target", "certain", "fraction",
        (F.col("target") - F.sum(F.col("certain") * F.col("words")).over(each)).alias("open_words"),
        (usual / (1 - usual)).alias("usual_odds"),
        F.ceil(F.sum("n").over(each) / GROUP_ROWS).alias("groups"),
    )


def _ranked(rows: DataFrame, chances: DataFrame, seed: int) -> DataFrame:
    """Add each row's chances, its ``rank`` in the draw and the ``group`` of ranks it falls in.

    The rank is the ratio of random to inclusion odds; groups cut its range into
    slices that hold about ``GROUP_ROWS`` documents each.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    odds = F.col("fraction") / (1 - F.col("fraction"))
    scaled = F.col("rank") * F.col("usual_odds")
    return (
        rows.join(chances, same(rows, chances, {"source": "class_source", "favour": "class_favour"}))
        .withColumn("uniform", uniform)
        .withColumn("rank", F.when(F.col("fraction") > 0, F.col("uniform") / (1 - F.col("uniform")) / odds))
        .withColumn("group", F.floor(scaled / (1 + scaled) * F.col("groups")))
    )


def _cuts(drawn: DataFrame) -> DataFrame:
    """Per source, the group in which its open words run out and the words left on entering it."""
    sums = drawn.groupBy("source", "open_words", "group").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("group"))
    before = F.col("upto") - F.col("words")
    return (
        sums.withColumn("upto", upto)
        .where((F.col("upto") > F.col("open_words")) & (before <= F.col("open_words")))
        .select(F.col("source").alias("cut_source"), F.col("group").alias("cut"), (F.col("open_words") - before).alias("left"))
    )


def _taken_at_cut(drawn: DataFrame, cuts: DataFrame) -> DataFrame:
    """Documents of the cut groups that still fit, in rank order."""
    at_cut = drawn.join(cuts, same(drawn, cuts, {"source": "cut_source"})).where("group = cut")
    units = at_cut.groupBy("source", "left", "rank", "id", "size").agg(F.count("*").alias("rows"))
    ordered = units.groupBy("source", "left").agg(
        F.array_sort(F.collect_list(F.struct("rank", "id", "size", (F.col("size") * F.col("rows")).alias("words")))).alias("units")
    )
    start = F.struct(F.col("left").alias("left"), F.slice("units", 1, 0).alias("taken"))
    taken = F.aggregate(
        "units", start,
        lambda state, unit: F.when(
            unit["words"] <= state["left"],
            F.struct((state["left"] - unit["words"]).alias("left"), F.concat(state["taken"], F.array(unit)).alias("taken")),
        ).otherwise(state),
    )["taken"]
    return ordered.select("source", F.explode(taken).alias("unit")).select(
        F.col("source").alias("taken_source"), F.col("unit.id").alias("taken_id"), F.col("unit.size").alias("taken_size"), F.lit(1).alias("fits")
    )


def mix_sources(
    docs: DataFrame,
    shares: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    favour: Callable[[Column], Column] = lambda size: F.lit(1.0),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """Decide how often the mix takes each document so that sources meet their target sizes.

    ``shares`` has one row per source (``source``, null included, and a positive
    double ``share``); sources without a row are left out.  A document's
    expected copies are proportional to ``favour`` of its word count (positive,
    with few distinct values) and at most ``max_repeats``.  Their whole part is
    taken for certain.  For the rest, documents are ranked by the odds of a
    random number divided by the odds of their fraction, and taken in that order
    until the source's open words are used up; at the cut, documents too long
    for what is left are passed over.

    Returns every document of the shared sources with its columns plus ``size``,
    ``source_size``, ``target`` and ``copies`` (input columns of these names are
    replaced).  The random numbers are hashes of id and ``seed``, so reruns
    agree.  A null text has size 0; a source without any words gets no copies;
    repeated rows (same id, source and size) share one decision; an empty table
    gives no rows.
    """
    size = words_in(F.col(text_col))
    thin = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")))
    thin = thin.withColumn("favour", favour(F.col("size")).cast("double"))
    classes = stored(thin.groupBy("source", "favour").agg(F.sum("size").alias("words"), F.count("*").alias("n")))
    sizes = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    wanted = shares.select(F.col("source").alias("shared_source"), F.col("share").cast("double").alias("share"))
    targets = source_targets(sizes.join(wanted, same(sizes, wanted, {"source": "shared_source"})), max_repeats)
    chances = small(stored(_class_chances(classes, targets.withColumnRenamed("source", "target_source"), max_repeats)))
    drawn = _ranked(thin, chances, seed).where("fraction > 0")
    cuts = small(stored(_cuts(drawn)))
    taken = small(stored(_taken_at_cut(drawn, cuts)))

    rows = packed(docs, id=F.col(id_col), source=F.col(source_col), size=size)
    rows = _ranked(rows.withColumn("favour", favour(F.col("size")).cast("double")), chances, seed)
    rows = rows.join(cuts, same(rows, cuts, {"source": "cut_source"}), "left")
    rows = rows.join(taken, same(rows, taken, {"source": "taken_source", "id": "taken_id", "size": "taken_size"}), "left")
    drawn_copy = F.col("cut").isNull() | (F.col("group") < F.col("cut")) | F.col("fits").isNotNull()
    copies = F.col("certain") + F.when((F.col("fraction") > 0) & drawn_copy, 1).otherwise(0)
    return unpacked(
        rows, docs.columns, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"), copies=copies.cast("long")
    )


def repeat_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document's ``columns`` as many times as it was taken."""
    names = [F.col(f"`{name}`") for name in columns]
    repeated = mixed.where("copies > 0").select(F.struct(*names).alias("row"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return unpacked(repeated, columns)


def cyclic_shares(docs: DataFrame, source_col: str = "source", cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Shares that repeat ``cycle`` over the sources in code-point order, null last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    steps = F.array(*[F.lit(float(step)) for step in cycle])
    return sources.select("source", F.element_at(steps, (F.pmod(place - 1, F.lit(len(cycle))) + 1).cast("int")).alias("share"))
