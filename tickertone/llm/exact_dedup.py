"""Find documents with equal text by splitting them on successive bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import SPACE, packed, small, stored, unpacked

# Bytes compared in the first split, and how much wider each later one is.
FIRST_BYTES = 64
WIDENING = 4


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def _digit(text: Column, start: int, width: int) -> Column:
    return F.substring(text.cast("binary"), start + 1, width)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose normalised texts are equal and keep the smallest id of each group.

    Documents are split like the digits of a number, from the front: first on
    their leading bytes, then every group of several on the bytes after those,
    ever wider, until a group is down to one document or its text has ended.
    Only documents that still share all bytes so far take part in the next
    split, so a text is read just as far as another one matches it, and equality
    never rests on a digest.

    Returns every row with its columns plus ``keep_id`` (id of the row that
    stays), ``group_size`` and ``kept`` (input columns of these names are
    replaced).  Null texts equal empty ones.  Of rows that also share the
    smallest id exactly one is kept; null ids come after all others.  An empty
    table gives no rows.
    """
    lead = _digit(normalised(F.col(text_col)), 0, FIRST_BYTES)
    shared = docs.select(lead.alias("lead")).groupBy("lead").agg(F.count("*").alias("n")).where("n > 1")
    shared = small(stored(shared.select("lead")))
    rows = packed(docs, id=F.col(id_col), text=normalised(F.col(text_col)), lead=lead)

    single = unpacked(
        rows.join(shared, "lead", "left_anti"), docs.columns,
        keep_id=F.col("id"), group_size=F.lit(1).cast("long"), kept=F.lit(True),
    )
    # Places rise with the id, so the smallest place of a group marks the row that stays.
    several = stored(
        rows.join(shared, "lead", "left_semi").orderBy(F.col("id").asc_nulls_last())
        .withColumn("place", F.monotonically_increasing_id())
    )
    first = several.groupBy("lead").agg(F.min("place").alias("branch"))
    open_rows = stored(several.join(first, "lead").select("place", "id", "branch", "text"))
    ended, start, width = [], 0, FIRST_BYTES
    while not open_rows.isEmpty():
        digits = open_rows.withColumn("digit", _digit(F.col("text"), start, width))
        counts = digits.groupBy("branch", "digit").agg(
            F.min("place").alias("next_branch"), F.min("id").alias("keep_id"), F.count("*").alias("n")
        )
        split = stored(
            digits.join(counts, ["branch", "digit"]).select(
                "place", "id", F.col("next_branch").alias("branch"), "keep_id", "n",
                ((F.col("n") == 1) | (F.length("digit") < width)).alias("done"),
                F.when((F.col("n") > 1) & (F.length("digit") == width), F.col("text")).alias("text"),
            )
        )
        ended.append(split.where("done").select("place", F.col("branch").alias("keep_place"), "keep_id", "n"))
        open_rows = split.where("not done").select("place", "id", "branch", "text")
        start, width = start + width, width * WIDENING
    if not ended:
        return single
    groups = ended[0]
    for part in ended[1:]:
        groups = groups.union(part)
    grouped = unpacked(
        several.join(groups, "place"), docs.columns,
        keep_id=F.col("keep_id"), group_size=F.col("n"), kept=F.col("place") == F.col("keep_place"),
    )
    return single.union(grouped)
