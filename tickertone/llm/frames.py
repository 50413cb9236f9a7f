"""Small helpers shared by the corpus operators: names, stored tables, word counts."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.session import shared_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# Tables of up to this many rows are broadcast, after counting them; larger ones are shuffled.
BROADCAST_ROWS = 200_000

# Whether Spark drops a query's shuffle files when the query ends.
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def packed(df: DataFrame, **values: Column) -> DataFrame:
    """Every row as one struct ``row`` beside the working columns ``values``, so no names can clash."""
    return df.select(F.struct(*[F.col(f"`{name}`") for name in df.columns]).alias("row"), *[v.alias(k) for k, v in values.items()])


def unpacked(df: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The packed rows' ``columns`` plus ``results``; a result replaces an input column of its name."""
    names = {name.lower() for name in results}
    kept = [F.col("row")[name].alias(name) for name in columns if name.lower() not in names]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])


def stored(df: DataFrame, release: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    The work behind it then runs once, its lineage ends there, and a lost
    executor costs nothing but its running tasks.  With ``release`` Spark drops
    the shuffle files of that work at once, not when the driver next happens to
    collect its garbage.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    usual = spark.conf.get(RELEASE, "false")
    spark.conf.set(RELEASE, "true" if release else usual)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(RELEASE, usual)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if counting proves it small, else leave it to a shuffle join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def same(left: DataFrame, right: DataFrame, pairs: dict[str, str]) -> Column:
    """Join condition that also matches nulls with nulls."""
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in pairs.items()])


def without(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in the column ``id`` of ``dropped``; texts stay where they are.

    Nulls match nulls.  Ids may repeat or be null, so a key made of the id alone
    can drop more rows than were meant.
    """
    dropped = small(stored(dropped.select(F.col("id").alias("dropped_id")).distinct()))
    rows = packed(docs, id=key)
    return unpacked(rows.join(dropped, same(rows, dropped, {"id": "dropped_id"}), "left_anti"), docs.columns)


def words_in(text: Column) -> Column:
    """Number of words; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
