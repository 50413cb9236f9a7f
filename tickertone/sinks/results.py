"""Save run results as JSON records and CSV summaries keyed by run id.

Layout under an output directory:

    results/run_id=<id>/part-*.json            every ticker result with details
    summary/run_id=<id>/part-*.csv             ranked summary with a header
    tickers/run_id=<id>/symbol=<T>/part-*.json one ticker's result

Each run id is its own partition directory.  Saving one run replaces its whole
directory, also when the run has no rows; saving a batch of runs replaces the
directories of the runs in it, and nothing else.  Null
fields are left out of JSON records and non-ASCII text is written as is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.schemas import SUMMARY, TICKER_RESULT

RESULT_FIELDS = [f.name for f in TICKER_RESULT.fields]
SUMMARY_FIELDS = [f.name for f in SUMMARY.fields]


def _write(df: DataFrame, out_dir: str, kind: str, run_id: str | None, partition_cols: tuple[str, ...] = ()) -> None:
    """Write JSON records of one run (``run_id`` given) or of those in the ``run_id`` column."""
    path = os.path.join(out_dir, kind)
    if run_id is not None:
        df, path, mode = df.drop("run_id"), os.path.join(path, f"run_id={run_id}"), "static"
    else:
        partition_cols, mode = ("run_id", *partition_cols), "dynamic"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer = writer.option("ignoreNullFields", True).option("encoding", "UTF-8")
    (writer.partitionBy(*partition_cols) if partition_cols else writer).json(path)


def write_results_json(results: DataFrame, out_dir: str, run_id: str | None = None) -> None:
    """Write ticker results as JSON records under their run id.

    ``results`` either carries a ``run_id`` column or ``run_id`` is given.
    """
    if run_id is not None:
        results = results.withColumn("run_id", F.lit(str(run_id)))
    _write(results.select(*RESULT_FIELDS, "run_id"), out_dir, "results", run_id)


def write_ticker_json(results: DataFrame, out_dir: str, run_id: str | None = None) -> None:
    """Write one JSON record per ticker under its symbol ('UNKNOWN' if null) and run id."""
    if run_id is not None:
        results = results.withColumn("run_id", F.lit(str(run_id)))
    keyed = results.select(*RESULT_FIELDS, "run_id", F.coalesce("ticker", F.lit("UNKNOWN")).alias("symbol"))
    _write(keyed, out_dir, "tickers", run_id, ("symbol",))


def write_summary_csv(ranked: DataFrame, out_dir: str, run_id: str | None = None) -> None:
    """Write ranked summaries as CSV with a header, rows in rank order, under their run id."""
    path = os.path.join(out_dir, "summary")
    if run_id is not None:
        one = ranked.repartition(1).sortWithinPartitions("rank").select(*SUMMARY_FIELDS)
        one.write.mode("overwrite").option("header", True).csv(os.path.join(path, f"run_id={run_id}"))
        return
    by_run = ranked.repartition("run_id").sortWithinPartitions("run_id", "rank").select(*SUMMARY_FIELDS, "run_id")
    writer = by_run.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
    writer.partitionBy("run_id").csv(path)


_RUN_ID = T.StructField("run_id", T.StringType())


def read_results_json(spark: SparkSession, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Saved ticker results with the declared result schema (fields left out read as null)."""
    schema = T.StructType([*TICKER_RESULT.fields, _RUN_ID])
    df = spark.read.schema(schema).json(os.path.join(out_dir, "results"))
    if run_id is not None:
        df = df.where(F.col("run_id") == F.lit(str(run_id)))
    return df.select("run_id", *RESULT_FIELDS)


def read_ticker_json(spark: SparkSession, out_dir: str, run_id: str | None = None) -> DataFrame:
    schema = T.StructType([*TICKER_RESULT.fields, _RUN_ID, T.StructField("symbol", T.StringType())])
    df = spark.read.schema(schema).json(os.path.join(out_dir, "tickers"))
    if run_id is not None:
        df = df.where(F.col("run_id") == F.lit(str(run_id)))
    return df.select("run_id", *RESULT_FIELDS)


def read_summary_csv(spark: SparkSession, out_dir: str, run_id: str | None = None) -> DataFrame:
    schema = T.StructType([*SUMMARY.fields, _RUN_ID])
    df = spark.read.schema(schema).option("header", True).csv(os.path.join(out_dir, "summary"))
    if run_id is not None:
        df = df.where(F.col("run_id") == F.lit(str(run_id)))
    return df.select("run_id", *SUMMARY_FIELDS)


def saved_result_articles(saved: DataFrame) -> DataFrame:
    """Flatten saved ticker results to one row per scored article.

    Columns: run_id, ticker, number, sentiment, score, confidence, reason,
    title, source, published_utc.
    """
    exploded = saved.where(F.size("details") > 0).select(
        "run_id", "ticker", F.posexplode("details").alias("pos", "d")
    )
    return exploded.select(
        "run_id",
        "ticker",
        (F.col("pos") + 1).cast("int").alias("number"),
        *[F.col(f"d.{c}").alias(c) for c in ("sentiment", "score", "confidence", "reason", "title", "source", "published_utc")],
    )


def save_run(results: DataFrame, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Save runs' results (JSON) and ranked summaries (CSV) under their run ids.

    The results are computed once and kept (memory, then disk) while both
    files are written.  Returns the saved summaries read back: with ``run_id``
    that run's rows (rank and the eight summary columns), else every saved
    run's rows with run_id first.
    """
    from pyspark import StorageLevel

    from tickertone.operators.reports import summary_table, with_rank

    spark = results.sparkSession
    if run_id is not None:
        results = results.withColumn("run_id", F.lit(str(run_id)))
    results = results.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_results_json(results, out_dir, run_id)
        ranked = with_rank(summary_table(results, keys=("run_id",)), keys=("run_id",))
        write_summary_csv(ranked, out_dir, run_id)
    finally:
        results.unpersist()
    summary = read_summary_csv(spark, out_dir, run_id)
    reranked = with_rank(summary, keys=("run_id",))
    columns = ["rank", *SUMMARY_FIELDS]
    return reranked.select(*columns) if run_id is not None else reranked.select("run_id", *columns)
