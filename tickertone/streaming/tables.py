"""Stream sources and keyed upsert tables kept as merge-on-read Parquet.

Each micro-batch writes the rows it changed into its own ``_batch=<id>``
partition with dynamic partition overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it.  Readers take, per
key, the row of the highest batch: the current value.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


def stream_source(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet stream of the files landing at ``path`` (a folder, or one file).

    Files are taken oldest first, so rows arrive in landing order.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        # A one-file glob: the stream source needs a folder as its base path.
        return reader.option("basePath", folder).parquet(os.path.join(folder, name[:-1] + "[" + name[-1] + "]"))
    return reader.parquet(path)


def write_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write one micro-batch's rows into its own partition (replaced on replay)."""
    (
        batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(table_dir)
    )


def table_exists(spark: SparkSession, table_dir: str) -> bool:
    """Whether anything was written yet; a damaged or unreachable table raises an error instead."""
    try:
        spark.read.parquet(table_dir).schema
        return True
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def read_upsert_table(
    spark: SparkSession, table_dir: str, keys: Sequence[str], schema: T.StructType, before_batch: int | None = None
) -> DataFrame:
    """Current row per key of a merge-on-read table (empty when nothing was written yet).

    With ``before_batch`` only earlier batches count (partition pruning on the batch column).
    """
    if not table_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(table_dir)
    if before_batch is not None:
        rows = rows.where(F.col(BATCH) < F.lit(before_batch))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*[f.name for f in schema.fields])


def read_append_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows of an append-only batch-partitioned table."""
    if not table_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_dir).select(*[f.name for f in schema.fields])


def compact_upsert_table(
    spark: SparkSession, table_dir: str, keys: Sequence[str], schema: T.StructType, up_to_batch: int
) -> None:
    """Fold every batch partition up to ``up_to_batch`` into that one partition.

    Readers see the same current rows before and after (the folded rows keep
    the highest batch id), but scan one partition instead of many.  Run it
    between micro-batches; the older partitions are then removed by the
    table's owner, since the latest partition already holds their rows.
    """
    current = read_upsert_table(spark, table_dir, keys, schema, before_batch=up_to_batch + 1)
    staged = os.path.join(table_dir, f"_compacted_{up_to_batch}")
    current.write.mode("overwrite").parquet(staged)
    write_batch(spark.read.parquet(staged), up_to_batch, table_dir)
