"""Compacting a merge-on-read table keeps its current rows."""

import os
import tempfile

from pyspark.sql import types as T

from tickertone.streaming.tables import compact_upsert_table, read_upsert_table, write_batch

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_compaction_keeps_current_rows(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="compact-"), "table")
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0, folder)
    write_batch(spark.createDataFrame([("a", 2)], SCHEMA), 1, folder)
    write_batch(spark.createDataFrame([("c", 3)], SCHEMA), 2, folder)
    before = sorted(tuple(r) for r in read_upsert_table(spark, folder, ["k"], SCHEMA).collect())
    compact_upsert_table(spark, folder, ["k"], SCHEMA, up_to_batch=1)
    after = sorted(tuple(r) for r in read_upsert_table(spark, folder, ["k"], SCHEMA).collect())
    assert before == after == [("a", 2), ("b", 1), ("c", 3)]
