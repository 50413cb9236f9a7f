"""The current-articles snapshot: a table keyed by article id, partitioned by publication day.

Loads of feed deliveries are merged into it in any batches and order.  Layout
under its folder:

    articles/published_day=<day>/  one row per article, its latest delivery
    deliveries/                    id, time and publication day of every delivery merged
    staged/, steps/                the merge under way, and which steps are done

A merge rewrites only the days its articles leave or enter.  It is first staged
whole; if it stops later, the next merge finishes it.  One merge runs at a time,
and reading the table never writes it.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.functions.timeparse import parse_published, utc_date
from tickertone.operators.feed import FEED_COLUMNS, merge_feed_articles
from tickertone.schemas import CURRENT_ARTICLES

PUBLISHED_DAY = "published_day"
DELIVERY = ["article_id", "received_ts"]

_DAY = T.StructField(PUBLISHED_DAY, T.DateType())
_SCHEMAS = {
    "articles": T.StructType([*CURRENT_ARTICLES.fields, _DAY]),
    "deliveries": T.StructType([*[CURRENT_ARTICLES[name] for name in DELIVERY], _DAY]),
    "steps": T.StructType([T.StructField("merge", T.StringType()), T.StructField("step", T.StringType())]),
}


def _read(spark: SparkSession, path: str, *table: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[table[-1]]).parquet(os.path.join(path, *table))


def _record(spark: SparkSession, path: str, merge: str, step: str) -> None:
    row = spark.createDataFrame([(merge, step)], _SCHEMAS["steps"]).coalesce(1)
    row.write.mode("append").parquet(os.path.join(path, "steps"))


def _with_day(feed: DataFrame) -> DataFrame:
    return feed.withColumn(PUBLISHED_DAY, utc_date(parse_published(F.col("published_utc"))))


def _publish(spark: SparkSession, path: str, merge: str) -> None:
    """Replace the staged merge's days in the table; doing it again changes nothing."""
    # Ranges of day and id: few folders per task, and a day with much of the news is split.
    rows = _read(spark, path, "staged", "articles").repartitionByRange(PUBLISHED_DAY, "article_id")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PUBLISHED_DAY).parquet(os.path.join(path, "articles"))
    _read(spark, path, "staged", "deliveries").write.mode("append").parquet(os.path.join(path, "deliveries"))
    _record(spark, path, merge, "published")


def finish_merge(spark: SparkSession, path: str) -> None:
    """Publish a merge that was staged but stopped before its end."""
    steps = _read(spark, path, "steps")
    published = steps.where("step = 'published'")
    for row in steps.where("step = 'staged'").join(published, "merge", "left_anti").distinct().collect():
        _publish(spark, path, row["merge"])


def stage_merge(feed: DataFrame, path: str) -> str | None:
    """Write what merging ``feed`` changes beside the table; returns the merge's id, None if nothing is new."""
    spark = feed.sparkSession
    known = _read(spark, path, "deliveries")
    thin = _with_day(feed.select(*DELIVERY, "published_utc")).drop("published_utc").dropDuplicates(DELIVERY)
    staged = os.path.join(path, "staged")
    thin.join(known, DELIVERY, "left_anti").write.mode("overwrite").parquet(os.path.join(staged, "deliveries"))
    fresh = _read(spark, path, "staged", "deliveries")
    if fresh.isEmpty():
        return None

    ids = fresh.select("article_id").distinct()
    before = known.join(ids, "article_id", "left_semi")
    history = before.unionByName(fresh).groupBy("article_id").agg(
        F.min("received_ts").alias("first_received_ts"), F.count_distinct("received_ts").alias("delivery_count")
    )
    left = before.groupBy("article_id").agg(F.max_by(PUBLISHED_DAY, "received_ts").alias(PUBLISHED_DAY))
    touched = fresh.select(PUBLISHED_DAY).union(left.select(PUBLISHED_DAY)).distinct()
    days = [row[0] for row in touched.collect()]  # at most one value per calendar day
    in_days = F.col(PUBLISHED_DAY).isin([day for day in days if day is not None])
    if None in days:
        in_days = in_days | F.col(PUBLISHED_DAY).isNull()

    present = _read(spark, path, "articles").where(in_days)
    arrived = _with_day(merge_feed_articles(feed.join(fresh.select(*DELIVERY), DELIVERY, "left_semi")))
    carried = [*FEED_COLUMNS, PUBLISHED_DAY]
    versions = present.join(ids, "article_id", "left_semi").select("article_id", *carried).unionByName(
        arrived.select("article_id", *carried)
    )
    latest = versions.groupBy("article_id").agg(F.max_by(F.struct(*carried), "received_ts").alias("_latest"))
    changed = latest.select("article_id", "_latest.*").join(history, "article_id")
    # A row without deliveries keeps each day in the write, so a day that lost its last article is replaced too.
    markers = spark.createDataFrame([(day, 0) for day in days], T.StructType([_DAY, CURRENT_ARTICLES["delivery_count"]]))
    unchanged = present.where(F.col("delivery_count") > 0).join(ids, "article_id", "left_anti")
    rows = unchanged.unionByName(changed).unionByName(markers, allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(os.path.join(staged, "articles"))
    merge = uuid.uuid4().hex
    _record(spark, path, merge, "staged")
    return merge


def merge_into_snapshot(feed: DataFrame, path: str) -> None:
    """Merge feed deliveries into the snapshot at ``path``, which is created when missing.

    The table depends only on the set of deliveries merged so far: an article
    has its latest one, whatever came first, and a delivery merged twice counts
    once.
    """
    spark = feed.sparkSession
    for table, schema in _SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(path, table))
    finish_merge(spark, path)
    merge = stage_merge(feed, path)
    if merge is not None:
        _publish(spark, path, merge)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Every current article as last published, with its ``published_day`` (null where the time is unreadable)."""
    return _read(spark, path, "articles").where(F.col("delivery_count") > 0)


def read_current_window(spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Current articles published from ``first_day`` through ``last_day``; reads only those days."""
    in_days = (F.col(PUBLISHED_DAY) >= F.lit(first_day)) & (F.col(PUBLISHED_DAY) <= F.lit(last_day))
    return read_snapshot(spark, path).where(in_days).drop(PUBLISHED_DAY)
