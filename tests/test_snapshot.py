"""The current-articles snapshot depends only on the set of deliveries merged into it."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickertone.operators.feed import merge_feed_articles
from tickertone.schemas import CURRENT_ARTICLES, FEED_ARTICLES
from tickertone.sinks import snapshot
from tickertone.sources import tables


def _rows(df):
    return sorted((repr(row) for row in df.select(*CURRENT_ARTICLES.names).collect()))


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="snapshot-"), "table")


@pytest.mark.parametrize("newest_first", [True, False])
def test_batches_in_any_order_and_repeated_give_one_full_load(spark, odd_dir, newest_first):
    feed, path = tables.feed_articles(spark, odd_dir), _folder()
    middle = feed.agg(F.percentile_approx("received_ts", 0.5)).first()[0]
    halves = [feed.where(F.col("received_ts") <= middle), feed.where(F.col("received_ts") > middle)]
    for part in (halves[::-1] if newest_first else halves) + [halves[0]]:
        snapshot.merge_into_snapshot(part, path)
    assert _rows(snapshot.read_snapshot(spark, path)) == _rows(merge_feed_articles(feed))


def _delivery(spark, article_id, published, received, title="t"):
    # Made-up deliveries for the test.
    row = {"article_id": article_id, "published_utc": published, "title": title}
    df = spark.createDataFrame([row], "article_id string, published_utc string, title string")
    df = df.withColumn("received_ts", F.lit(received).cast("timestamp"))
    return spark.createDataFrame([], FEED_ARTICLES).unionByName(df, allowMissingColumns=True)


def test_an_article_leaves_its_old_day_and_a_stopped_merge_is_finished(spark):
    path = _folder()
    snapshot.merge_into_snapshot(_delivery(spark, "a", "2026-03-01", "2026-03-01 10:00:00"), path)
    later = _delivery(spark, "a", "2026-03-05", "2026-03-06 10:00:00", "moved")
    assert snapshot.stage_merge(later, path) is not None  # stops before anything is published
    row, = snapshot.read_snapshot(spark, path).collect()  # reading during a merge changes nothing
    assert (row.title, str(row.published_day), row.delivery_count) == ("t", "2026-03-01", 1)
    snapshot.merge_into_snapshot(later, path)
    row, = snapshot.read_snapshot(spark, path).collect()
    assert (row.title, str(row.published_day), row.delivery_count) == ("moved", "2026-03-05", 2)
    # An older delivery that comes late counts, but replaces nothing.
    snapshot.merge_into_snapshot(_delivery(spark, "a", "not a day", "2026-02-01 10:00:00", "old"), path)
    row, = snapshot.read_snapshot(spark, path).collect()
    assert (row.title, row.delivery_count, str(row.first_received_ts)) == ("moved", 3, "2026-02-01 10:00:00")
