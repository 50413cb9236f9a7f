"""Streaming jobs converge to their batch results across micro-batches and restarts."""

import os
import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickertone.operators.feed import merge_feed_articles
from tickertone.operators.replies import chosen_verdicts
from tickertone.schemas import FEED_ARTICLES, MODEL_REPLIES
from tickertone.sources import tables
from tickertone.streaming import queries
from tickertone.streaming.tables import stream_source


def _land_in_parts(df, order_col, parts, folder):
    """Write a table as ``parts`` files in arrival order (one folder per part)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df, keys):
    return sorted(tuple(r) for r in df.orderBy(*keys).collect())


def _move_into(src_dirs, landing):
    """Copy the part files into the landing folder (the stream source)."""
    import shutil

    os.makedirs(landing, exist_ok=True)
    for i, d in enumerate(src_dirs):
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(d, name), os.path.join(landing, f"{os.path.basename(d)}-{i}-{name}"))


@pytest.mark.parametrize("newest_first", [False, True])
def test_feed_ingest_survives_restart(spark, odd_dir, newest_first):
    work = tempfile.mkdtemp(prefix="stream-feed-")
    feed = tables.feed_articles(spark, odd_dir)
    # Newest first: older deliveries arrive after newer ones and must not overwrite them.
    order = F.col("received_ts").desc() if newest_first else F.col("received_ts").asc()
    parts = _land_in_parts(feed, order, 4, os.path.join(work, "parts"))
    landing, table, ckpt = (os.path.join(work, x) for x in ("landing", "table", "ckpt"))

    _move_into(parts[:2], landing)
    q = queries.start_feed_ingest(stream_source(spark, landing, FEED_ARTICLES, max_files_per_trigger=1), table, ckpt)
    q.awaitTermination()
    _move_into(parts[2:], landing)
    q = queries.start_feed_ingest(stream_source(spark, landing, FEED_ARTICLES, max_files_per_trigger=1), table, ckpt)
    q.awaitTermination()
    # A third start finds nothing new and leaves the table unchanged.
    q = queries.start_feed_ingest(stream_source(spark, landing, FEED_ARTICLES), table, ckpt)
    q.awaitTermination()

    got = queries.read_current_articles(spark, table)
    want = merge_feed_articles(feed)
    assert _rows(got, ["article_id"]) == _rows(want.select(*got.columns), ["article_id"])


@pytest.mark.parametrize("newest_first", [True, False])
def test_reply_parse_keeps_latest_reply(spark, odd_dir, newest_first):
    work = tempfile.mkdtemp(prefix="stream-replies-")
    replies = tables.model_replies(spark, odd_dir)
    # Newest first: later batches carry older calls that must not win.  Oldest
    # first: later calls replace earlier verdicts.
    order = F.col("requested_ts").desc() if newest_first else F.col("requested_ts").asc()
    parts = _land_in_parts(replies, order, 3, os.path.join(work, "parts"))
    landing, table, ckpt = (os.path.join(work, x) for x in ("landing", "table", "ckpt"))
    _move_into(parts, landing)
    q = queries.start_reply_parse(stream_source(spark, landing, MODEL_REPLIES, max_files_per_trigger=1), table, ckpt)
    q.awaitTermination()
    got = queries.read_current_verdicts(spark, table)
    want = chosen_verdicts(replies)
    assert _rows(got, ["ticker", "article_id"]) == _rows(want.select(*got.columns), ["ticker", "article_id"])


@pytest.mark.parametrize("newest_first", [True, False])
def test_ticker_sentiment_counts_replaced_verdicts_once(spark, odd_dir, newest_first):
    from tickertone.streaming.queries import ticker_sentiment

    work = tempfile.mkdtemp(prefix="stream-tickers-")
    replies = tables.model_replies(spark, odd_dir)
    # Newest first: later batches bring older calls that must not count.  Oldest
    # first: later batches replace verdicts, which must be retracted.
    order = F.col("requested_ts").desc() if newest_first else F.col("requested_ts").asc()
    parts = _land_in_parts(replies, order, 3, os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    _move_into(parts, landing)
    q = queries.start_ticker_sentiment(
        stream_source(spark, landing, MODEL_REPLIES, max_files_per_trigger=1),
        os.path.join(work, "verdicts"), os.path.join(work, "sums"), os.path.join(work, "ckpt"),
    )
    q.awaitTermination()
    got = queries.read_ticker_sentiment(spark, os.path.join(work, "sums"))
    want = ticker_sentiment(chosen_verdicts(replies))
    assert _rows(got, ["ticker"]) == _rows(want.select(*got.columns), ["ticker"])


def test_page_ingest_survives_restart(spark, odd_dir):
    from tickertone.schemas import NEWS_PAGES
    from tickertone.sources.news_pages import ingest_news_pages, page_quarantine

    work = tempfile.mkdtemp(prefix="stream-pages-")
    pages = tables.news_pages(spark, odd_dir)
    parts = _land_in_parts(pages, "fetched_ts", 3, os.path.join(work, "parts"))
    landing, out, ckpt = (os.path.join(work, x) for x in ("landing", "out", "ckpt"))
    _move_into(parts[:1], landing)
    queries.start_page_ingest(stream_source(spark, landing, NEWS_PAGES), out, ckpt).awaitTermination()
    _move_into(parts[1:], landing)
    queries.start_page_ingest(stream_source(spark, landing, NEWS_PAGES, max_files_per_trigger=1), out, ckpt).awaitTermination()
    got = queries.read_page_articles(spark, out)
    assert _rows(got, ["page_id", "position"]) == _rows(ingest_news_pages(pages).select(*got.columns), ["page_id", "position"])
    quarantined = queries.read_page_quarantine(spark, out)
    assert _rows(quarantined, ["page_id"]) == _rows(page_quarantine(pages), ["page_id"])


def test_news_volume_across_batches_and_restart(spark, odd_dir):
    from test_reference_sql import SQL, _duck, _rows as sql_rows

    work = tempfile.mkdtemp(prefix="stream-volume-")
    feed = tables.feed_articles(spark, odd_dir)
    parts = _land_in_parts(feed, "received_ts", 3, os.path.join(work, "parts"))
    landing, out, ckpt = (os.path.join(work, x) for x in ("landing", "out", "ckpt"))
    _move_into(parts[:2], landing)
    for q in queries.start_news_volume(stream_source(spark, landing, FEED_ARTICLES, max_files_per_trigger=1), out, ckpt):
        q.awaitTermination()
    _move_into(parts[2:], landing)
    for q in queries.start_news_volume(stream_source(spark, landing, FEED_ARTICLES), out, ckpt):
        q.awaitTermination()
    got = queries.read_news_volume(spark, out)
    columns, want = _duck(odd_dir, SQL["stream_news_volume"])
    assert got.columns == list(columns)
    assert sql_rows(got.collect()) == sql_rows(want)
