"""Streaming jobs as functions of (spark, base_dir): run until the landed
files are processed, then return the resulting table.

State, checkpoints and output tables live under the session's shared folder,
one folder per job and source, so running a job again resumes from its
checkpoint and leaves the table unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickertone.params import DEFAULT_NEWS_LIMIT
from tickertone.schemas import FEED_ARTICLES, MODEL_REPLIES, NEWS_PAGES
from tickertone.session import job_dir
from tickertone.sinks import snapshot
from tickertone.sources.tables import table_path
from tickertone.streaming import board, queries
from tickertone.streaming.tables import stream_source


def _folder(spark: SparkSession, job: str, base_dir: str) -> str:
    return job_dir(spark, os.path.join("streams", job), base_dir)


def _await(started) -> None:
    for q in started if isinstance(started, list) else [started]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the feed as a stream into the current-articles table."""
    folder = _folder(spark, "feed_ingest", base_dir)
    feed = stream_source(spark, table_path(base_dir, "feed_articles"), FEED_ARTICLES)
    _await(queries.start_feed_ingest(feed, os.path.join(folder, "table"), os.path.join(folder, "checkpoint")))
    return queries.read_current_articles(spark, os.path.join(folder, "table"))


def compact_streamed_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed, then merge what was streamed into the batch job's snapshot, so
    streamed news is also read by publication day."""
    stream_feed_ingest(spark, base_dir)
    streamed = queries.read_streamed_deliveries(spark, os.path.join(_folder(spark, "feed_ingest", base_dir), "table"))
    path = job_dir(spark, "current_articles", base_dir)
    snapshot.merge_into_snapshot(streamed, path)
    return snapshot.read_snapshot(spark, path)


def stream_reply_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse stored replies as a stream, keeping each pair's current verdict."""
    folder = _folder(spark, "reply_parse", base_dir)
    replies = stream_source(spark, table_path(base_dir, "model_replies"), MODEL_REPLIES)
    _await(queries.start_reply_parse(replies, os.path.join(folder, "table"), os.path.join(folder, "checkpoint")))
    return queries.read_current_verdicts(spark, os.path.join(folder, "table"))


def stream_ticker_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running confidence-weighted sentiment per ticker over current verdicts."""
    folder = _folder(spark, "ticker_sentiment", base_dir)
    replies = stream_source(spark, table_path(base_dir, "model_replies"), MODEL_REPLIES)
    _await(
        queries.start_ticker_sentiment(
            replies, os.path.join(folder, "verdicts"), os.path.join(folder, "sums"), os.path.join(folder, "checkpoint")
        )
    )
    return queries.read_ticker_sentiment(spark, os.path.join(folder, "sums"))


def stream_page_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn fetched pages into article rows as they arrive; returns the article rows."""
    folder = _folder(spark, "page_ingest", base_dir)
    pages = stream_source(spark, table_path(base_dir, "news_pages"), NEWS_PAGES)
    _await(queries.start_page_ingest(pages, os.path.join(folder, "out"), os.path.join(folder, "checkpoint")))
    return queries.read_page_articles(spark, os.path.join(folder, "out"))


def stream_news_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly deliveries and articles per ticker from the arriving feed."""
    folder = _folder(spark, "news_volume", base_dir)
    feed = stream_source(spark, table_path(base_dir, "feed_articles"), FEED_ARTICLES)
    _await(queries.start_news_volume(feed, os.path.join(folder, "out"), os.path.join(folder, "checkpoint")))
    return queries.read_news_volume(spark, os.path.join(folder, "out"))


def stream_latest_n(spark: SparkSession, base_dir: str, news_limit: int = DEFAULT_NEWS_LIMIT) -> DataFrame:
    """Each ticker's newest articles, kept current while deliveries and corrections arrive."""
    folder = _folder(spark, f"latest_{news_limit}", base_dir)
    feed = stream_source(spark, table_path(base_dir, "feed_articles"), FEED_ARTICLES)
    _await(board.start_latest_n(feed, os.path.join(folder, "tables"), os.path.join(folder, "checkpoint"), news_limit))
    return board.read_latest_n(spark, os.path.join(folder, "tables"), news_limit)
