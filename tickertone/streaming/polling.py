"""Fetch news for every ticker that enters a watchlist, each request once."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.text import clean_symbol
from tickertone.params import RunParams
from tickertone.session import materialize
from tickertone.sources.news_pages import ingest_news_pages, page_outcomes, page_quarantine
from tickertone.sources.news_service import SETTLED, Transport, fetch_missing_pages, news_requests
from tickertone.streaming.tables import read_upsert_table, write_batch

POLLED = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("articles", T.LongType()),
])


def start_news_polling(
    entries: DataFrame,
    params: RunParams,
    transport: Transport,
    out_dir: str,
    requests_of: Callable[[DataFrame], DataFrame] | None = None,
    concurrency: int = 5,
    available_now: bool = True,
) -> StreamingQuery:
    """Request each arriving symbol's news, however many lists name it.

    Pages are stored before they are read, so a batch replayed after a stop
    fetches only what is missing.  A symbol whose request failed is asked for
    again when a list names it anew.  Under ``out_dir``: ``pages``, ``articles``,
    ``quarantine`` (unreadable pages with the reason), ``polled`` and the
    stream's ``checkpoint``.  ``requests_of`` turns symbols into requests whose
    columns all reach the transport.
    """
    spark = entries.sparkSession
    place = lambda name: os.path.join(out_dir, name)
    requests_of = requests_of or (lambda symbols: news_requests(symbols, params))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        named = batch.select(clean_symbol(F.col("ticker")).alias("ticker")).where("ticker is not null").distinct()
        before = read_upsert_table(spark, place("polled"), ["ticker"], POLLED, before_batch=batch_id)
        due = materialize(named.join(before.where(F.col("outcome").isin(*SETTLED)), "ticker", "left_anti"))
        pages = materialize(fetch_missing_pages(requests_of(due), transport, place("pages"), concurrency))
        articles = materialize(ingest_news_pages(pages))
        write_batch(articles, batch_id, place("articles"))
        write_batch(page_quarantine(pages), batch_id, place("quarantine"))
        counts = articles.groupBy("page_id").agg(F.count("*").alias("articles"))
        polled = page_outcomes(pages).join(counts, "page_id", "left").fillna(0, ["articles"])
        write_batch(polled.select(*POLLED.names), batch_id, place("polled"))

    writer = entries.writeStream.queryName("news_polling").option("checkpointLocation", place("checkpoint")).foreachBatch(on_batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_polled(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every symbol asked for so far: its latest page, the outcome and the number of article rows."""
    return read_upsert_table(spark, os.path.join(out_dir, "polled"), ["ticker"], POLLED)
