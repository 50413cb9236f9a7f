"""Streaming jobs: feed upsert, reply parsing, ticker sentiment, page ingest, news volume.

No watermark is set anywhere: late rows must never be dropped, so state is
kept per key for as long as the key can change (use the RocksDB state store
provider on large clusters).  Every query keeps its progress and state in a
checkpoint folder, so a restart resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.text import clean_symbol_array
from tickertone.functions.timeparse import utc_hour_start
from tickertone.operators.aggregate import label, mean_of_sums, weighted_mean, weighted_parts
from tickertone.operators.feed import merge_feed_articles
from tickertone.operators.replies import VERDICT_FIELDS, with_verdict
from tickertone.functions.numbers import round2
from tickertone.schemas import CURRENT_ARTICLES, FEED_ARTICLES
from tickertone.sources.news_pages import ingest_news_pages, page_quarantine, with_body
from tickertone.streaming.tables import BATCH, read_append_table, read_upsert_table, write_batch

CURRENT_VERDICTS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("reply_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)
TICKER_SENTIMENT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("articles", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)
PAGE_ARTICLES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("published_utc", T.StringType()),
        T.StructField("article_url", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)
PAGE_QUARANTINE = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("ticker", T.StringType()), T.StructField("reason", T.StringType())]
)
NEWS_VOLUME = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("articles", T.LongType()),
    ]
)


def start_batches(df: DataFrame, name: str, checkpoint: str, on_batch, mode: str, available_now: bool) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``on_batch`` and keeps its progress in ``checkpoint``."""
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ----------------------------------------------------------------- feed upsert


def start_feed_ingest(feed: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add arriving deliveries to the table at ``table_dir``, a partition per micro-batch.

    No state is kept: which delivery of an article counts is settled on reading.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(["article_id", "received_ts"]), batch_id, table_dir)

    return start_batches(feed, "feed_ingest", checkpoint, on_batch, "append", available_now)


def read_streamed_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every delivery streamed so far."""
    return read_append_table(spark, table_dir, FEED_ARTICLES)


def read_current_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest streamed delivery of every article, its first arrival and number of deliveries."""
    return merge_feed_articles(read_streamed_deliveries(spark, table_dir)).select(*CURRENT_ARTICLES.names)


# --------------------------------------------------------------- reply parse


def current_verdicts_stream(replies: DataFrame, carried: tuple[str, ...] = ("reply_id",)) -> DataFrame:
    """Running chosen reply per (ticker, article_id) with its verdict and the reply's ``carried`` columns."""
    parsed = with_verdict(replies.select("reply_id", "ticker", "article_id", "requested_ts", "response", "error"))
    chosen = parsed.groupBy("ticker", "article_id").agg(
        F.max_by(F.struct(*carried, *VERDICT_FIELDS), F.struct("requested_ts", "reply_id")).alias("_v")
    )
    return chosen.select("ticker", "article_id", *[f"_v.{k}" for k in (*carried, *VERDICT_FIELDS)])


def start_reply_parse(replies: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each (ticker, article_id)'s current verdict at ``table_dir``."""
    rows = current_verdicts_stream(replies)
    return start_batches(rows, "reply_parse", checkpoint, lambda b, i: write_batch(b, i, table_dir), "update", available_now)


def read_current_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_upsert_table(spark, table_dir, ["ticker", "article_id"], CURRENT_VERDICTS)


# ----------------------------------------------------------- ticker sentiment

_SUMS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("sum_sw", T.DecimalType(38, 16)),
        T.StructField("sum_w", T.DecimalType(38, 8)),
        T.StructField("sum_sw_rest", T.DoubleType()),
        T.StructField("sum_w_rest", T.DoubleType()),
        T.StructField("rest", T.LongType()),
        T.StructField("articles", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)


def ticker_sums(changes: DataFrame) -> DataFrame:
    """Signed per-ticker sums of verdict changes; ``rest`` counts the verdicts summed as doubles."""
    sign = F.col("sign")
    parts = weighted_parts(F.col("score"), F.col("confidence"))
    return changes.groupBy("ticker").agg(
        *[F.sum(F.when(sign > 0, part).otherwise(-part)).cast(_SUMS[name].dataType).alias(name) for name, part in parts.items()],
        F.sum(F.when(parts["sum_w_rest"].isNotNull(), sign).otherwise(0)).cast("long").alias("rest"),
        F.sum(sign).cast("long").alias("articles"),
        F.sum(F.when(F.col("status") != "ok", sign).otherwise(0)).cast("long").alias("failed"),
    )


def start_ticker_sentiment(
    replies: DataFrame, verdict_dir: str, sums_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain per-ticker sums of the current verdicts at ``sums_dir``.

    The pair-level streaming aggregate yields, per micro-batch, the chosen
    verdict of every pair the batch touched.  Their previous verdicts are
    looked up in the verdict table as of earlier batches; the signed
    differences are added to the touched tickers' sums as of earlier
    batches.  A replayed batch ignores its own partitions and rewrites the
    same rows, so restarts never double count.
    """
    spark = replies.sparkSession
    values = [f.name for f in _SUMS.fields if f.name != "ticker"]
    pair = ["ticker", "article_id"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, verdict_dir)
        current = spark.read.parquet(verdict_dir).where(F.col(BATCH) == F.lit(batch_id)).select(
            *[f.name for f in CURRENT_VERDICTS.fields]
        )
        previous = read_upsert_table(spark, verdict_dir, pair, CURRENT_VERDICTS, before_batch=batch_id)
        old = previous.join(current.select(*pair), pair, "left_semi")
        changes = current.select(*pair, F.lit(1).alias("sign"), "status", "score", "confidence").unionByName(
            old.select(*pair, F.lit(-1).alias("sign"), "status", "score", "confidence")
        )
        delta = ticker_sums(changes)
        sums = read_upsert_table(spark, sums_dir, ["ticker"], _SUMS, before_batch=batch_id)
        both = sums.join(delta.select("ticker"), "ticker", "left_semi").unionByName(delta)
        summed = both.groupBy("ticker").agg(*[F.sum(c).alias(c) for c in values])
        write_batch(summed.select(*[F.col(f.name).cast(f.dataType) for f in _SUMS.fields]), batch_id, sums_dir)

    return start_batches(current_verdicts_stream(replies), "ticker_sentiment", checkpoint, on_batch, "update", available_now)


def read_ticker_sentiment(spark: SparkSession, sums_dir: str) -> DataFrame:
    """Per-ticker sentiment from the maintained sums (tickers left with no pairs drop out)."""
    sums = read_upsert_table(spark, sums_dir, ["ticker"], _SUMS).where(F.col("articles") > 0)
    # Doubles that were added and taken back can leave a trace, so they count only while any are in the sum.
    some = F.col("rest") > 0
    raw = mean_of_sums(F.col("sum_sw"), F.col("sum_w"), F.when(some, F.col("sum_sw_rest")), F.when(some, F.col("sum_w_rest")))
    return sums.select(
        "ticker", round2(raw).alias("score"), label(raw).alias("sentiment"), "articles", "failed"
    )


def ticker_sentiment(verdicts: DataFrame) -> DataFrame:
    """Weighted sentiment per ticker over a table of current verdicts (batch form)."""
    grouped = verdicts.groupBy("ticker").agg(
        weighted_mean(F.col("score"), F.col("confidence")).alias("_raw"),
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("status") != "ok").alias("failed"),
    )
    return grouped.select("ticker", round2(F.col("_raw")).alias("score"), label(F.col("_raw")).alias("sentiment"), "articles", "failed")


# --------------------------------------------------------------- page ingest


def start_page_ingest(pages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Turn arriving pages into article rows; unreadable pages go to quarantine."""
    articles_dir, quarantine_dir = os.path.join(out_dir, "articles"), os.path.join(out_dir, "quarantine")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = with_body(batch).persist()
        try:
            write_batch(ingest_news_pages(parsed, parsed=True), batch_id, articles_dir)
            write_batch(page_quarantine(parsed, parsed=True), batch_id, quarantine_dir)
        finally:
            parsed.unpersist()

    return start_batches(pages, "page_ingest", checkpoint, on_batch, "append", available_now)


def read_page_articles(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_append_table(spark, os.path.join(out_dir, "articles"), PAGE_ARTICLES)


def read_page_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_append_table(spark, os.path.join(out_dir, "quarantine"), PAGE_QUARANTINE)


# --------------------------------------------------------------- news volume


def _hourly_mentions(feed: DataFrame) -> DataFrame:
    return feed.select(
        "article_id",
        "received_ts",
        utc_hour_start(F.col("received_ts")).alias("window_start"),
        F.explode(clean_symbol_array(F.col("tickers"))).alias("ticker"),
    )


def start_news_volume(feed: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Hourly deliveries and distinct articles per ticker (two exact counting streams)."""
    mentions = _hourly_mentions(feed)
    deliveries = (
        mentions.dropDuplicates(["ticker", "window_start", "article_id", "received_ts"])
        .groupBy("ticker", "window_start")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    articles = (
        mentions.dropDuplicates(["ticker", "window_start", "article_id"])
        .groupBy("ticker", "window_start")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    d_dir, a_dir = os.path.join(out_dir, "deliveries"), os.path.join(out_dir, "articles")
    return [
        start_batches(deliveries, "volume_deliveries", os.path.join(checkpoint, "deliveries"),
               lambda b, i: write_batch(b, i, d_dir), "update", available_now),
        start_batches(articles, "volume_articles", os.path.join(checkpoint, "articles"),
               lambda b, i: write_batch(b, i, a_dir), "update", available_now),
    ]


def read_news_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    keys = ["ticker", "window_start"]
    d_schema = T.StructType([NEWS_VOLUME["ticker"], NEWS_VOLUME["window_start"], NEWS_VOLUME["deliveries"]])
    a_schema = T.StructType([NEWS_VOLUME["ticker"], NEWS_VOLUME["window_start"], NEWS_VOLUME["articles"]])
    deliveries = read_upsert_table(spark, os.path.join(out_dir, "deliveries"), keys, d_schema)
    articles = read_upsert_table(spark, os.path.join(out_dir, "articles"), keys, a_schema)
    return deliveries.join(articles, keys).select("ticker", "window_start", "deliveries", "articles")
