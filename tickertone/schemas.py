"""Declared schemas of the landed tables and of the job's outputs."""

from __future__ import annotations

from pyspark.sql import types as T

PUBLISHER = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("homepage_url", T.StringType())]
)

FEED_ARTICLES = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("published_utc", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("article_url", T.StringType()),
        T.StructField("publisher", PUBLISHER),
        T.StructField("tickers", T.ArrayType(T.StringType())),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("received_ts", T.TimestampType()),
    ]
)

NEWS_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("gte", T.StringType()),
        T.StructField("lte", T.StringType()),
        T.StructField("req_limit", T.IntegerType()),
        T.StructField("fetched_ts", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

MODEL_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("requested_ts", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("response", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)

ANALYSIS_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("news_limit", T.IntegerType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
        T.StructField("requested_ts", T.TimestampType()),
    ]
)

WATCH_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("added_ts", T.TimestampType()),
    ]
)

TABLES = {
    "feed_articles": FEED_ARTICLES,
    "news_pages": NEWS_PAGES,
    "model_replies": MODEL_REPLIES,
    "analysis_runs": ANALYSIS_RUNS,
    "watch_entries": WATCH_ENTRIES,
    "trial_replies": MODEL_REPLIES,
    "live_pages": NEWS_PAGES,
    "live_replies": MODEL_REPLIES,
}

# Body of a news page as the provider sends it.
DETAIL = T.StructType(
    [
        T.StructField("sentiment", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("reason", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("published_utc", T.StringType()),
    ]
)

# The latest delivery of an article, with its first arrival and number of distinct deliveries.
CURRENT_ARTICLES = T.StructType(
    [
        *FEED_ARTICLES.fields,
        T.StructField("first_received_ts", T.TimestampType()),
        T.StructField("delivery_count", T.LongType()),
    ]
)

TICKER_RESULT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("analysis_time", T.TimestampType()),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("final_score", T.DoubleType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("news_count", T.LongType()),
        T.StructField("avg_confidence", T.DoubleType()),
        T.StructField("bullish_count", T.LongType()),
        T.StructField("bearish_count", T.LongType()),
        T.StructField("neutral_count", T.LongType()),
        T.StructField("failed_count", T.LongType()),
        T.StructField("details", T.ArrayType(DETAIL)),
        T.StructField("message", T.StringType()),
    ]
)

SUMMARY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("news_count", T.LongType()),
        T.StructField("avg_confidence", T.DoubleType()),
        T.StructField("bullish", T.LongType()),
        T.StructField("bearish", T.LongType()),
        T.StructField("neutral", T.LongType()),
    ]
)
