"""Cheap approximate statistics with stated error bounds.

All of them are single aggregations with mergeable sketches (HyperLogLog++,
Greenwald-Khanna quantile summaries) or exact counts followed by a
distributed top-k, so no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.text import clean_symbol_array
from tickertone.functions.timeparse import utc_date
from tickertone.operators.articles import mentions
from tickertone.operators.feed import current_articles

# Relative standard deviation of the distinct-count sketch: 1% gives a 5%
# bound at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_articles(feed: DataFrame) -> DataFrame:
    """Exact delivery rows and estimated distinct articles per cleaned ticker.

    Columns: ticker, exact_rows, est_articles.
    """
    named = feed.select("article_id", F.explode(clean_symbol_array(F.col("tickers"))).alias("ticker"))
    return named.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("article_id", DISTINCT_RSD).alias("est_articles"),
    )


def score_quantiles(verdicts: DataFrame) -> DataFrame:
    """Median and 90th percentile of each ticker's readable verdict scores.

    ``verdicts`` is apply_fallback output.  Columns: ticker, n, p50, p90.
    """
    readable = verdicts.where(~F.col("is_fallback"))
    grouped = readable.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return grouped.select("ticker", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def top_mentioned_tickers(feed: DataFrame, k: int = 20) -> DataFrame:
    """The k tickers named in the most articles, with their counts.

    Counts are exact (a combined aggregate); ``orderBy().limit(k)`` runs as a
    per-partition top-k followed by a merge of k rows per partition.
    Columns: rank, ticker, est_mentions.
    """
    counts = mentions(current_articles(feed, ("tickers",))).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("est_mentions")
    )
    top = counts.orderBy(F.col("est_mentions").desc(), F.col("ticker").asc()).limit(k)
    order = Window.orderBy(F.col("est_mentions").desc(), F.col("ticker").asc())
    return top.select(F.row_number().over(order).cast("long").alias("rank"), "ticker", "est_mentions")


def reply_latency_percentiles(replies: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile call latency per model and UTC day.

    Columns: model, day, calls, p50, p95, p99.
    """
    grouped = replies.groupBy("model", utc_date(F.col("requested_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return grouped.select(
        "model", "day", "calls", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p95", "p99"))]
    )
