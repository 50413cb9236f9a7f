"""Summary, ranking and display projections of ticker results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numbers import fixed1, shortest_number

_TAGS = {"bullish": "[+]", "neutral": "[=]", "bearish": "[-]"}
_DISPLAY = {"bullish": "BULLISH", "neutral": "NEUTRAL", "bearish": "BEARISH"}


def summary_table(results: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Eight-column summary of ticker results; absent counts and confidence become 0.

    Columns: *keys, ticker, score, sentiment, news_count, avg_confidence,
    bullish, bearish, neutral.
    """
    return results.select(
        *keys,
        "ticker",
        F.col("final_score").alias("score"),
        "sentiment",
        "news_count",
        F.coalesce("avg_confidence", F.lit(0.0)).alias("avg_confidence"),
        F.coalesce("bullish_count", F.lit(0)).cast("long").alias("bullish"),
        F.coalesce("bearish_count", F.lit(0)).cast("long").alias("bearish"),
        F.coalesce("neutral_count", F.lit(0)).cast("long").alias("neutral"),
    )


def with_rank(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add rank: 1.. by score descending, then ticker, within each run.

    A run ranks its own watchlist, so each window holds one list's tickers.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("ticker").asc())
    return summary.withColumn("rank", F.row_number().over(order).cast("long"))


def rank_tickers(summary: DataFrame) -> DataFrame:
    """Columns: rank, ticker, score."""
    return with_rank(summary).select("rank", "ticker", "score")


def label_lists(ranked: DataFrame) -> DataFrame:
    """Bullish and bearish tickers of a ranked summary, joined in rank order.

    Columns: sentiment, tickers, n.  A label without tickers has no row.
    """
    grouped = (
        ranked.where(F.col("sentiment").isin("bullish", "bearish"))
        .groupBy("sentiment")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "ticker"))).alias("_t"), F.count(F.lit(1)).alias("n"))
    )
    return grouped.select(
        "sentiment", F.array_join(F.transform(F.col("_t"), lambda x: x["ticker"]), ", ").alias("tickers"), "n"
    )


def market_average(summary: DataFrame) -> DataFrame:
    """Ticker count and exact mean of the rounded scores, with its one-decimal display.

    Columns: ticker_count, average_score, display.
    """
    agg = summary.agg(
        F.count(F.lit(1)).alias("ticker_count"),
        F.sum(F.col("score").cast("decimal(20,2)")).alias("_sum"),
    )
    average = F.when(F.col("ticker_count") > 0, F.col("_sum").cast("double") / F.col("ticker_count"))
    return agg.select("ticker_count", average.alias("average_score")).withColumn(
        "display", fixed1(F.col("average_score"))
    )


def ticker_cards(results: DataFrame) -> DataFrame:
    """Display card fields of each ticker result.

    Columns: ticker, score_text, label, articles, lookback_text, confidence_text, counts.
    """
    counts = F.concat_ws(
        "/",
        *[F.coalesce(F.col(c), F.lit(0)).cast("string") for c in ("bullish_count", "neutral_count", "bearish_count")],
    )
    return results.select(
        "ticker",
        fixed1(F.col("final_score")).alias("score_text"),
        F.upper("sentiment").alias("label"),
        F.col("news_count").alias("articles"),
        F.coalesce(F.col("lookback_days").cast("string"), F.lit("N/A")).alias("lookback_text"),
        fixed1(F.coalesce("avg_confidence", F.lit(0.0))).alias("confidence_text"),
        counts.alias("counts"),
    )


def article_lines(results: DataFrame) -> DataFrame:
    """Display line fields of every article of every ticker result.

    Columns: ticker, number, tag, score_text, title60, source, date10, reason.
    """
    exploded = results.where(F.size("details") > 0).select(
        "ticker", F.posexplode("details").alias("pos", "d")
    )
    sentiment = F.col("d.sentiment")
    tag = F.when(sentiment.isNull(), F.lit("[=]"))
    for name, symbol in _TAGS.items():
        tag = tag.when(sentiment == name, F.lit(symbol))
    return exploded.select(
        "ticker",
        (F.col("pos") + 1).cast("int").alias("number"),
        tag.otherwise(F.lit("[?]")).alias("tag"),
        shortest_number(F.col("d.score")).alias("score_text"),
        F.substring(F.col("d.title"), 1, 60).alias("title60"),
        F.col("d.source").alias("source"),
        F.substring(F.col("d.published_utc"), 1, 10).alias("date10"),
        F.coalesce(F.col("d.reason"), F.lit("N/A")).alias("reason"),
    )


def display_label(sentiment: F.Column) -> F.Column:
    out = F.when(sentiment == "bullish", F.lit(_DISPLAY["bullish"]))
    for name in ("neutral", "bearish"):
        out = out.when(sentiment == name, F.lit(_DISPLAY[name]))
    return out.otherwise(F.lit("UNKNOWN"))


def leaderboard_lines(ranked: DataFrame) -> DataFrame:
    """One fixed-width line per ranked ticker (widths 6, 8, 8, 12, 10, 10; never cut).

    Columns: rank, ticker, line.
    """
    line = F.format_string(
        "%-6s %-8s %-8s %-12s %-10s %-10s",
        F.col("rank"),
        F.col("ticker"),
        fixed1(F.col("score")),
        display_label(F.col("sentiment")),
        F.col("news_count"),
        fixed1(F.col("avg_confidence")),
    )
    return ranked.select("rank", "ticker", line.alias("line"))


def score_band(raw_score: F.Column) -> F.Column:
    """The five reading bands of an unrounded score."""
    return (
        F.when(raw_score >= 70, F.lit("BULLISH"))
        .when(raw_score >= 60, F.lit("Slightly Bullish"))
        .when(raw_score > 40, F.lit("NEUTRAL"))
        .when(raw_score > 30, F.lit("Slightly Bearish"))
        .otherwise(F.lit("BEARISH"))
    )


def news_freshness(tickers: DataFrame, selected: DataFrame, as_of) -> DataFrame:
    """How recent each watchlist ticker's selected news is at the run time.

    Columns: ticker, articles, newest_published_ts, oldest_published_ts,
    hours_since_newest (null without articles).
    """
    from tickertone.functions.timeparse import hours_between

    spans = selected.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("articles"),
        F.max("published_ts").alias("newest_published_ts"),
        F.min("published_ts").alias("oldest_published_ts"),
    )
    joined = tickers.select("ticker").join(spans, "ticker", "left")
    return joined.select(
        "ticker",
        F.coalesce("articles", F.lit(0)).cast("long").alias("articles"),
        "newest_published_ts",
        "oldest_published_ts",
        hours_between(F.lit(as_of), F.col("newest_published_ts")).alias("hours_since_newest"),
    )


def momentum(now: DataFrame, before: DataFrame) -> DataFrame:
    """Each ticker's score now against an earlier run of the same watchlist.

    Both inputs are summaries (ticker, score, sentiment, news_count).
    Columns: ticker, score, sentiment, prior_score, prior_sentiment, score_change.
    """
    prior = before.select(
        "ticker", F.col("score").alias("prior_score"), F.col("sentiment").alias("prior_sentiment")
    )
    return now.select("ticker", "score", "sentiment").join(prior, "ticker", "left").withColumn(
        "score_change", F.col("score") - F.col("prior_score")
    )
