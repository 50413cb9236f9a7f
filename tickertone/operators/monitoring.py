"""Monitoring and audit views over the feed and the stored replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import clean_symbol_array
from tickertone.functions.timeparse import parse_published, utc_date
from tickertone.operators.aggregate import label, weighted_mean
from tickertone.operators.articles import flag_complete, mentions
from tickertone.operators.feed import current_articles
from tickertone.operators.replies import with_verdict
from tickertone.operators.sizing import spread_for_cpu

UNKNOWN = "Unknown"


def failure_report(replies: DataFrame) -> DataFrame:
    """Call outcomes per model and UTC day of the call; every reply counts, repeats included.

    Columns: model, day, calls, ok, call_failed, bad_json, bad_field,
    retries, failure_rate.
    """
    rows = with_verdict(spread_for_cpu(replies.select("model", "requested_ts", "attempt", "response", "error")))
    grouped = rows.groupBy("model", utc_date(F.col("requested_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("ok", "call_failed", "bad_json", "bad_field")],
        F.count_if(F.col("attempt") > 1).alias("retries"),
    )
    return grouped.withColumn("failure_rate", (F.col("calls") - F.col("ok")) / F.col("calls"))


def publisher_sentiment(feed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Scored pairs per publisher of the article's latest delivery.

    ``verdicts`` are chosen verdicts per (ticker, article_id); pairs whose
    article is not in the feed are left out.  Columns: source, pairs,
    raw_score, failed.
    """
    sources = current_articles(feed, ("publisher",)).select(
        "article_id", F.coalesce(F.col("publisher.name"), F.lit(UNKNOWN)).alias("source")
    )
    joined = verdicts.join(sources, "article_id")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("pairs"),
        weighted_mean(F.col("score"), F.col("confidence")).alias("raw_score"),
        F.count_if(F.col("status") != "ok").alias("failed"),
    )


def news_volume(feed: DataFrame) -> DataFrame:
    """Distinct articles per cleaned ticker and UTC publication day.

    complete counts those with a title and a description.  Columns: ticker,
    day, articles, complete.
    """
    current = current_articles(flag_complete(feed), ("published_utc", "_complete", "tickers"))
    dated = current.select(
        "article_id",
        "tickers",
        utc_date(parse_published(F.col("published_utc"))).alias("day"),
        "_complete",
    ).where(F.col("day").isNotNull())
    return (
        mentions(dated)
        .groupBy("ticker", "day")
        .agg(F.count(F.lit(1)).alias("articles"), F.count_if("_complete").alias("complete"))
    )


def co_mentions(feed: DataFrame) -> DataFrame:
    """How many articles name each unordered pair of distinct tickers.

    Pairs are formed row by row from one article's own (cleaned, distinct,
    sorted) ticker list, then counted with a map-side combined aggregate.  Columns: ticker_a, ticker_b, articles.
    """
    current = current_articles(feed, ("tickers",))
    symbols = current.select(F.array_sort(clean_symbol_array(F.col("tickers"))).alias("s")).where(F.size("s") >= 2)
    firsts = symbols.select("s", F.posexplode("s").alias("i", "ticker_a"))
    exploded = firsts.select("ticker_a", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("ticker_b"))
    return exploded.groupBy("ticker_a", "ticker_b").agg(F.count(F.lit(1)).alias("articles"))


def label_score_conflicts(parsed: DataFrame) -> DataFrame:
    """Readable verdicts whose label is not the one their own score implies.

    Columns: reply_id, ticker, article_id, sentiment, score, expected.
    """
    ok = parsed.where(F.col("status") == "ok").withColumn("expected", label(F.col("score")))
    conflict = ~F.coalesce(F.col("sentiment") == F.col("expected"), F.lit(False))
    return ok.where(conflict).select("reply_id", "ticker", "article_id", "sentiment", "score", "expected")


def reply_disagreement(parsed: DataFrame) -> DataFrame:
    """Pairs scored more than once (readably) with differing labels.

    Columns: ticker, article_id, ok_replies, labels (distinct non-null
    labels, ascending), min_score, max_score.
    """
    ok = parsed.where(F.col("status") == "ok")
    grouped = ok.groupBy("ticker", "article_id").agg(
        F.count(F.lit(1)).alias("ok_replies"),
        F.count_distinct(F.col("sentiment")).alias("_n_labels"),
        F.max(F.col("sentiment").isNull().cast("int")).alias("_has_null"),
        F.array_sort(F.collect_set("sentiment")).alias("labels"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    differing = (F.col("_n_labels") + F.col("_has_null")) > 1
    return grouped.where((F.col("ok_replies") >= 2) & differing).select(
        "ticker", "article_id", "ok_replies", "labels", "min_score", "max_score"
    )


def mention_counts(feed: DataFrame) -> DataFrame:
    """Articles naming each cleaned ticker over the whole feed.  Columns: ticker, articles."""
    current = current_articles(feed, ("tickers",))
    return mentions(current).groupBy("ticker").agg(F.count(F.lit(1)).alias("articles"))


def watchlist_coverage(lists: DataFrame, feed: DataFrame) -> DataFrame:
    """News per ticker of every watchlist (0 for symbols no article names).

    ``lists`` is normalize_watchlists output.  Columns: list_name, ticker, articles.
    """
    counts = mention_counts(feed)
    return lists.select("list_name", "ticker").join(counts, "ticker", "left").select(
        "list_name", "ticker", F.coalesce("articles", F.lit(0)).cast("long").alias("articles")
    )
