"""Per-ticker aggregation of article verdicts.

Weight w = confidence when positive, else 50 (the same ratios as
confidence/100 or one half, scaled so the sums stay exact).  The score is
sum(score*w)/sum(w).  Numbers that a decimal holds exactly are summed as
decimals, so neither row order nor partitioning changes the result; the rest
(magnitudes of a million or more, or over eight decimals) are summed as doubles
beside them, and no digit of any number is cut.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numbers import round2

NO_NEWS_SCORE = 50.0
NO_NEWS_MESSAGE = "No news found"
BULLISH_AT = 60.0  # an unrounded score at or above this is bullish
BEARISH_AT = 40.0  # an unrounded score at or below this is bearish

SCORE_CUTS = (30, 40, 60, 70)  # where labels and reading bands begin or end

_DECIMAL = "decimal(14,8)"
_WEIGHTS = "decimal(27,8)"  # times a cut, this still compares with sums of score*w digit by digit
DETAIL_FIELDS = ("sentiment", "score", "confidence", "reason", "title", "source", "published_utc")


def scaled_weight(confidence: Column) -> Column:
    return F.when(confidence > 0, confidence).otherwise(F.lit(50.0))


def as_decimal(value: Column) -> Column:
    """The number as a decimal, or null when that would change it."""
    decimal = value.try_cast(_DECIMAL)
    return F.when(decimal.cast("double") == value, decimal)


def weighted_parts(score: Column, confidence: Column) -> dict[str, Column]:
    """What a verdict adds to the sums of score*w and w: as decimals when both are exact, else as doubles."""
    w = scaled_weight(confidence)
    s_dec, w_dec = as_decimal(score), as_decimal(w)
    exact = s_dec.isNotNull() & w_dec.isNotNull()
    return {
        "sum_sw": F.when(exact, s_dec * w_dec),
        "sum_w": F.when(exact, w_dec),
        "sum_sw_rest": F.when(~exact, score * w),
        "sum_w_rest": F.when(~exact, w),
    }


def joined_sum(exact: Column, rest: Column) -> Column:
    """A sum of decimals and a sum of doubles, either of them possibly null, as one double."""
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))


def mean_of_sums(sum_sw: Column, sum_w: Column, sum_sw_rest: Column, sum_w_rest: Column) -> Column:
    """Mean score from the sums of ``weighted_parts``.

    A quotient of doubles can land on the wrong side of a cut, such as
    59.99999999999999 for articles that all score 60.  Where the sums are exact,
    comparing them says on which side of each cut, or on which cut, it belongs.
    """
    quotient = joined_sum(sum_sw, sum_sw_rest) / joined_sum(sum_w, sum_w_rest)
    placed = quotient
    for cut in SCORE_CUTS:
        at_cut = sum_w.cast(_WEIGHTS) * F.lit(Decimal(cut))
        placed = (
            F.when(sum_sw == at_cut, F.lit(float(cut)))
            .when(sum_sw > at_cut, F.greatest(placed, F.lit(math.nextafter(cut, math.inf))))
            .otherwise(F.least(placed, F.lit(math.nextafter(cut, -math.inf))))
        )
    return F.when(sum_sw.isNotNull() & sum_w_rest.isNull(), placed).otherwise(quotient)


def weighted_mean(score: Column, confidence: Column) -> Column:
    """Aggregate: confidence-weighted mean score."""
    return mean_of_sums(**{name: F.sum(part) for name, part in weighted_parts(score, confidence).items()})


def exact_mean(value: Column) -> Column:
    """Aggregate: plain mean; null without values."""
    exact = as_decimal(value)
    total = joined_sum(F.sum(exact), F.sum(F.when(exact.isNull(), value)))
    return F.when(F.count(value) > 0, total / F.greatest(F.count(value), F.lit(1)))


def label(raw_score: Column) -> Column:
    """bullish at 60 or more, bearish at 40 or less, else neutral (on the unrounded score)."""
    return (
        F.when(raw_score >= BULLISH_AT, F.lit("bullish"))
        .when(raw_score <= BEARISH_AT, F.lit("bearish"))
        .otherwise(F.lit("neutral"))
    )


def sentiment_aggregates(rows: DataFrame, keys: Sequence[str] = ("ticker",), with_details: bool = True) -> DataFrame:
    """One row per group of attached article rows.

    Columns: *keys, news_count, bullish_count, bearish_count, neutral_count,
    failed_count, raw_score, raw_confidence, [details].  details holds at most
    news_limit structs per group, ordered by position.
    """
    aggs = [
        F.count(F.lit(1)).alias("news_count"),
        F.count_if(F.col("sentiment") == "bullish").alias("bullish_count"),
        F.count_if(F.col("sentiment") == "bearish").alias("bearish_count"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral_count"),
        F.count_if(F.col("status") != "ok").alias("failed_count"),
        weighted_mean(F.col("score"), F.col("confidence")).alias("raw_score"),
        exact_mean(F.col("confidence")).alias("raw_confidence"),
    ]
    if with_details:
        aggs.append(F.array_sort(F.collect_list(F.struct("position", *DETAIL_FIELDS))).alias("_details"))
    grouped = rows.groupBy(*keys).agg(*aggs)
    if with_details:
        grouped = grouped.withColumn(
            "details",
            F.transform(F.col("_details"), lambda x: F.struct(*[x[f].alias(f) for f in DETAIL_FIELDS])),
        ).drop("_details")
    return grouped


def label_counts(attached: DataFrame) -> DataFrame:
    """Columns: ticker, news_count, bullish_count, bearish_count, neutral_count, failed_count."""
    return sentiment_aggregates(attached, with_details=False).select(
        "ticker", "news_count", "bullish_count", "bearish_count", "neutral_count", "failed_count"
    )


def weighted_score(attached: DataFrame) -> DataFrame:
    """Columns: ticker, raw_score, final_score (two decimals, half to even)."""
    return (
        attached.groupBy("ticker")
        .agg(weighted_mean(F.col("score"), F.col("confidence")).alias("raw_score"))
        .select("ticker", "raw_score", round2(F.col("raw_score")).alias("final_score"))
    )


def avg_confidence(attached: DataFrame) -> DataFrame:
    """Columns: ticker, avg_confidence (mean confidence, two decimals)."""
    return (
        attached.groupBy("ticker")
        .agg(exact_mean(F.col("confidence")).alias("_m"))
        .select("ticker", round2(F.col("_m")).alias("avg_confidence"))
    )


def collect_details(attached: DataFrame) -> DataFrame:
    """Columns: ticker, details (article verdicts by position, newest first)."""
    return sentiment_aggregates(attached).select("ticker", "details")


def classify_score(verdicts: DataFrame) -> DataFrame:
    """Label each ticker's unrounded weighted score over all its verdicts.

    Columns: ticker, raw_score, sentiment.
    """
    return (
        verdicts.groupBy("ticker")
        .agg(weighted_mean(F.col("score"), F.col("confidence")).alias("raw_score"))
        .select("ticker", "raw_score", label(F.col("raw_score")).alias("sentiment"))
    )


def fill_no_news(tickers: DataFrame, selected: DataFrame) -> DataFrame:
    """Every watchlist ticker with its article count; no-news tickers get the neutral result.

    Columns: ticker, news_count, final_score, sentiment, message.
    """
    counts = selected.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n"))
    joined = tickers.select("ticker").join(counts, "ticker", "left")
    none = F.col("_n").isNull()
    return joined.select(
        "ticker",
        F.coalesce("_n", F.lit(0)).cast("long").alias("news_count"),
        F.when(none, F.lit(NO_NEWS_SCORE)).alias("final_score"),
        F.when(none, F.lit("neutral")).alias("sentiment"),
        F.when(none, F.lit(NO_NEWS_MESSAGE)).alias("message"),
    )


def ticker_results(
    tickers: DataFrame,
    aggregates: DataFrame,
    analysis_time: Column,
    lookback_days: Column,
    keys: Sequence[str] = ("ticker",),
    scope: Sequence[str] | None = None,
) -> DataFrame:
    """Full result row of every watchlist ticker, no-news tickers included.

    ``tickers`` holds the watchlist (with any scope keys, e.g. a run id, and
    with any columns that ``analysis_time``/``lookback_days`` refer to);
    ``aggregates`` comes from ``sentiment_aggregates`` and is joined on ``keys``.
    ``scope`` defaults to the keys besides the ticker.  Columns: *scope,
    ticker, analysis_time, lookback_days, final_score, sentiment, news_count,
    avg_confidence, bullish_count, bearish_count, neutral_count,
    failed_count, details, message.
    """
    joined = tickers.join(aggregates, list(keys), "left")
    has = F.col("news_count").isNotNull()
    scope = [k for k in keys if k != "ticker"] if scope is None else scope
    return joined.select(
        *scope,
        "ticker",
        analysis_time.alias("analysis_time"),
        F.when(has, lookback_days).cast("int").alias("lookback_days"),
        F.when(has, round2(F.col("raw_score"))).otherwise(F.lit(NO_NEWS_SCORE)).alias("final_score"),
        F.when(has, label(F.col("raw_score"))).otherwise(F.lit("neutral")).alias("sentiment"),
        F.coalesce("news_count", F.lit(0)).cast("long").alias("news_count"),
        F.when(has, round2(F.col("raw_confidence"))).alias("avg_confidence"),
        "bullish_count",
        "bearish_count",
        "neutral_count",
        "failed_count",
        "details",
        F.when(~has, F.lit(NO_NEWS_MESSAGE)).alias("message"),
    )
