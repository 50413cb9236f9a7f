"""How far a ticker's score depends on which of its articles happened to count."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.timeparse import parse_published
from tickertone.operators.aggregate import BEARISH_AT, BULLISH_AT, NO_NEWS_SCORE, label, scaled_weight, weighted_mean
from tickertone.operators.articles import flag_complete, in_window, mentions, newest_first
from tickertone.operators.feed import current_articles
from tickertone.operators.replies import attach_article
from tickertone.params import RunParams
from tickertone.session import materialize

# Puts a probability within 0.004 of the true one, five times out of six.
REDRAWS = 20_000


def _redraw(redraws: int, bullish_at: float, bearish_at: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def summary(ticker: str, scores, weights) -> tuple:
        import numpy as np

        scores, weights = np.asarray(scores, float), np.asarray(weights, float)
        n = len(scores)
        # The ticker picks the seed, so every run agrees.
        counts = np.random.default_rng(zlib.crc32(ticker.encode())).multinomial(n, np.full(n, 1 / n), size=redraws)
        total = counts @ weights
        # Measured from a cut, scores that all lie on it give exactly 0.
        above = lambda cut: counts @ (weights * (scores - cut)) / total
        bullish, bearish = np.mean(above(bullish_at) >= -1e-9), np.mean(above(bearish_at) <= 1e-9)
        low, high = np.quantile(above(scores.min()) + scores.min(), [0.05, 0.95], method="inverted_cdf")
        return ticker, n, bullish, max(0.0, 1 - bullish - bearish), bearish, low, high

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["ticker", "articles", "p_bullish", "p_neutral", "p_bearish", "low", "high"]
        for batch in batches:
            yield pd.DataFrame([summary(*row) for row in batch.itertuples(index=False)], columns=columns)

    return run


def score_certainty(attached: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """The chance of each label, and the range of scores, if a ticker's articles were drawn again.

    A redraw takes as many of the ticker's articles as it has, at random with replacement.  ``attached`` holds the
    selected articles with their verdicts, at most the run's limit per ticker.  Columns: ticker, articles, p_bullish,
    p_neutral, p_bearish, low, high (the 5th and 95th percentile).
    """
    verdict = F.struct("position", "score", scaled_weight(F.col("confidence")).alias("weight"))
    nested = attached.groupBy("ticker").agg(F.array_sort(F.collect_list(verdict)).alias("v"))
    return nested.select("ticker", "v.score", "v.weight").mapInPandas(
        _redraw(redraws, BULLISH_AT, BEARISH_AT),
        "ticker string, articles long, p_bullish double, p_neutral double, p_bearish double, low double, high double",
    )


def news_limit_tradeoff(
    feed: DataFrame, verdicts: DataFrame, tickers: DataFrame, params: RunParams, max_limit: int, current: DataFrame | None = None
) -> DataFrame:
    """What every article limit up to ``max_limit`` costs in calls, and how far it moves scores from those of all news.

    Only tickers with a complete article in the lookback window count.  Just the newest ``max_limit`` articles per
    ticker are ranked; the scores of all news are plain sums.  Columns: news_limit, calls, label_changes, mean_change.
    """
    fields = ("published_utc", "_complete", "tickers")
    current = current_articles(flag_complete(feed), fields) if current is None else flag_complete(current)
    timed = current.select("article_id", "tickers", "_complete", parse_published(F.col("published_utc")).alias("published_ts"))
    named = materialize(mentions(in_window(timed, params)).join(tickers.select("ticker").distinct(), "ticker", "left_semi"))

    def scored(articles: DataFrame) -> DataFrame:
        return attach_article(articles.where("_complete"), verdicts, carried=())

    raw = weighted_mean(F.col("score"), F.col("confidence"))
    full = scored(named.withColumn("position", F.lit(0))).groupBy("ticker").agg(raw.alias("full_score"))
    ranked = named.withColumn("position", F.row_number().over(newest_first("ticker"))).where(F.col("position") <= max_limit)
    counted = scored(ranked).withColumn("news_limit", F.explode(F.sequence("position", F.lit(max_limit))))
    limited = counted.groupBy("ticker", "news_limit").agg(F.count(F.lit(1)).alias("calls"), raw.alias("limited_score"))
    every = full.withColumn("news_limit", F.explode(F.sequence(F.lit(1), F.lit(max_limit))))
    both = every.join(limited, ["ticker", "news_limit"], "left").withColumn(
        "limited_score", F.coalesce("limited_score", F.lit(NO_NEWS_SCORE))
    )
    sums = both.groupBy("news_limit").agg(
        F.sum("calls").alias("calls"), F.count_if(label(F.col("limited_score")) != label(F.col("full_score"))).alias("label_changes"),
        F.avg(F.abs(F.col("limited_score") - F.col("full_score"))).alias("mean_change"),
    )
    limits = feed.sparkSession.range(1, max_limit + 1).select(F.col("id").cast("int").alias("news_limit"))
    return limits.join(sums, "news_limit", "left").select(
        "news_limit", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("calls", "label_changes")], "mean_change"
    )
