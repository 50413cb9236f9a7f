"""Daily backfill of every ticker's news score, and the days its label changed.

Instead of running the watchlist job once per day, each article is copied to
the days whose lookback window holds it (at most lookback_days + 1 copies),
and the newest-N selection, verdict join and aggregation run once, grouped by
(ticker, day).  The per-group limit is planned as a partial limit before the
shuffle, so a heavily covered ticker never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numbers import round2
from tickertone.functions.timeparse import as_utc, parse_published, utc_date
from tickertone.operators.aggregate import label, sentiment_aggregates
from tickertone.operators.articles import flag_complete, mentions, newest_first
from tickertone.operators.feed import current_articles
from tickertone.operators.replies import attach_article
from tickertone.params import DEFAULT_LOOKBACK_DAYS, DEFAULT_NEWS_LIMIT


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return as_utc(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def daily_ticker_scores(
    feed: DataFrame,
    verdicts: DataFrame,
    first_day: dt.date | str,
    last_day: dt.date | str,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    news_limit: int = DEFAULT_NEWS_LIMIT,
    current: DataFrame | None = None,
) -> DataFrame:
    """Each ticker's score as of every day of the span on which it had news.

    ``verdicts`` are chosen verdicts per (ticker, article_id); ``current``
    may hold the current-articles table (else derived from ``feed``).
    Columns: ticker, day, score, sentiment, news_count, avg_confidence.
    """
    first, last = _as_date(first_day), _as_date(last_day)
    fields = ("published_utc", "_complete", "tickers")
    current = current_articles(flag_complete(feed), fields) if current is None else flag_complete(current)
    timed = current.select("article_id", "tickers", "_complete", parse_published(F.col("published_utc")).alias("published_ts"))
    timed = timed.where(F.col("published_ts").isNotNull())
    pub_day = utc_date(F.col("published_ts"))
    lo = F.greatest(pub_day, F.lit(first))
    hi = F.least(F.date_add(pub_day, lookback_days), F.lit(last))
    spread = timed.where(lo <= hi).withColumn("day", F.explode(F.sequence(lo, hi)))
    ranked = mentions(spread).withColumn("position", F.row_number().over(newest_first("ticker", "day")))
    selected = ranked.where(F.col("position") <= news_limit).where("_complete")
    attached = attach_article(selected, verdicts, keys=("ticker", "day"), carried=())
    aggs = sentiment_aggregates(attached, keys=("ticker", "day"), with_details=False)
    return aggs.select(
        "ticker",
        "day",
        round2(F.col("raw_score")).alias("score"),
        label(F.col("raw_score")).alias("sentiment"),
        "news_count",
        round2(F.col("raw_confidence")).alias("avg_confidence"),
    )


def label_transitions(daily: DataFrame) -> DataFrame:
    """Days on which a ticker's label differs from its previous day with news.

    Each ticker's window holds at most one row per day of the span.
    Columns: ticker, day, prev_day, prev_sentiment, sentiment, score_change.
    """
    order = Window.partitionBy("ticker").orderBy("day")
    lagged = daily.select(
        "ticker",
        "day",
        F.lag("day").over(order).alias("prev_day"),
        F.lag("sentiment").over(order).alias("prev_sentiment"),
        "sentiment",
        (F.col("score") - F.lag("score").over(order)).alias("score_change"),
    )
    return lagged.where(F.col("prev_day").isNotNull() & (F.col("sentiment") != F.col("prev_sentiment")))
