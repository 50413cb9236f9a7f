"""Rank a watchlist's tickers by the confidence-weighted tone of their recent news.

The flow, per ticker and without any loop over tickers:

    feed -> latest delivery per article -> lookback window -> ticker match
         -> newest N per ticker -> drop incomplete -> chosen stored verdict
         -> weighted score, label, counts, details -> no-news fill -> rank

Stored replies are read only for the selected (ticker, article) pairs: the
selection is bounded by news_limit times the counted watchlist size, so its
keys are broadcast and the reply table is filtered map-side before the
per-pair reply resolution.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.aggregate import sentiment_aggregates, ticker_results
from tickertone.operators.articles import CHOICE_FIELDS, select_news
from tickertone.operators.feed import current_articles
from tickertone.operators.replies import attach_article, chosen_verdicts
from tickertone.operators.reports import summary_table, with_rank
from tickertone.operators.sizing import broadcast_if_bounded, checked_broadcast
from tickertone.params import RunParams
from tickertone.session import materialize
from tickertone.sources.watchlists import watchlist

SUMMARY_COLUMNS = ("ticker", "score", "sentiment", "news_count", "avg_confidence", "bullish", "bearish", "neutral")


@dataclasses.dataclass
class WatchlistRun:
    """Intermediate frames of one watchlist run (all lazy)."""

    tickers: DataFrame
    selected: DataFrame
    attached: DataFrame
    aggregates: DataFrame
    results: DataFrame

    @property
    def summary(self) -> DataFrame:
        return summary_table(self.results)

    @property
    def ranked(self) -> DataFrame:
        return with_rank(self.summary).select("rank", *SUMMARY_COLUMNS)


def verdicts_for(selected: DataFrame, replies: DataFrame, bound_rows: int | None) -> DataFrame:
    """Chosen verdicts of the selected (ticker, article_id) pairs only."""
    keys = selected.select("ticker", "article_id").distinct()
    if bound_rows is not None:
        keys = broadcast_if_bounded(keys, bound_rows)
    return chosen_verdicts(replies.join(keys, ["ticker", "article_id"], "left_semi"))


def run_watchlist(
    feed: DataFrame, replies: DataFrame, tickers: DataFrame, params: RunParams, current: DataFrame | None = None
) -> WatchlistRun:
    """Build every stage of a run for the given watchlist tickers (column ``ticker``).

    ``current`` may hold the current-articles table (one row per article,
    e.g. read with ``read_current_window``); otherwise it is derived from
    the raw ``feed`` deliveries.
    """
    small, rows = checked_broadcast(tickers.select("ticker"))
    texts = feed if current is None else current
    if current is None:
        current = current_articles(feed, CHOICE_FIELDS)
    # At most news_limit rows per watchlist ticker; read by two branches below.
    selected = materialize(select_news(current, texts, small, params, tickers_rows=rows))
    verdicts = verdicts_for(selected, replies, rows * params.news_limit)
    attached = attach_article(selected, verdicts)
    aggregates = sentiment_aggregates(attached)
    results = ticker_results(small, aggregates, F.lit(params.as_of), F.lit(params.lookback_days))
    return WatchlistRun(tickers=small, selected=selected, attached=attached, aggregates=aggregates, results=results)


def run_named_watchlist(
    feed: DataFrame, replies: DataFrame, entries: DataFrame, params: RunParams, current: DataFrame | None = None
) -> WatchlistRun:
    """``run_watchlist`` for the list named by ``params.list_name``."""
    return run_watchlist(feed, replies, watchlist(entries, params.list_name), params, current)


def analyze_ticker(
    feed: DataFrame,
    replies: DataFrame,
    ticker: str,
    params: RunParams,
    out_dir: str | None = None,
    current: DataFrame | None = None,
) -> DataFrame:
    """Result row of one ticker (trimmed and upper-cased), with article details.

    With ``out_dir`` the result is also saved as JSON under the ticker and run id.
    """
    spark = feed.sparkSession
    symbol = ticker.strip().upper()
    tickers = spark.createDataFrame([(symbol,)], "ticker string")
    results = run_watchlist(feed, replies, tickers, params, current).results
    if out_dir is not None:
        from tickertone.sinks.results import write_ticker_json

        # Saved as one of many: other tickers of the same run id stay.
        write_ticker_json(results.withColumn("run_id", F.lit(str(params.run_id))), out_dir)
    return results
