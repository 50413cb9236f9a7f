"""The whole job live: fetch news from the provider, score it with the hosted
model, aggregate, rank and save.

Fetched pages and model replies are written to the store before anything
reads them, so later steps, task retries and re-runs never call the paid
services again for the same run.  A restart fetches only pages that are not
stored or whose fetch failed, and calls the model only for articles without a usable reply.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.aggregate import sentiment_aggregates, ticker_results
from tickertone.operators.articles import drop_incomplete
from tickertone.operators.replies import attach_article, chosen_verdicts
from tickertone.operators.reports import summary_table, with_rank
from tickertone.operators.scoring import DEFAULT_CONCURRENCY, Scorer, render_prompts, resume_scoring, score_articles, store_replies
from tickertone.params import RunParams
from tickertone.schemas import MODEL_REPLIES
from tickertone.sources.news_pages import ingest_news_pages, page_outcomes
from tickertone.sources.news_service import Transport, fetch_missing_pages, news_requests

CALLS_PER_ROUND = 1_000
SUMMARY_COLUMNS = ("ticker", "score", "sentiment", "news_count", "avg_confidence", "bullish", "bearish", "neutral")


def score_missing(
    articles: DataFrame, prompts: DataFrame, path: str, scorer: Scorer, model: str, concurrency: int, calls_per_task: int
) -> DataFrame:
    """Call the model for articles without a usable reply at ``path`` and store the replies there, in
    rounds of about ``CALLS_PER_ROUND``, so a stop loses at most one round; returns the stored replies."""
    spark = articles.sparkSession
    spark.createDataFrame([], MODEL_REPLIES).write.mode("ignore").parquet(path)
    todo = resume_scoring(articles, spark.read.schema(MODEL_REPLIES).parquet(path)).select("ticker", "article_id")
    rounds = -(-todo.count() // CALLS_PER_ROUND)
    for part in range(rounds):
        due = todo.where(F.pmod(F.xxhash64("ticker", "article_id"), F.lit(rounds)) == part)
        called = prompts.join(due, ["ticker", "article_id"], "left_semi")
        store_replies(score_articles(called, scorer, model, concurrency, calls_per_task=calls_per_task), path)
    return spark.read.schema(MODEL_REPLIES).parquet(path)


def analyze_watchlist_live(
    tickers: DataFrame,
    params: RunParams,
    transport: Transport,
    scorer: Scorer,
    model: str,
    store_dir: str,
    concurrency: int = DEFAULT_CONCURRENCY,
    calls_per_task: int = 1,
    prompts_of: Callable[[DataFrame], DataFrame] = render_prompts,
) -> DataFrame:
    """Rank the watchlist ``tickers`` from freshly fetched and scored news.

    Model calls run in at most ``concurrency`` tasks with ``calls_per_task``
    calls in flight each.  ``prompts_of`` turns articles into prompt rows, all
    of whose columns reach the scorer.  The outcome of every fetch is saved too,
    so a failed one is not taken for a ticker without news.

    Returns the ranked summary (rank and the eight summary columns); results
    and summary are also saved under the run id in ``store_dir``, which should
    be the watchlist's own (``watchlist_folder``): runs of other lists at the same
    time have the same run id.
    """
    from tickertone.sinks.results import write_results_json, write_summary_csv

    run_dir = os.path.join(store_dir, f"run_id={params.run_id}")
    pages = fetch_missing_pages(news_requests(tickers, params), transport, os.path.join(run_dir, "pages"), concurrency)
    articles = drop_incomplete(ingest_news_pages(pages))
    page_outcomes(pages).write.mode("overwrite").parquet(os.path.join(run_dir, "page_outcomes"))
    prompts = prompts_of(articles.dropDuplicates(["ticker", "article_id"]))
    replies_path = os.path.join(run_dir, "replies")
    verdicts = chosen_verdicts(score_missing(articles, prompts, replies_path, scorer, model, concurrency, calls_per_task))
    attached = attach_article(articles, verdicts)
    results = ticker_results(
        tickers.select("ticker"), sentiment_aggregates(attached), F.lit(params.as_of), F.lit(params.lookback_days)
    )
    ranked = with_rank(summary_table(results)).select("rank", *SUMMARY_COLUMNS)
    write_results_json(results, store_dir, params.run_id)
    write_summary_csv(ranked, store_dir, params.run_id)
    return ranked
