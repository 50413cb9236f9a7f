"""Catalogue of ready-to-run jobs, each a function of (spark, base_dir).

``base_dir`` is the folder holding the landed tables (``feed_articles``,
``model_replies``, ``news_pages``, ``analysis_runs``, ``watch_entries``,
one Parquet dataset each).  Every job reads what it needs with declared
schemas and returns a DataFrame; jobs that save results write under the
session's shared folder (see ``tickertone.session.shared_dir``).  Keyword
parameters default to the standard daily report.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import aggregate, articles, feed as feed_ops, monitoring, replies as reply_ops
from tickertone.operators import certainty, consensus, day_sums, history, quiet_days, reports, score_model, scoring, sketches, verdict_audit
from tickertone.params import DEFAULT_LIST, DEFAULT_LOOKBACK_DAYS, DEFAULT_NEWS_LIMIT, RunParams
from tickertone.plans import requested_runs, restatements
from tickertone.plans.watchlist_run import analyze_ticker as analyze_one, run_watchlist
from tickertone.schemas import CURRENT_ARTICLES
from tickertone.session import job_dir
from tickertone.sinks import results as sinks, snapshot
from tickertone.sources import news_gaps, news_pages as pages_ops, news_service, tables, watchlists

# Reporting time of the standard daily report (UTC).
REPORT_AS_OF = "2026-03-29T12:00:00Z"
# Ticker of the single-ticker report.
REPORT_TICKER = "QZAX"
# Span of the daily history backfill.
HISTORY_FIRST_DAY = "2026-01-12"
HISTORY_LAST_DAY = "2026-03-29"
# Largest article limit whose cost is compared.
LARGEST_LIMIT = 50
# Span whose news should be stored completely.
FETCH_FIRST_DAY = "2026-01-05"
FETCH_LAST_DAY = "2026-03-28"
# The model whose verdicts count, and the one on trial.
SCORING_MODEL = "acme-llm/large-v3"
TRIAL_MODEL = "fenwick-lm/compact-2"
# Publication-to-arrival delay above which an article counts as late.
LATE_AFTER_HOURS = 24


def _params(as_of, lookback_days, news_limit, list_name=DEFAULT_LIST) -> RunParams:
    return RunParams(as_of=as_of, lookback_days=lookback_days, news_limit=news_limit, list_name=list_name)


def _window(spark, current_dir, p: RunParams) -> DataFrame | None:
    """The snapshot's articles of a run's days; None without a snapshot."""
    if current_dir is None:
        return None
    start, end = p.window
    return snapshot.read_current_window(spark, current_dir, start.date(), (end - dt.timedelta(days=1)).date())


def _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir=None, tickers=None):
    p = _params(as_of, lookback_days, news_limit, list_name)
    run = run_watchlist(
        tables.feed_articles(spark, base_dir),
        tables.model_replies(spark, base_dir),
        watchlists.run_tickers(tables.watch_entries(spark, base_dir), list_name, tickers),
        p,
        _window(spark, current_dir, p),
    )
    return run, p


def _runs_window(spark, current_dir, runs) -> DataFrame | None:
    """The snapshot's articles of the publication days that accepted runs cover; None without a snapshot or runs."""
    if current_dir is None:
        return None
    first, last = requested_runs.run_day_span(requested_runs.accepted_runs(runs))
    return None if first is None else snapshot.read_current_window(spark, current_dir, first, last)


def _current(spark, base_dir, columns=feed_ops.FEED_COLUMNS) -> DataFrame:
    return feed_ops.current_articles(tables.feed_articles(spark, base_dir), columns)


def _chosen(spark, base_dir) -> DataFrame:
    return reply_ops.chosen_verdicts(tables.model_replies(spark, base_dir))


def _list_dir(spark, name, list_name, base_dir, tickers=None) -> str:
    """A folder for one watchlist's saved runs, so lists analyzed at the same time stay apart."""
    return job_dir(spark, f"{name}/{watchlists.watchlist_folder(list_name, tickers)}", base_dir)


# ---------------------------------------------------------------- whole runs


def analyze_watchlist(
    spark: SparkSession,
    base_dir: str,
    list_name: str = DEFAULT_LIST,
    as_of: dt.datetime | str = REPORT_AS_OF,
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS,
    news_limit: int | None = DEFAULT_NEWS_LIMIT,
    out_dir: str | None = None,
    current_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Rank a watchlist by news tone; save results (JSON) and summary (CSV) under the run id.

    ``tickers``, when given, are analyzed instead of the named list.

    ``current_dir``, when given, is a current-articles table written by
    ``merge_feed_articles``; only its partitions for the lookback window are
    read, instead of deduplicating every raw delivery.
    """
    run, p = _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir, tickers)
    out_dir = out_dir or _list_dir(spark, "watchlist_runs", list_name, base_dir, tickers)
    return sinks.save_run(run.results, out_dir, p.run_id)


def analyze_ticker(
    spark: SparkSession,
    base_dir: str,
    ticker: str = REPORT_TICKER,
    as_of: dt.datetime | str = REPORT_AS_OF,
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS,
    news_limit: int | None = DEFAULT_NEWS_LIMIT,
    out_dir: str | None = None,
    current_dir: str | None = None,
) -> DataFrame:
    """One ticker's result row with article details; saved as JSON under ticker and run id."""
    p = _params(as_of, lookback_days, news_limit)
    return analyze_one(
        tables.feed_articles(spark, base_dir),
        tables.model_replies(spark, base_dir),
        ticker,
        p,
        out_dir=out_dir or job_dir(spark, "single_ticker_runs", base_dir),
        current=_window(spark, current_dir, p),
    )


def run_requested_analyses(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, current_dir: str | None = None
) -> DataFrame:
    """Every requested run with its own parameters and watchlist; saved per run id.

    With ``current_dir`` (a table written by ``merge_feed_articles``) only the
    publication days some run covers are read.
    """
    runs = tables.analysis_runs(spark, base_dir)
    return requested_runs.run_requested_analyses(
        tables.feed_articles(spark, base_dir),
        tables.model_replies(spark, base_dir),
        runs,
        tables.watch_entries(spark, base_dir),
        out_dir=out_dir or job_dir(spark, "requested_runs", base_dir),
        current=_runs_window(spark, current_dir, runs),
    )


def compare_runs(
    spark: SparkSession, base_dir: str, run_a: int | None = None, run_b: int | None = None, current_dir: str | None = None
) -> DataFrame:
    """Two requested runs side by side (by default the two smallest accepted run ids)."""
    runs = tables.analysis_runs(spark, base_dir)
    if run_a is None or run_b is None:
        first, second = requested_runs.first_two_accepted(runs)
        run_a = first if run_a is None else run_a
        run_b = second if run_b is None else run_b
    runs = runs.where(F.col("run_id").isin(run_a, run_b))
    results = requested_runs.run_results(
        tables.feed_articles(spark, base_dir), tables.model_replies(spark, base_dir),
        runs, tables.watch_entries(spark, base_dir), _runs_window(spark, current_dir, runs),
    )
    return requested_runs.compare_runs(requested_runs.ranked_summaries(results), run_a, run_b)


def score_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every requested run's scores as known at its time, beside today's."""
    return restatements.score_restatements(
        tables.feed_articles(spark, base_dir), tables.model_replies(spark, base_dir),
        tables.analysis_runs(spark, base_dir), tables.watch_entries(spark, base_dir),
    )


def scoring_cost_estimate(spark: SparkSession, base_dir: str, current_dir: str | None = None) -> DataFrame:
    """Prompts and characters each requested run needs, and how many replies are stored."""
    runs = tables.analysis_runs(spark, base_dir)
    return requested_runs.scoring_cost_estimate(
        tables.feed_articles(spark, base_dir), tables.model_replies(spark, base_dir),
        runs, tables.watch_entries(spark, base_dir), _runs_window(spark, current_dir, runs),
    )


# ----------------------------------------------------------- watchlists


def watchlist(spark: SparkSession, base_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Cleaned symbols of one watchlist."""
    return watchlists.watchlist(tables.watch_entries(spark, base_dir), list_name)


def normalize_watchlists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every watchlist cleaned at once, with first-added time and entry count."""
    return watchlists.normalize_watchlists(tables.watch_entries(spark, base_dir))


def watchlist_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles per ticker of every watchlist over the whole feed."""
    lists = watchlists.normalize_watchlists(tables.watch_entries(spark, base_dir))
    return monitoring.watchlist_coverage(lists, tables.feed_articles(spark, base_dir))


# ------------------------------------------------------------- news feed


def merge_feed_articles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the current-articles snapshot (latest delivery wins) and read it back."""
    path = out_dir or job_dir(spark, "current_articles", base_dir)
    snapshot.merge_into_snapshot(tables.feed_articles(spark, base_dir), path)
    return snapshot.read_snapshot(spark, path).select(*CURRENT_ARTICLES.names)


def validate_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Defect report per delivery; unusable deliveries go to a quarantine table with their
    problems, usable ones (with their fields) to the table read onward."""
    out_dir = out_dir or job_dir(spark, "feed_validation", base_dir)
    feed = tables.feed_articles(spark, base_dir)
    quarantine, usable, report_dir = (os.path.join(out_dir, name) for name in ("quarantine", "usable", "report"))
    feed_ops.validate_feed(feed).write.mode("overwrite").parquet(report_dir)
    report = spark.read.parquet(report_dir)
    report.where(~F.col("usable")).write.mode("overwrite").parquet(quarantine)
    feed_ops.usable_deliveries(feed).write.mode("overwrite").parquet(usable)
    return report


def redelivery_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields changed between an article's first and latest delivery."""
    return feed_ops.redelivery_changes(tables.feed_articles(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str, max_delay_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Articles first delivered long after publication."""
    return feed_ops.late_arrivals(tables.feed_articles(spark, base_dir), max_delay_hours)


def news_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct articles per ticker and publication day."""
    return monitoring.news_volume(tables.feed_articles(spark, base_dir))


def co_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles naming each pair of tickers together."""
    return monitoring.co_mentions(tables.feed_articles(spark, base_dir))


def approx_distinct_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct articles per ticker (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct_articles(tables.feed_articles(spark, base_dir))


def top_mentioned_tickers(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k tickers named in the most articles."""
    return sketches.top_mentioned_tickers(tables.feed_articles(spark, base_dir), k)


# ------------------------------------------------------- article selection


def ticker_filter(spark: SparkSession, base_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Articles naming the watchlist's tickers, once per ticker."""
    return articles.ticker_filter(_current(spark, base_dir, ("tickers",)), watchlist(spark, base_dir, list_name))


def lookback_filter(
    spark: SparkSession, base_dir: str, as_of: dt.datetime | str = REPORT_AS_OF, lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    current_dir: str | None = None,
) -> DataFrame:
    """Articles published within the lookback window of the run date."""
    p = _params(as_of, lookback_days, None)
    current = _window(spark, current_dir, p)
    return articles.lookback_filter(_current(spark, base_dir, ("published_utc",)) if current is None else current, p)


def normalize_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-field article per ticker with the documented defaults."""
    return articles.normalize_articles(_current(spark, base_dir, articles.ARTICLE_FIELDS))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized articles that have both a title and a description (keys only)."""
    return articles.drop_incomplete(normalize_articles(spark, base_dir)).select("ticker", "article_id")


def latest_n(spark: SparkSession, base_dir: str, news_limit: int = DEFAULT_NEWS_LIMIT) -> DataFrame:
    """Each ticker's newest articles over the whole feed, before the incomplete drop."""
    return articles.latest_n(_current(spark, base_dir, ("published_utc", "tickers")), news_limit)


def select_news(
    spark: SparkSession,
    base_dir: str,
    list_name: str = DEFAULT_LIST,
    as_of: dt.datetime | str = REPORT_AS_OF,
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS,
    news_limit: int | None = DEFAULT_NEWS_LIMIT,
    current_dir: str | None = None,
) -> DataFrame:
    """Each watchlist ticker's newest complete articles in the lookback window."""
    return _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)[0].selected


def news_by_ticker(spark: SparkSession, base_dir: str, list_name: str = DEFAULT_LIST, as_of=REPORT_AS_OF,
                   lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Selected articles nested per watchlist ticker (empty list without news)."""
    run, _ = _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)
    return articles.news_by_ticker(run.selected, run.tickers)


def render_prompts(spark: SparkSession, base_dir: str, list_name: str = DEFAULT_LIST, as_of=REPORT_AS_OF,
                   lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT,
                   template: str = scoring.DEFAULT_TEMPLATE, current_dir=None) -> DataFrame:
    """Scoring prompt of every selected article."""
    run, _ = _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)
    return scoring.render_prompts(run.selected, template)


def resume_scoring(spark: SparkSession, base_dir: str, list_name: str = DEFAULT_LIST, as_of=REPORT_AS_OF,
                   lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Selected articles still needing a model call."""
    run, _ = _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)
    return scoring.resume_scoring(run.selected, tables.model_replies(spark, base_dir))


# ------------------------------------------------------------ replies


def resolve_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reply that counts per ticker and article."""
    return reply_ops.resolve_replies(tables.model_replies(spark, base_dir))


def parse_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and verdict of every stored reply, with the neutral fallback."""
    return reply_ops.parse_replies(tables.model_replies(spark, base_dir))


def unwrap_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply text or failure message of every stored response."""
    return reply_ops.unwrap_replies(tables.model_replies(spark, base_dir))


def strip_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict text of every successful call, out of its Markdown fences."""
    return reply_ops.strip_fences(tables.model_replies(spark, base_dir))


def parse_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly parsed verdict fields of every successful call."""
    return reply_ops.parse_verdicts(tables.model_replies(spark, base_dir))


def apply_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen verdict per pair with the fallback marked."""
    return reply_ops.apply_fallback(tables.model_replies(spark, base_dir))


def article_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen verdict per pair with its weight."""
    return reply_ops.article_weights(tables.model_replies(spark, base_dir))


def classify_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label of each ticker's weighted score over all its chosen verdicts."""
    return aggregate.classify_score(_chosen(spark, base_dir))


def failure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call outcomes per model and day."""
    replies = tables.model_replies(spark, base_dir)
    return monitoring.failure_report(replies)


def publisher_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted tone of scored articles per publisher."""
    return monitoring.publisher_sentiment(tables.feed_articles(spark, base_dir), _chosen(spark, base_dir))


def estimate_unscored_news(spark: SparkSession, base_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Estimated score of news without a usable verdict, from a model fitted to the stored verdicts.

    Every fit is kept with its error in a folder of its own; ``model_dir`` names an earlier model to use instead.
    """
    out_dir = out_dir or os.path.join(job_dir(spark, "score_models", base_dir), uuid.uuid4().hex)
    return score_model.estimate_unscored_news(
        tables.feed_articles(spark, base_dir), tables.model_replies(spark, base_dir), out_dir, model_dir
    )


def ticker_span_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticker's score over the spans of days that the requested runs cover, from all its news."""
    spans = requested_runs.run_spans(requested_runs.accepted_runs(tables.analysis_runs(spark, base_dir)))
    sums = day_sums.daily_sums(tables.feed_articles(spark, base_dir), _chosen(spark, base_dir))
    return day_sums.span_scores(day_sums.day_blocks(sums), spans)


def tone_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a ticker's tone shifted for good."""
    return day_sums.tone_shifts(day_sums.daily_sums(tables.feed_articles(spark, base_dir), _chosen(spark, base_dir)))


def consensus_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One label per ticker and article from the verdicts of the scoring model and of those on trial."""
    replies = tables.model_replies(spark, base_dir).unionByName(tables.read_table(spark, base_dir, "trial_replies"))
    return consensus.consensus_labels(consensus.model_votes(replies)).labels


def label_score_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable verdicts whose label contradicts their score."""
    return monitoring.label_score_conflicts(reply_ops.parse_replies(tables.model_replies(spark, base_dir)))


def reply_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles scored more than once with differing labels."""
    return monitoring.reply_disagreement(reply_ops.parse_replies(tables.model_replies(spark, base_dir)))


def model_agreement(spark: SparkSession, base_dir: str, model_a: str = SCORING_MODEL, model_b: str = TRIAL_MODEL) -> DataFrame:
    """How far a model on trial agrees with the scoring model, per day."""
    in_use = tables.model_replies(spark, base_dir).where(F.col("model") == model_a)
    on_trial = tables.read_table(spark, base_dir, "trial_replies").where(F.col("model") == model_b)
    return verdict_audit.model_agreement(in_use, on_trial)


def stale_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts on articles whose text the feed has corrected since."""
    return verdict_audit.stale_verdicts(tables.feed_articles(spark, base_dir), tables.model_replies(spark, base_dir))


def score_drivers(spark: SparkSession, base_dir: str, list_name: str = DEFAULT_LIST, as_of=REPORT_AS_OF,
                  lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """How far each selected article moves its ticker's score."""
    return verdict_audit.score_drivers(attach_article(spark, base_dir, list_name, as_of, lookback_days, news_limit, current_dir=current_dir))


def score_certainty(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF, lookback_days=DEFAULT_LOOKBACK_DAYS,
                    news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Chance of each label, and range of scores, of every watchlist symbol if its articles were drawn again."""
    p = _params(as_of, lookback_days, news_limit)
    symbols = normalize_watchlists(spark, base_dir).select("ticker").distinct()
    run = run_watchlist(
        tables.feed_articles(spark, base_dir), tables.model_replies(spark, base_dir), symbols, p, _window(spark, current_dir, p)
    )
    return certainty.score_certainty(run.attached)


def news_limit_tradeoff(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF, lookback_days=DEFAULT_LOOKBACK_DAYS,
                        max_limit: int = LARGEST_LIMIT, current_dir=None) -> DataFrame:
    """Model calls and distortion of scores under every article limit, over all watchlist symbols."""
    p = _params(as_of, lookback_days, max_limit)
    return certainty.news_limit_tradeoff(
        tables.feed_articles(spark, base_dir), _chosen(spark, base_dir), normalize_watchlists(spark, base_dir), p, max_limit,
        _window(spark, current_dir, p),
    )


def score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of readable scores per ticker."""
    return sketches.score_quantiles(reply_ops.apply_fallback(tables.model_replies(spark, base_dir)))


def reply_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate latency percentiles per model and day."""
    return sketches.reply_latency_percentiles(tables.model_replies(spark, base_dir))


# ------------------------------------------------------ aggregation steps


def attach_article(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                   lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Each selected article with its one verdict."""
    return _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)[0].attached


def fill_no_news(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                 lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Every watchlist ticker with its article count and the no-news result where it has none."""
    run, _ = _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)
    return aggregate.fill_no_news(run.tickers, run.selected)


def label_counts(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                 lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Article and label counts per ticker."""
    return aggregate.label_counts(attach_article(spark, base_dir, list_name, as_of, lookback_days, news_limit, current_dir=current_dir))


def weighted_score(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                   lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Confidence-weighted score per ticker, raw and rounded."""
    return aggregate.weighted_score(attach_article(spark, base_dir, list_name, as_of, lookback_days, news_limit, current_dir=current_dir))


def avg_confidence(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                   lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Mean confidence per ticker."""
    return aggregate.avg_confidence(attach_article(spark, base_dir, list_name, as_of, lookback_days, news_limit, current_dir=current_dir))


def collect_details(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                    lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Scored articles nested per ticker, newest first."""
    return aggregate.collect_details(attach_article(spark, base_dir, list_name, as_of, lookback_days, news_limit, current_dir=current_dir))


def ticker_results(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                   lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Full result row of every watchlist ticker."""
    return _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)[0].results


def summary_table(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                  lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Eight-column summary of the watchlist's results."""
    return _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)[0].summary


def rank_tickers(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                 lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Rank, ticker and score."""
    return reports.rank_tickers(summary_table(spark, base_dir, list_name, as_of, lookback_days, news_limit, current_dir=current_dir))


def label_lists(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Bullish and bearish tickers in rank order."""
    return reports.label_lists(_run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)[0].ranked)


def market_average(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                   lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Ticker count and average rounded score."""
    return reports.market_average(summary_table(spark, base_dir, list_name, as_of, lookback_days, news_limit, current_dir=current_dir))


def ticker_cards(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                 lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Display card fields per ticker."""
    return reports.ticker_cards(ticker_results(spark, base_dir, list_name, as_of, lookback_days, news_limit, current_dir=current_dir))


def article_lines(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                  lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Display line fields per article of each ticker result."""
    return reports.article_lines(ticker_results(spark, base_dir, list_name, as_of, lookback_days, news_limit, current_dir=current_dir))


def leaderboard_lines(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                      lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Fixed-width leaderboard line per ranked ticker."""
    return reports.leaderboard_lines(_run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)[0].ranked)


def score_bands(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Reading band of each watchlist ticker's unrounded score."""
    run, _ = _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)
    raw = F.coalesce(F.col("raw_score"), F.lit(aggregate.NO_NEWS_SCORE))
    return run.tickers.join(run.aggregates, "ticker", "left").select("ticker", reports.score_band(raw).alias("band"))


# ------------------------------------------------------------- saved runs


def write_results_json(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                       lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, out_dir=None, current_dir=None) -> DataFrame:
    """Save every ticker result as JSON under the run id; returns the records read back."""
    run, p = _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)
    out_dir = out_dir or _list_dir(spark, "watchlist_runs", list_name, base_dir)
    sinks.write_results_json(run.results, out_dir, p.run_id)
    return sinks.read_results_json(spark, out_dir, p.run_id)


def write_summary_csv(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                      lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, out_dir=None, current_dir=None) -> DataFrame:
    """Save the ranked summary as CSV under the run id; returns the file read back."""
    run, p = _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)
    out_dir = out_dir or _list_dir(spark, "watchlist_runs", list_name, base_dir)
    sinks.write_summary_csv(run.ranked, out_dir, p.run_id)
    return sinks.read_summary_csv(spark, out_dir, p.run_id)


def write_ticker_json(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                      lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, out_dir=None, current_dir=None) -> DataFrame:
    """Save each ticker's result as its own JSON record; returns the records read back."""
    run, p = _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)
    out_dir = out_dir or _list_dir(spark, "ticker_runs", list_name, base_dir)
    sinks.write_ticker_json(run.results, out_dir, p.run_id)
    return sinks.read_ticker_json(spark, out_dir, p.run_id)


def saved_result_articles(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                          lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, out_dir=None, current_dir=None) -> DataFrame:
    """Saved ticker results read back with the declared schema, one row per scored article."""
    out_dir = out_dir or _list_dir(spark, "watchlist_runs", list_name, base_dir)
    saved = write_results_json(spark, base_dir, list_name, as_of, lookback_days, news_limit, out_dir, current_dir=current_dir)
    return sinks.saved_result_articles(saved)


# ------------------------------------------------------------- news pages


def news_requests(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                  lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT) -> DataFrame:
    """One news request per watchlist ticker; negative parameters give no rows."""
    tickers = watchlist(spark, base_dir, list_name)
    try:
        p = _params(as_of, lookback_days, news_limit, list_name)
    except ValueError:
        return news_service.news_requests(tickers, _params(as_of, None, None, list_name)).limit(0)
    return news_service.news_requests(tickers, p)


def page_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every fetched page."""
    return pages_ops.page_outcomes(tables.news_pages(spark, base_dir))


def unwrap_news(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw article elements of every readable page."""
    return pages_ops.unwrap_news(tables.news_pages(spark, base_dir))


def ingest_news_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalized article rows of every readable page; unreadable pages are quarantined."""
    import os

    out_dir = out_dir or job_dir(spark, "page_ingest", base_dir)
    pages_ops.write_ingested_pages(tables.news_pages(spark, base_dir), out_dir)
    return spark.read.parquet(os.path.join(out_dir, "page_articles"))


def resolve_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One page per repeated request, the latest fetch winning."""
    return pages_ops.resolve_pages(tables.news_pages(spark, base_dir))


def plan_news_backfill(spark: SparkSession, base_dir: str, first_day=FETCH_FIRST_DAY, last_day=FETCH_LAST_DAY) -> DataFrame:
    """Requests for the days on which some watchlist ticker's news was never completely fetched."""
    return news_gaps.plan_news_backfill(normalize_watchlists(spark, base_dir), tables.news_pages(spark, base_dir), first_day, last_day)


# ------------------------------------------------------------ history


def daily_ticker_scores(spark: SparkSession, base_dir: str, first_day=HISTORY_FIRST_DAY, last_day=HISTORY_LAST_DAY,
                        lookback_days: int = DEFAULT_LOOKBACK_DAYS, news_limit: int = DEFAULT_NEWS_LIMIT,
                        current_dir: str | None = None) -> DataFrame:
    """Every ticker's daily news score over the span, on days it had news.

    With ``current_dir`` only the publication days the span's windows cover are read.
    """
    current = None
    if current_dir is not None:
        first = dt.date.fromisoformat(str(first_day)) - dt.timedelta(days=lookback_days)
        current = snapshot.read_current_window(spark, current_dir, first, dt.date.fromisoformat(str(last_day)))
    return history.daily_ticker_scores(
        tables.feed_articles(spark, base_dir), _chosen(spark, base_dir), first_day, last_day, lookback_days,
        news_limit, current,
    )


def label_transitions(spark: SparkSession, base_dir: str, first_day=HISTORY_FIRST_DAY, last_day=HISTORY_LAST_DAY,
                      current_dir: str | None = None) -> DataFrame:
    """Days on which a ticker's daily label changed."""
    return history.label_transitions(daily_ticker_scores(spark, base_dir, first_day, last_day, current_dir=current_dir))


def estimate_quiet_days(spark: SparkSession, base_dir: str, first_day=HISTORY_FIRST_DAY, last_day=HISTORY_LAST_DAY,
                        current_dir: str | None = None) -> DataFrame:
    """Estimated scores for each ticker's days without news, from the tickers named with it."""
    feed = tables.feed_articles(spark, base_dir)
    daily = daily_ticker_scores(spark, base_dir, first_day, last_day, current_dir=current_dir)
    symbols = articles.mentions(feed.select("tickers")).distinct()
    return quiet_days.estimate_quiet_days(symbols, daily, monitoring.co_mentions(feed), first_day, last_day)


# ------------------------------------------------------------ trends


def ticker_news_freshness(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                          lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Age of each watchlist ticker's newest selected article at the run time, so scores
    resting on stale news stand out."""
    run, p = _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)
    return reports.news_freshness(run.tickers, run.selected, p.as_of)


def sentiment_momentum(spark, base_dir, list_name=DEFAULT_LIST, as_of=REPORT_AS_OF,
                       lookback_days=DEFAULT_LOOKBACK_DAYS, news_limit=DEFAULT_NEWS_LIMIT, current_dir=None) -> DataFrame:
    """Each watchlist ticker's score now against the run one lookback period earlier."""
    now = _run(spark, base_dir, as_of, lookback_days, news_limit, list_name, current_dir)[0]
    p = _params(as_of, lookback_days, news_limit, list_name)
    earlier = p.as_of - dt.timedelta(days=p.lookback_days)
    before = _run(spark, base_dir, earlier, lookback_days, news_limit, list_name, current_dir)[0]
    return reports.momentum(now.summary, before.summary)
