"""Execute every requested analysis run with its own parameters and watchlist.

All runs are processed in one set of Spark jobs.  Runs that ask for a ticker on
the same day with the same lookback and limit share one window, whose news is
chosen and scored once.  Windows are joined to articles on (ticker, publication
day), of which only a day's newest can count, so a popular ticker adds no more
to the join than its limit for each day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import clean_symbol, clean_symbol_array
from tickertone.functions.timeparse import parse_published, utc_date
from tickertone.operators.aggregate import sentiment_aggregates, ticker_results
from tickertone.operators.articles import CHOICE_FIELDS, UNKNOWN, drop_incomplete, mentions, newest_first
from tickertone.operators.feed import current_articles
from tickertone.operators.replies import attach_article, chosen_verdicts
from tickertone.operators.reports import summary_table, with_rank
from tickertone.session import materialize, store_groups
from tickertone.params import DEFAULT_LIST, DEFAULT_LOOKBACK_DAYS, DEFAULT_NEWS_LIMIT

COMPLETED = "completed_runs"
RUNS_PER_GROUP = 1_000  # runs saved, and recorded, together
WINDOW = ("ticker", "run_day", "lookback", "news_limit")
SUMMARY_COLUMNS = ("ticker", "score", "sentiment", "news_count", "avg_confidence", "bullish", "bearish", "neutral")


def _with_default(col: F.Column, default: int) -> F.Column:
    return F.when(col.isNull() | (col == 0), F.lit(default)).otherwise(col)


def run_parameters(runs: DataFrame) -> DataFrame:
    """Resolved parameters of every run with a rejection reason, if any.

    Columns: run_id, as_of, lookback, news_limit, list_name, tickers, reason.
    """
    lookback = _with_default(F.col("lookback_days"), DEFAULT_LOOKBACK_DAYS)
    limit = _with_default(F.col("news_limit"), DEFAULT_NEWS_LIMIT)
    resolved = runs.select(
        "run_id", "as_of", lookback.alias("lookback"), limit.alias("limit"), "list_name", "tickers"
    )
    reason = (
        F.when(F.col("lookback") < 0, F.lit("negative lookback_days"))
        .when(F.col("limit") < 0, F.lit("negative news_limit"))
    )
    return resolved.withColumn("reason", reason).withColumnRenamed("limit", "news_limit")


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Runs that cannot be executed, with the reason.  Columns: run_id, reason."""
    return run_parameters(runs).where(F.col("reason").isNotNull()).select("run_id", "reason")


def accepted_runs(runs: DataFrame) -> DataFrame:
    return run_parameters(runs).where(F.col("reason").isNull()).drop("reason")


def run_watchlists(accepted: DataFrame, entries: DataFrame) -> DataFrame:
    """Each accepted run's cleaned watchlist with its parameters.

    Explicit tickers win; otherwise the named list, or the default list when
    no name is given.  Columns: run_id, ticker, as_of, run_day, lookback, news_limit.
    """
    explicit_given = F.col("tickers").isNotNull() & (F.size("tickers") > 0)
    explicit = accepted.where(explicit_given).select(
        "run_id", F.explode(clean_symbol_array(F.col("tickers"))).alias("ticker")
    )
    named = accepted.where(~explicit_given).select(
        "run_id", F.coalesce("list_name", F.lit(DEFAULT_LIST)).alias("list_name")
    )
    lists = (
        entries.select("list_name", clean_symbol(F.col("ticker")).alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )
    from_lists = named.join(lists, "list_name").select("run_id", "ticker")
    params = accepted.select("run_id", "as_of", utc_date(F.col("as_of")).alias("run_day"), "lookback", "news_limit")
    return explicit.unionByName(from_lists).join(params, "run_id")


def newest_in_windows(dated: DataFrame, watch: DataFrame, max_limit: int) -> DataFrame:
    """The newest articles of every window in ``watch``, up to its news_limit, incomplete ones included.

    ``dated`` has one row per ticker and article with published_ts and its
    ``day``.  ``max_limit`` is the largest news_limit.  Columns: *WINDOW,
    position, and those of ``dated``.
    """
    of_day = dated.withColumn("position", F.row_number().over(newest_first("ticker", "day")))
    able = of_day.where(F.col("position") <= F.lit(max_limit)).drop("position")
    days = F.sequence(F.date_sub(F.col("run_day"), F.col("lookback")), F.col("run_day"))
    joined = able.join(watch.select(*WINDOW).distinct().withColumn("day", F.explode(days)), ["ticker", "day"])
    ranked = joined.withColumn("position", F.row_number().over(newest_first(*WINDOW)))
    return ranked.where(F.col("position") <= F.lit(max_limit)).where(F.col("position") <= F.col("news_limit"))


def select_window_news(feed: DataFrame, watch: DataFrame, max_limit: int, current: DataFrame | None = None) -> DataFrame:
    """The articles chosen for every window, without their text.

    ``current`` may hold the current-articles table; otherwise it is derived
    from raw ``feed`` deliveries.  Columns: *WINDOW, article_id, received_ts,
    position.
    """
    if current is None:
        current = current_articles(feed, CHOICE_FIELDS)
    flat = current.select(
        "article_id", "received_ts", "tickers", parse_published(F.col("published_utc")).alias("published_ts")
    ).where(F.col("published_ts").isNotNull())
    dated = mentions(flat).withColumn("day", utc_date(F.col("published_ts")))
    return newest_in_windows(dated, watch, max_limit).select(*WINDOW, "article_id", "received_ts", "position")


def chosen_texts(chosen: DataFrame, texts: DataFrame, *columns: str | F.Column) -> DataFrame:
    """``columns`` of each chosen ticker and article, once; incomplete articles are left out.

    ``texts`` is the feed, which can hold exact copies of a delivery, or a
    current-articles table.  Columns: ticker, article_id, *columns.
    """
    pairs = chosen.select("ticker", "article_id", "received_ts").distinct()
    found = drop_incomplete(texts).select("article_id", "received_ts", *columns).join(pairs, ["article_id", "received_ts"])
    return found.drop("received_ts").dropDuplicates(["ticker", "article_id"])


def replies_to(replies: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen verdict of every chosen ticker and article."""
    keys = chosen.select("ticker", "article_id").distinct()
    return chosen_verdicts(replies.join(keys, ["ticker", "article_id"], "left_semi"))


def max_news_limit(accepted: DataFrame) -> int:
    """Largest news_limit among the runs (a single value from the small runs table)."""
    row = accepted.agg(F.max("news_limit")).first()
    return int(row[0]) if row and row[0] is not None else DEFAULT_NEWS_LIMIT


def run_spans(accepted: DataFrame) -> DataFrame:
    """First and last publication day of every run.  Columns: first_day, last_day."""
    run_day = utc_date(F.col("as_of"))
    return accepted.select(F.date_sub(run_day, F.col("lookback")).alias("first_day"), run_day.alias("last_day"))


def run_day_span(accepted: DataFrame):
    """First and last publication day any accepted run reads (two values from the runs table)."""
    run_day = utc_date(F.col("as_of"))
    row = accepted.agg(F.min(F.date_sub(run_day, F.col("lookback"))), F.max(run_day)).first()
    return (row[0], row[1]) if row else (None, None)


def run_results(
    feed: DataFrame, replies: DataFrame, runs: DataFrame, entries: DataFrame, current: DataFrame | None = None
) -> DataFrame:
    """Ticker results of every accepted run (run_id plus the ticker-result columns)."""
    accepted = accepted_runs(runs)
    watch = run_watchlists(accepted, entries)
    # Read by three branches below: written once to the shared folder.
    chosen = materialize(select_window_news(feed, watch, max_news_limit(accepted), current))
    source = F.coalesce("publisher.name", F.lit(UNKNOWN)).alias("source")
    texts = chosen_texts(chosen, feed if current is None else current, "title", source, "published_utc")
    selected = chosen.join(texts, ["ticker", "article_id"])
    aggs = sentiment_aggregates(attach_article(selected, replies_to(replies, chosen), keys=WINDOW), keys=WINDOW)
    return ticker_results(watch, aggs, F.col("as_of"), F.col("lookback"), keys=WINDOW, scope=("run_id",))


def ranked_summaries(results: DataFrame) -> DataFrame:
    """Columns: run_id, rank, ticker, score, sentiment, news_count, avg_confidence, bullish, bearish, neutral."""
    summary = summary_table(results, keys=("run_id",))
    return with_rank(summary, keys=("run_id",)).select("run_id", "rank", *SUMMARY_COLUMNS)


def run_requested_analyses(
    feed: DataFrame,
    replies: DataFrame,
    runs: DataFrame,
    entries: DataFrame,
    out_dir: str | None = None,
    current: DataFrame | None = None,
) -> DataFrame:
    """Ranked summary of every accepted run; rank restarts at 1 in each run.

    With ``out_dir``: rejected runs are written with their reason; each
    run's results (JSON) and summary (CSV) are written under its run_id.  All
    runs are computed together and saved in groups, each recorded once it is
    written; a restart leaves recorded runs out before it selects any news.
    """
    if out_dir is None:
        return ranked_summaries(run_results(feed, replies, runs, entries, current))
    from tickertone.sinks.results import read_summary_csv, save_run

    spark = runs.sparkSession
    rejected_runs(runs).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_runs"))
    completed = os.path.join(out_dir, COMPLETED)
    spark.createDataFrame([], "run_id string").write.mode("ignore").parquet(completed)
    done = spark.read.schema("run_id string").parquet(completed).select(F.col("run_id").cast("long").alias("run_id"))
    pending = runs.join(done, "run_id", "left_anti")
    groups = -(-accepted_runs(pending).count() // RUNS_PER_GROUP)
    if groups:
        group = F.pmod(F.xxhash64("run_id"), F.lit(groups)).cast("int")
        results = store_groups(run_results(feed, replies, pending, entries, current).withColumn("run_group", group), "run_group", "run_id")
    for number in range(groups):
        part = results.where(F.col("run_group") == number).drop("run_group")
        save_run(part.withColumn("run_id", F.col("run_id").cast("string")), out_dir)
        written = accepted_runs(pending.where(group == number)).select(F.col("run_id").cast("string").alias("run_id"))
        written.write.mode("append").parquet(completed)

    saved = read_summary_csv(spark, out_dir)
    accepted = accepted_runs(runs).select(F.col("run_id").cast("string").alias("run_id"))
    summary = saved.join(accepted, "run_id", "left_semi").withColumn("run_id", F.col("run_id").cast("long"))
    return with_rank(summary, keys=("run_id",)).select("run_id", "rank", *SUMMARY_COLUMNS)


def compare_runs(ranked: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Two runs side by side per ticker.

    Columns: ticker, rank_a, rank_b, score_a, score_b, sentiment_a, sentiment_b, score_delta.
    """

    def side(run_id: int, tag: str) -> DataFrame:
        return ranked.where(F.col("run_id") == F.lit(run_id)).select(
            "ticker",
            F.col("rank").alias(f"rank_{tag}"),
            F.col("score").alias(f"score_{tag}"),
            F.col("sentiment").alias(f"sentiment_{tag}"),
        )

    joined = side(run_a, "a").join(side(run_b, "b"), "ticker", "full_outer")
    return joined.select(
        "ticker", "rank_a", "rank_b", "score_a", "score_b", "sentiment_a", "sentiment_b",
        (F.col("score_b") - F.col("score_a")).alias("score_delta"),
    )


def first_two_accepted(runs: DataFrame) -> tuple[int, int]:
    """The smallest and second smallest accepted run ids."""
    ids = accepted_runs(runs).select("run_id")
    first = ids.agg(F.min("run_id")).first()[0]
    second = ids.where(F.col("run_id") > F.lit(first)).agg(F.min("run_id")).first()[0]
    return first, second


def scoring_cost_estimate(
    feed: DataFrame, replies: DataFrame, runs: DataFrame, entries: DataFrame, current: DataFrame | None = None
) -> DataFrame:
    """Prompts and characters each accepted run needs, and how many are already stored.

    stored counts selected articles whose chosen reply is usable (any status
    but call_failed).  Columns: run_id, prompts, prompt_chars, stored, to_call.
    """
    from tickertone.operators.scoring import render_prompts

    accepted = accepted_runs(runs)
    watch = run_watchlists(accepted, entries)
    chosen = materialize(select_window_news(feed, watch, max_news_limit(accepted), current))  # read by three branches below
    texts = chosen_texts(chosen, feed if current is None else current, "title", "description", "published_utc")
    lengths = render_prompts(texts).select("ticker", "article_id", F.length("prompt").alias("_chars"))
    usable = replies_to(replies, chosen).where(F.col("status") != "call_failed").select("ticker", "article_id", F.lit(1).alias("_stored"))
    pair = ["ticker", "article_id"]
    per_window = chosen.join(lengths, pair).join(usable, pair, "left").groupBy(*WINDOW).agg(
        F.count(F.lit(1)).alias("prompts"), F.sum("_chars").alias("prompt_chars"), F.count("_stored").alias("stored")
    )
    per_run = watch.join(per_window, list(WINDOW)).groupBy("run_id").agg(
        *[F.sum(name).alias(name) for name in ("prompts", "prompt_chars", "stored")]
    )
    return (
        accepted.select("run_id")
        .join(per_run, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("prompts", F.lit(0)).cast("long").alias("prompts"),
            F.coalesce("prompt_chars", F.lit(0)).cast("long").alias("prompt_chars"),
            F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
        )
        .withColumn("to_call", F.col("prompts") - F.col("stored"))
    )
