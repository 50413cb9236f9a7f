"""Each past run's scores as they were known then, beside what the same run gives today.

News arrives late, gets corrected, and is scored again.  Every row therefore
counts for a span of time: from its own stamp until the next row of the same
article or call.  All runs, each at its own cut-off time, are computed in one
plan, once as known and once with everything landed since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numbers import round2
from tickertone.functions.text import clean_symbol_array, is_present
from tickertone.functions.timeparse import parse_published, utc_date
from tickertone.operators.aggregate import NO_NEWS_SCORE, label, weighted_mean
from tickertone.operators.articles import newest_first
from tickertone.operators.replies import FALLBACK_CONFIDENCE, FALLBACK_SCORE, with_verdict
from tickertone.plans.requested_runs import WINDOW, accepted_runs, max_news_limit, newest_in_windows, run_watchlists
from tickertone.session import materialize

KNOWN, CURRENT = "known", "current"


def with_span(rows: DataFrame, keys: list[str], stamp: str, *order: str) -> DataFrame:
    """Add ``replaced_at``, the stamp of the next row with the same ``keys``; null for the last."""
    return rows.withColumn("replaced_at", F.lead(stamp).over(Window.partitionBy(*keys).orderBy(stamp, *order)))


def views(stamp: str) -> Column:
    """In which views a row counts: as known at the run's ``as_of``, today, or both."""
    known = (F.col(stamp) <= F.col("as_of")) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("as_of")))
    found = F.array(F.when(known, F.lit(KNOWN)), F.when(F.col("replaced_at").isNull(), F.lit(CURRENT)))
    return F.filter(found, lambda view: view.isNotNull())


def _hour(ts: str) -> Column:
    """Number of the UTC hour holding an instant."""
    return F.floor(F.unix_micros(ts) / 3_600_000_000)


def _slot(kind: str | Column, number: Column, **more: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.struct(kind.alias("kind"), number.cast("long").alias("number"), *[v.alias(k) for k, v in more.items()])


def article_slots(mentioned: DataFrame, max_limit: int) -> DataFrame:
    """Articles by when they were published, as runs at different times look for them.

    A run takes whole days before its own (``day``), whole hours before its own
    (``hour``), everything of its own hour (``now``), and of later hours what
    had landed before that hour began (``early``).  Of a whole day or hour,
    articles go that come after ``max_limit`` others which had landed by its end
    and were never replaced, for those are known to every such run.
    """
    hour = _hour("published_ts")
    day = F.floor(hour / 24)
    lasting = lambda end: F.col("replaced_at").isNull() & (_hour("received_ts") < end)
    slots = F.array(
        _slot("day", day, lasts=lasting((day + 1) * 24)), _slot("hour", hour, lasts=lasting(hour + 1)), _slot("now", hour, lasts=F.lit(False)),
        F.when(_hour("received_ts") < hour, _slot("early", hour, lasts=F.lit(False))),
    )
    placed = mentioned.withColumn("slot", F.explode(F.array_compact(slots))).select("*", "slot.*").drop("slot")
    newer = newest_first("ticker", "kind", "number").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.count_if(F.col("lasts")).over(newer), F.lit(0))
    return placed.withColumn("ahead", ahead).where(F.col("ahead") < max_limit).drop("ahead", "lasts")


def run_slots(watch: DataFrame) -> DataFrame:
    """The slots of ``article_slots`` that each run's lookback window is made of."""
    hour = _hour("as_of")
    day = F.floor(hour / 24)
    days = F.transform(F.sequence(F.lit(1), F.col("lookback").cast("int")), lambda back: _slot("day", day - back))
    kind = lambda h: F.when(h < hour, "hour").when(h == hour, "now").otherwise("early")
    hours = F.transform(F.sequence(day * 24, day * 24 + 23), lambda h: _slot(kind(h), h))
    return watch.withColumn("slot", F.explode(F.concat(days, hours))).select("*", "slot.*").drop("slot")


def select_views(feed: DataFrame, watch: DataFrame, max_limit: int) -> DataFrame:
    """Every run's selected articles in both views.  Columns: run_id, view, ticker, article_id, as_of."""
    deliveries = feed.select(
        "article_id", "received_ts", parse_published(F.col("published_utc")).alias("published_ts"),
        clean_symbol_array(F.col("tickers")).alias("tickers"),
        (is_present(F.col("title")) & is_present(F.col("description"))).alias("complete"),
    ).dropDuplicates(["article_id", "received_ts"])
    dated = with_span(deliveries, ["article_id"], "received_ts").where("published_ts is not null")
    mentioned = dated.withColumn("ticker", F.explode("tickers")).drop("tickers")

    lasting = mentioned.where("replaced_at is null").withColumn("day", utc_date(F.col("published_ts")))
    current = watch.join(newest_in_windows(lasting, watch, max_limit).where("complete"), list(WINDOW))

    seen = article_slots(mentioned, max_limit).join(run_slots(watch), ["ticker", "kind", "number"])
    seen = seen.where(F.array_contains(views("received_ts"), KNOWN))
    ranked = seen.withColumn("position", F.row_number().over(newest_first("run_id", "ticker")))
    known = ranked.where(F.col("position") <= F.lit(max_limit)).where("position <= news_limit and complete")
    columns = lambda view: ("run_id", F.lit(view).alias("view"), "ticker", "article_id", "as_of")
    return known.select(*columns(KNOWN)).union(current.select(*columns(CURRENT)))


def attach_views(selected: DataFrame, replies: DataFrame) -> DataFrame:
    """Score and confidence of the verdict that counts for each selected article in its view."""
    pair = ["ticker", "article_id"]
    calls = replies.select(*pair, "reply_id", "requested_ts").join(selected.select(*pair).distinct(), pair, "left_semi")
    spans = with_span(calls, pair, "requested_ts", "reply_id")
    counting = selected.join(spans, pair).withColumn("found", views("requested_ts")).where(F.array_contains("found", F.col("view")))
    chosen = materialize(counting.select("run_id", "view", *pair, "reply_id"))
    used = replies.select("reply_id", "response", "error").join(chosen.select("reply_id").distinct(), "reply_id", "left_semi")
    verdicts = chosen.join(with_verdict(used).select("reply_id", "score", "confidence"), "reply_id").drop("reply_id")
    joined = selected.join(verdicts, ["run_id", "view", *pair], "left")
    return joined.fillna({"score": FALLBACK_SCORE, "confidence": FALLBACK_CONFIDENCE})


def score_restatements(feed: DataFrame, replies: DataFrame, runs: DataFrame, entries: DataFrame) -> DataFrame:
    """How each accepted run's scores changed since, for every ticker of its watchlist.

    Columns: run_id, ticker, known_score, known_sentiment, current_score,
    current_sentiment, score_change, added, removed (selected articles that
    came in or went since).
    """
    accepted = accepted_runs(runs)
    watch = run_watchlists(accepted, entries)
    selected = materialize(select_views(feed, watch, max_news_limit(accepted)))
    in_view = lambda view: F.max(F.col("view") == view)
    moves = selected.groupBy("run_id", "ticker", "article_id").agg(in_view(KNOWN).alias(KNOWN), in_view(CURRENT).alias(CURRENT))
    moves = moves.groupBy("run_id", "ticker").agg(
        F.count_if(~F.col(KNOWN)).alias("added"), F.count_if(~F.col(CURRENT)).alias("removed")
    )
    raw = attach_views(selected, replies).groupBy("run_id", "ticker", "view").agg(weighted_mean(F.col("score"), F.col("confidence")).alias("raw"))
    scores = raw.groupBy("run_id", "ticker").agg(*[F.max(F.when(F.col("view") == view, F.col("raw"))).alias(view) for view in (KNOWN, CURRENT)])
    joined = watch.select("run_id", "ticker").join(moves, ["run_id", "ticker"], "left").join(scores, ["run_id", "ticker"], "left")
    filled = joined.fillna(NO_NEWS_SCORE, [KNOWN, CURRENT]).fillna(0, ["added", "removed"])
    both = [column for view in (KNOWN, CURRENT) for column in (
        round2(F.col(view)).alias(f"{view}_score"), label(F.col(view)).alias(f"{view}_sentiment")
    )]
    return filled.select(
        "run_id", "ticker", *both, (round2(F.col(CURRENT)) - round2(F.col(KNOWN))).alias("score_change"), "added", "removed"
    )
