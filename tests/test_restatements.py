"""Restated scores equal two separate runs: one over what had landed at the run's time, one over everything."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tickertone import jobs
from tickertone.plans.requested_runs import ranked_summaries, run_results
from tickertone.plans.restatements import article_slots, score_restatements, with_span
from tickertone.schemas import TABLES
from tickertone.sources import tables


def landed(spark, base):
    return [read(spark, base) for read in (tables.feed_articles, tables.model_replies, tables.analysis_runs, tables.watch_entries)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_separate_runs(spark, data_root, folder):
    feed, replies, runs, entries = landed(spark, f"{data_root}/{folder}")
    found = {}
    for row in jobs.score_restatements(spark, f"{data_root}/{folder}").collect():
        found.setdefault(row.run_id, {})[row.ticker] = row
    assert found
    for run in runs.where(F.col("run_id").isin(sorted(found)[:3])).collect():
        one = runs.where(F.col("run_id") == run.run_id)
        then = F.lit(run.as_of)
        known = ranked_summaries(run_results(feed.where(F.col("received_ts") <= then), replies.where(F.col("requested_ts") <= then), one, entries))
        current = ranked_summaries(run_results(feed, replies, one, entries))
        known, current = ({r.ticker: (r.score, r.sentiment) for r in df.collect()} for df in (known, current))
        rows = found[run.run_id]
        assert {t: (r.known_score, r.known_sentiment) for t, r in rows.items()} == known
        assert {t: (r.current_score, r.current_sentiment) for t, r in rows.items()} == current


def test_later_rows_never_alter_what_was_known(spark, small_dir):
    feed, replies, runs, entries = landed(spark, small_dir)
    known = ["run_id", "ticker", "known_score", "known_sentiment"]
    before = score_restatements(feed, replies, runs, entries)
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    more = feed.unionByName(feed.withColumn("received_ts", F.lit(late)).withColumn("title", F.lit("")))
    after = score_restatements(more, replies, runs, entries)
    assert sorted(map(tuple, before.select(known).collect())) == sorted(map(tuple, after.select(known).collect()))
    assert after.agg(F.max("current_score"), F.min("current_score")).first() == (50.0, 50.0)  # all titles were taken back
    future = runs.withColumn("as_of", F.lit(dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc))).withColumn("lookback_days", F.lit(3650))
    assert score_restatements(feed, replies, future, entries).where("score_change <> 0 or added + removed > 0").isEmpty()


def test_popular_ticker_equals_separate_runs(spark):
    """Made-up news of one ticker, far more of it each hour than runs take: late, early, replaced and incomplete articles."""
    rng = random.Random(3)
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    news, calls = [], []
    for i in range(900):
        at = start + dt.timedelta(seconds=rng.randrange(3 * 86_400))
        landed_at = at + dt.timedelta(seconds=rng.choice([5, 60, 600, 600, 90_000, -7_200]))
        for again in range(rng.choice([1, 1, 1, 2, 3])):
            title = "" if rng.random() < 0.2 else f"Title {i}"
            moved = at + dt.timedelta(hours=rng.choice([0, 0, 5]) * again)
            news.append((f"a{i:04}", moved.strftime("%Y-%m-%dT%H:%M:%SZ"), title, "Text", ["AAA"], landed_at + dt.timedelta(hours=7 * again)))
        text = json.dumps({"sentiment": "neutral", "score": rng.randrange(100), "confidence": 80, "reason": "r"})
        envelope = json.dumps({"code": 200, "message": "Ok", "data": {"outputs": [text]}})
        calls.append((i, "AAA", f"a{i:04}", "m", at, 1, 200, envelope, None, 5))
    schema = "article_id string, published_utc string, title string, description string, tickers array<string>, received_ts timestamp"
    feed = spark.createDataFrame(news, schema).select(
        "*", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("author", "string"), ("article_url", "string"), ("publisher", "struct<name string, homepage_url string>"), ("keywords", "array<string>")
        )]
    )
    replies = spark.createDataFrame(calls, TABLES["model_replies"])
    hours = [24, 30.5, 37.99, 47.9, 49, 61.3, 71.9, 80]
    asked = [(i, start + dt.timedelta(hours=h), 1 + i % 2, 3 + i % 3, None, ["AAA"], start) for i, h in enumerate(hours)]
    runs = spark.createDataFrame(asked, "run_id long, as_of timestamp, lookback_days int, news_limit int, list_name string, tickers array<string>, requested_ts timestamp")
    entries = spark.createDataFrame([], TABLES["watch_entries"])
    found = {r.run_id: r for r in score_restatements(feed, replies, runs, entries).collect()}
    assert any(r.score_change for r in found.values())
    for run in asked:
        one, then = runs.where(F.col("run_id") == run[0]), F.lit(run[1])
        known = run_results(feed.where(F.col("received_ts") <= then), replies.where(F.col("requested_ts") <= then), one, entries).first()
        current = run_results(feed, replies, one, entries).first()
        assert (found[run[0]].known_score, found[run[0]].current_score) == (known.final_score, current.final_score)

    mentioned = feed.select("article_id", "received_ts", F.col("published_utc").cast("timestamp").alias("published_ts"), F.lit("AAA").alias("ticker"))
    slots = article_slots(with_span(mentioned, ["article_id"], "received_ts"), 5).groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in slots}["day"] < 60  # of about 300 each day
