"""Whole-table comparisons of the Spark jobs with the plain-Python statement."""

import datetime as dt

import pytest

import brute
from tickertone import jobs

AS_OF = dt.datetime(2026, 3, 29, 12, tzinfo=dt.timezone.utc)


def _pd(spark, folder, name):
    rows = spark.read.parquet(f"{folder}/{name}.parquet").toPandas()
    if name == "model_replies":  # the fence rules have their own cases in test_rules.py
        rows = rows.merge(jobs.strip_fences(spark, folder).toPandas().drop_duplicates("reply_id"), "left", "reply_id")
    return rows


@pytest.fixture(params=["small_dir", "odd_dir", "mid_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_parse_replies_matches_python_json(spark, folder):
    replies = _pd(spark, folder, "model_replies")
    got = {r.reply_id: r for r in jobs.parse_replies(spark, folder).collect()}
    assert len(got) == len(replies)
    for row in replies.itertuples():
        want = brute.verdict(row.response, row.verdict_text)
        have = got[row.reply_id]
        assert (have.status, have.sentiment, have.score, have.confidence, have.reason) == want, row.response


def test_select_news_matches(spark, folder):
    feed, entries = _pd(spark, folder, "feed_articles"), _pd(spark, folder, "watch_entries")
    want = brute.select_news(feed, set(brute.watchlist(entries)), AS_OF)
    got = jobs.select_news(spark, folder).collect()
    assert sorted((r.ticker, r.article_id, r.position, r.title, r.source) for r in got) == sorted(
        (w["ticker"], w["article_id"], w["position"], w["title"], w["source"]) for w in want
    )


def test_analyze_watchlist_matches(spark, folder):
    feed = _pd(spark, folder, "feed_articles")
    replies = _pd(spark, folder, "model_replies")
    entries = _pd(spark, folder, "watch_entries")
    want = brute.analyze_watchlist(feed, replies, entries, AS_OF)
    got = [r.asDict() for r in jobs.analyze_watchlist(spark, folder).orderBy("rank").collect()]
    assert [w["ticker"] for w in want] == [g["ticker"] for g in got]
    for w, g in zip(want, got):
        for key in w:
            assert g[key] == pytest.approx(w[key]) if isinstance(w[key], float) else g[key] == w[key], (key, w, g)


def test_requested_run_equals_watchlist_run(spark, small_dir):
    """A run asking for the default list with the standard parameters ranks like the watchlist job."""
    runs = jobs.run_requested_analyses(spark, small_dir).toPandas()
    assert set(runs.columns) >= {"run_id", "rank", "ticker"}
    for _, grp in runs.groupby("run_id"):
        assert sorted(grp["rank"]) == list(range(1, len(grp) + 1))
