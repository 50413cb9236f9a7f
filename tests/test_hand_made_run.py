"""Every watchlist job on a few made-up articles, with results worked out by hand.

The feed is merged into a snapshot and then left out, so the jobs can only read the snapshot.
"""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tickertone import jobs
from tickertone.schemas import FEED_ARTICLES, MODEL_REPLIES, WATCH_ENTRIES
from tickertone.sinks import snapshot

STAMP = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
WIRE = ("Wire", None)
# (article_id, published_utc, title, description, author, publisher, tickers).  With a limit of 3, AA's
# newest are a1 to a3; a3 then falls out for its empty title, and a4 does not take its place.
ARTICLES = [
    ("a1", "2026-03-28T10:00:00Z", "Up é", "d1", "Ann", WIRE, [" aa "]),
    ("a2", "2026-03-27", "Flat", "d2", None, None, ["AA", "BB", "aa"]),
    ("a3", "2026-03-26T10:00:00+00:00", "", "d3", None, WIRE, ["AA"]),
    ("a4", "2026-03-25T10:00:00Z", "Older", "d4", None, WIRE, ["AA"]),
    ("a5", "2026-03-22T00:00:00Z", "First day", "d5", None, WIRE, ["BB"]),
    ("a6", "2026-03-21T23:59:59Z", "Too old", "d6", None, WIRE, ["DD"]),
]
# AA: (80*90 + 55*50) / 140.  BB: (20*60 + 50*50) / 110; a5 has no reply and counts as failed.
REPLIES = [
    ("AA", "a1", {"sentiment": "bullish", "score": 80, "confidence": 90, "reason": "r1", "title": "the model's own"}),
    ("AA", "a2", {"sentiment": "neutral", "score": 55, "confidence": 0}),
    ("BB", "a2", {"sentiment": "bearish", "score": 20, "confidence": 60, "reason": "r3"}),
]
FAILED = "Analysis failed, using default"
SUMMARY = [
    ("AA", 71.07, "bullish", 2, 45.0, 1, 0, 1), ("CC", 50.0, "neutral", 0, 0.0, 0, 0, 0),
    ("DD", 50.0, "neutral", 0, 0.0, 0, 0, 0), ("BB", 33.64, "bearish", 2, 30.0, 0, 1, 1),
]
DETAILS = {
    "AA": [("bullish", 80.0, 90.0, "r1", "Up é", "Wire", "2026-03-28T10:00:00Z"), ("neutral", 55.0, 0.0, None, "Flat", "Unknown", "2026-03-27")],
    "BB": [("bearish", 20.0, 60.0, "r3", "Flat", "Unknown", "2026-03-27"), ("neutral", 50.0, 0.0, FAILED, "First day", "Wire", "2026-03-22T00:00:00Z")],
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("landed")
    feed = spark.createDataFrame(
        [(i, time, title, text, author, None, publisher, tickers, None, STAMP) for i, time, title, text, author, publisher, tickers in ARTICLES], FEED_ARTICLES)
    snapshot.merge_into_snapshot(feed, str(base / "current"))
    envelope = lambda verdict: json.dumps({"code": 200, "data": {"outputs": [json.dumps(verdict)]}})
    replies = [(n, ticker, i, "m", STAMP, 1, 200, envelope(verdict), None, 5) for n, (ticker, i, verdict) in enumerate(REPLIES)]
    entries = [(n, "default", ticker, STAMP) for n, ticker in enumerate(["aa", " BB ", "CC", "AA", "", None, "dd"])]
    for name, df in {
        "feed_articles": feed.limit(0), "model_replies": spark.createDataFrame(replies, MODEL_REPLIES),
        "watch_entries": spark.createDataFrame(entries, WATCH_ENTRIES),
    }.items():
        df.write.parquet(str(base / f"{name}.parquet"))
    return str(base)


@pytest.fixture(scope="module")
def run(spark, landed):
    return lambda job, **options: job(spark, landed, news_limit=3, current_dir=f"{landed}/current", **options)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_selection(run):
    chosen = rows(run(jobs.select_news).select("ticker", "article_id", "position", "author", "source"))
    assert chosen == [("AA", "a1", 1, "Ann", "Wire"), ("AA", "a2", 2, "Unknown", "Unknown"), ("BB", "a2", 1, "Unknown", "Unknown"), ("BB", "a5", 2, "Unknown", "Wire")]
    nested = {r.ticker: [a.article_id for a in r.articles] for r in run(jobs.news_by_ticker).collect()}
    assert nested == {"AA": ["a1", "a2"], "BB": ["a2", "a5"], "CC": [], "DD": []}


def test_aggregates(run):
    attached = rows(run(jobs.attach_article).select("ticker", "article_id", "status", "score", "title"))
    assert attached == [("AA", "a1", "ok", 80.0, "Up é"), ("AA", "a2", "ok", 55.0, "Flat"), ("BB", "a2", "ok", 20.0, "Flat"), ("BB", "a5", "call_failed", 50.0, "First day")]
    assert {r.ticker: [tuple(d) for d in r.details] for r in run(jobs.collect_details).collect()} == DETAILS
    results = {r.ticker: r for r in run(jobs.ticker_results).collect()}
    assert (results["BB"].final_score, results["BB"].failed_count, results["BB"].lookback_days, results["BB"].message) == (33.64, 1, 7, None)
    assert (results["CC"].final_score, results["CC"].sentiment, results["CC"].details, results["CC"].message) == (50.0, "neutral", None, "No news found")


def test_ranked_reports(run):
    assert [tuple(r)[1:] for r in run(jobs.analyze_watchlist).orderBy("rank").collect()] == SUMMARY
    assert rows(run(jobs.label_lists)) == [("bearish", "BB", 1), ("bullish", "AA", 1)]
    assert rows(run(jobs.market_average)) == [(4, pytest.approx(51.1775), "51.2")]
    lines = [r.line for r in run(jobs.leaderboard_lines).orderBy("rank").collect()]
    assert lines[0] == f"{1:<6} {'AA':<8} {'71.1':<8} {'BULLISH':<12} {2:<10} {'45.0':<10}"
    assert lines[3] == f"{4:<6} {'BB':<8} {'33.6':<8} {'BEARISH':<12} {2:<10} {'30.0':<10}"


def test_display_fields(run):
    assert rows(run(jobs.ticker_cards)) == [
        ("AA", "71.1", "BULLISH", 2, "7", "45.0", "1/1/0"), ("BB", "33.6", "BEARISH", 2, "7", "30.0", "0/1/1"),
        ("CC", "50.0", "NEUTRAL", 0, "N/A", "0.0", "0/0/0"), ("DD", "50.0", "NEUTRAL", 0, "N/A", "0.0", "0/0/0"),
    ]
    assert rows(run(jobs.article_lines)) == [
        ("AA", 1, "[+]", "80", "Up é", "Wire", "2026-03-28", "r1"), ("AA", 2, "[=]", "55", "Flat", "Unknown", "2026-03-27", "N/A"),
        ("BB", 1, "[-]", "20", "Flat", "Unknown", "2026-03-27", "r3"), ("BB", 2, "[=]", "50", "First day", "Wire", "2026-03-22", FAILED),
    ]
    assert rows(run(jobs.score_bands)) == [("AA", "BULLISH"), ("BB", "Slightly Bearish"), ("CC", "NEUTRAL"), ("DD", "NEUTRAL")]


def files(folder, ending):
    return [path for path in glob.glob(f"{folder}/**/*", recursive=True) if path.endswith(ending) and os.path.isfile(path)]


def test_saved_files(run, tmp_path):
    run(jobs.write_results_json, out_dir=str(tmp_path / "all")).collect()
    run(jobs.write_ticker_json, out_dir=str(tmp_path / "each")).collect()
    saved = {}
    for kind in ("all", "each"):
        records = [json.loads(line) for path in files(tmp_path / kind, ".json") for line in open(path, encoding="utf-8")]
        assert len(records) == 4
        saved[kind] = {r.get("ticker"): r for r in records}
    assert {"lookback_days", "details", "avg_confidence"}.isdisjoint(saved["all"]["CC"]) and saved["all"]["CC"]["message"] == "No news found"
    first = saved["all"]["AA"]["details"]
    assert first[0]["title"] == "Up é" and "reason" not in first[1] and "message" not in saved["all"]["AA"]
    assert len({os.path.dirname(path) for path in files(tmp_path / "each", ".json")}) == 4

    run(jobs.write_summary_csv, out_dir=str(tmp_path / "csv")).collect()
    text, = [open(path, encoding="utf-8").read() for path in files(tmp_path / "csv", ".csv")]
    header, *lines = text.splitlines()
    assert header == "ticker,score,sentiment,news_count,avg_confidence,bullish,bearish,neutral"
    assert lines == [",".join(map(str, row)) for row in SUMMARY]


def test_saved_articles_are_read_back(run, tmp_path):
    found = run(jobs.saved_result_articles, out_dir=str(tmp_path / "run"))
    expected = [("20260329_120000", ticker, n, *detail) for ticker, details in DETAILS.items() for n, detail in enumerate(details, 1)]
    assert rows(found) == sorted(expected, key=repr)


def test_requests_and_window(spark, landed):
    days = dt.date(2026, 3, 22), dt.date(2026, 3, 29)
    assert rows(jobs.news_requests(spark, landed)) == [(t, *days, 20, "published_utc", "desc") for t in ("AA", "BB", "CC", "DD")]
    inside = jobs.lookback_filter(spark, landed, current_dir=f"{landed}/current")
    assert sorted(r.article_id for r in inside.collect()) == ["a1", "a2", "a3", "a4", "a5"]
    plan = inside._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(published_day" in plan


def test_defaults_of_normalized_articles(spark, landed):
    found = {(r.ticker, r.article_id): r for r in _normalized(spark, landed).collect()}
    assert len(found) == 7 and found["AA", "a2"].source == found["AA", "a2"].author == "Unknown"
    assert found["AA", "a3"].title == "" and found["AA", "a1"].article_url == ""


def _normalized(spark, landed):
    from tickertone.operators.articles import normalize_articles

    return normalize_articles(snapshot.read_snapshot(spark, f"{landed}/current"))


def test_confidence_weighs_only_when_positive(spark, landed):
    weights = {(r.ticker, r.article_id): r.weight for r in jobs.article_weights(spark, landed).collect()}
    assert weights == {("AA", "a1"): pytest.approx(0.9), ("AA", "a2"): 0.5, ("BB", "a2"): pytest.approx(0.6)}
    assert jobs.analyze_ticker(spark, landed, "aa", current_dir=f"{landed}/current").select("ticker", "final_score").where(F.col("news_count") == 3).count() == 1


def test_given_tickers_are_analyzed_instead_of_the_list(run):
    assert [r.ticker for r in run(jobs.analyze_watchlist, tickers=["bb", "aa", "BB"]).orderBy("rank").collect()] == ["AA", "BB"]
