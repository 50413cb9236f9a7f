"""Composed jobs against the plain-Python statement, on whole small tables."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from tickertone import jobs
from tickertone.plans import requested_runs


def _pd(spark, folder, name):
    rows = spark.read.parquet(f"{folder}/{name}.parquet").toPandas()
    if name == "model_replies":  # the fence rules have their own cases in test_rules.py
        rows = rows.merge(jobs.strip_fences(spark, folder).toPandas().drop_duplicates("reply_id"), "left", "reply_id")
    return rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g.keys() == w.keys() or set(w) <= set(g)
        for k in w:
            if isinstance(w[k], float):
                assert g[k] == pytest.approx(w[k]), (k, g, w)
            else:
                assert g[k] == w[k], (k, g, w)


def test_requested_runs(spark, folder):
    want = brute.requested_runs(
        _pd(spark, folder, "feed_articles"), _pd(spark, folder, "model_replies"),
        _pd(spark, folder, "analysis_runs"), _pd(spark, folder, "watch_entries"),
    )
    got = [r.asDict() for r in jobs.run_requested_analyses(spark, folder).collect()]
    def key(r):
        return (r["run_id"], r["rank"])

    _same(sorted(got, key=key), sorted(want, key=key))


def test_daily_ticker_scores(spark, small_dir):
    first, last = dt.date(2026, 3, 10), dt.date(2026, 3, 29)
    want = brute.daily_scores(
        _pd(spark, small_dir, "feed_articles"), _pd(spark, small_dir, "model_replies"), first, last
    )
    got = [tuple(r) for r in jobs.daily_ticker_scores(spark, small_dir, first, last).collect()]
    assert sorted(got) == sorted(want)


def test_page_outcomes(spark, folder):
    pages = _pd(spark, folder, "news_pages")
    got = {r.page_id: (r.outcome, r.n_results) for r in jobs.page_outcomes(spark, folder).collect()}
    for p in pages.itertuples():
        assert got[p.page_id] == brute.page_outcome(p.http_status, p.body), p.body


def test_unwrap_news_counts(spark, folder):
    pages = _pd(spark, folder, "news_pages")
    want = 0
    for p in pages.itertuples():
        try:
            body = brute.strict_loads(p.body) if p.body is not None else None
        except ValueError:
            body = None
        if isinstance(body, dict) and isinstance(body.get("results"), list):
            want += len(body["results"])
    assert jobs.unwrap_news(spark, folder).count() == want


def test_failure_report_totals(spark, folder):
    replies = _pd(spark, folder, "model_replies")
    statuses = [brute.verdict(r.response, r.verdict_text)[0] for r in replies.itertuples()]
    rows = jobs.failure_report(spark, folder).collect()
    assert sum(r.calls for r in rows) == len(replies)
    for s in ("ok", "call_failed", "bad_json", "bad_field"):
        assert sum(r[s] for r in rows) == statuses.count(s)


AS_OF = dt.datetime(2026, 3, 29, 12, tzinfo=dt.timezone.utc)


def test_resume_scoring(spark, folder):
    feed, replies, entries = (_pd(spark, folder, n) for n in ("feed_articles", "model_replies", "watch_entries"))
    ch = brute.chosen(replies)
    want = set()
    for a in brute.select_news(feed, set(brute.watchlist(entries)), AS_OF):
        v = ch.get((a["ticker"], a["article_id"]))
        if v is None:
            want.add((a["ticker"], a["article_id"], "missing"))
        elif v[0] == "call_failed":
            want.add((a["ticker"], a["article_id"], "call_failed"))
    assert {tuple(r) for r in jobs.resume_scoring(spark, folder).collect()} == want


def test_scoring_cost_estimate(spark, small_dir):
    feed, replies, runs, entries = (
        _pd(spark, small_dir, n) for n in ("feed_articles", "model_replies", "analysis_runs", "watch_entries")
    )
    ch = brute.chosen(replies)
    got = {r.run_id: tuple(r) for r in jobs.scoring_cost_estimate(spark, small_dir).collect()}
    for run in runs.itertuples():
        lookback = 7 if pd.isna(run.lookback_days) or run.lookback_days == 0 else int(run.lookback_days)
        limit = 20 if pd.isna(run.news_limit) or run.news_limit == 0 else int(run.news_limit)
        if lookback < 0 or limit < 0:
            assert run.run_id not in got
            continue
        if run.tickers is not None and len(run.tickers) > 0:
            tickers = brute.clean_list(list(run.tickers))
        else:
            tickers = brute.watchlist(entries, run.list_name if run.list_name is not None else "default")
        sel = brute.select_news(feed, set(tickers), run.as_of.to_pydatetime(), lookback, limit)
        chars = sum(brute.prompt_length(a["ticker"], a["title"], a["description"], a["published_utc"]) for a in sel)
        stored = sum(1 for a in sel if (a["ticker"], a["article_id"]) in ch and ch[(a["ticker"], a["article_id"])][0] != "call_failed")
        assert got[run.run_id] == (run.run_id, len(sel), chars, stored, len(sel) - stored)


def _rank_ok(values, estimate, q):
    """True when ``estimate`` is a member whose rank is within 0.01 n + 1 of ceil(q n)."""
    import math

    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_sketch_bounds(spark, mid_dir):
    feed = _pd(spark, mid_dir, "feed_articles")
    named = {}
    for row in feed.itertuples():
        for t in brute.clean_list(row.tickers):
            named.setdefault(t, set()).add(row.article_id)
    for r in jobs.approx_distinct_articles(spark, mid_dir).collect():
        true = len(named[r.ticker])
        assert abs(r.est_articles - true) <= 0.05 * true + 2
    replies = _pd(spark, mid_dir, "model_replies")
    replies["day"] = replies.requested_ts.dt.tz_convert("UTC").dt.date if replies.requested_ts.dt.tz is not None else replies.requested_ts.dt.date
    for r in jobs.reply_latency_percentiles(spark, mid_dir).collect():
        grp = replies[(replies.model == r.model) & (replies.day == r.day)].latency_ms.tolist()
        assert r.calls == len(grp)
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(grp, est, q)
    ch = brute.chosen(replies)
    scores = {}
    for (t, _a), v in ch.items():
        if v[0] == "ok":
            scores.setdefault(t, []).append(v[2])
    for r in jobs.score_quantiles(spark, mid_dir).collect():
        assert r.n == len(scores[r.ticker])
        assert _rank_ok(scores[r.ticker], r.p50, 0.5) and _rank_ok(scores[r.ticker], r.p90, 0.9)


def test_freshness_and_momentum(spark, folder):
    feed, replies, entries = (_pd(spark, folder, n) for n in ("feed_articles", "model_replies", "watch_entries"))
    tickers = brute.watchlist(entries)
    sel = brute.select_news(feed, set(tickers), AS_OF)
    got = {r.ticker: r for r in jobs.ticker_news_freshness(spark, folder).collect()}
    assert set(got) == set(tickers)
    for t in tickers:
        mine = [brute.parse_pub(a["published_utc"]) for a in sel if a["ticker"] == t]
        assert got[t].articles == len(mine)
        if mine:
            assert got[t].hours_since_newest == pytest.approx((AS_OF - max(mine)).total_seconds() / 3600)
    now = {r["ticker"]: r for r in brute.analyze_tickers(feed, replies, tickers, AS_OF)}
    before = {r["ticker"]: r for r in brute.analyze_tickers(feed, replies, tickers, AS_OF - dt.timedelta(days=7))}
    for r in jobs.sentiment_momentum(spark, folder).collect():
        assert r.score == pytest.approx(now[r.ticker]["score"])
        assert r.prior_score == pytest.approx(before[r.ticker]["score"])
        assert r.score_change == pytest.approx(now[r.ticker]["score"] - before[r.ticker]["score"])


def _label(raw):
    return "bullish" if raw >= 60 else "bearish" if raw <= 40 else "neutral"


def test_reply_side_reports(spark, folder):
    feed, replies = _pd(spark, folder, "feed_articles"), _pd(spark, folder, "model_replies")
    ch = brute.chosen(replies)

    # classify_score: weighted label per ticker over every chosen verdict
    per_ticker = {}
    for (t, _a), v in ch.items():
        per_ticker.setdefault(t, []).append(v)
    got = {r.ticker: r for r in jobs.classify_score(spark, folder).collect()}
    assert set(got) == set(per_ticker)
    for t, vs in per_ticker.items():
        raw, lab, _ = brute.aggregate([(v[0], v[1], v[2], v[3]) for v in vs])
        assert got[t].raw_score == pytest.approx(raw) and got[t].sentiment == lab

    # publisher_sentiment: chosen verdicts of pairs whose article is in the feed, by latest publisher
    cur = brute.current(feed)
    by_source = {}
    for (t, a), v in ch.items():
        if a not in cur.index:
            continue
        pub = cur.loc[a].publisher
        pub = pub.asDict() if pub is not None and hasattr(pub, "asDict") else pub
        name = pub.get("name") if isinstance(pub, dict) else None
        by_source.setdefault(name if name is not None else "Unknown", []).append(v)
    got = {r.source: r for r in jobs.publisher_sentiment(spark, folder).collect()}
    assert set(got) == set(by_source)
    for s, vs in by_source.items():
        raw, _, _ = brute.aggregate([(v[0], v[1], v[2], v[3]) for v in vs])
        assert got[s].pairs == len(vs) and got[s].raw_score == pytest.approx(raw)
        assert got[s].failed == sum(1 for v in vs if v[0] != "ok")

    # label_score_conflicts and reply_disagreement over readable replies
    ok = []
    for r in replies.itertuples():
        v = brute.verdict(r.response, r.verdict_text)
        if v[0] == "ok":
            ok.append((r.reply_id, r.ticker, r.article_id, v[1], v[2]))
    want = {(rid, t, a, s, sc, _label(sc)) for rid, t, a, s, sc in ok if s != _label(sc)}
    assert {tuple(r) for r in jobs.label_score_conflicts(spark, folder).collect()} == want
    groups = {}
    for rid, t, a, s, sc in ok:
        groups.setdefault((t, a), []).append((s, sc))
    want = {}
    for key, vs in groups.items():
        if len(vs) >= 2 and len({s for s, _ in vs}) > 1:
            want[key] = (len(vs), sorted({s for s, _ in vs if s is not None}), min(x for _, x in vs), max(x for _, x in vs))
    got = {(r.ticker, r.article_id): (r.ok_replies, list(r.labels), r.min_score, r.max_score)
           for r in jobs.reply_disagreement(spark, folder).collect()}
    assert got == want


def test_runs_alike_share_their_news(spark):
    """Made-up news: of a busy day only the newest articles meet the runs, and runs that ask alike choose them once."""
    when = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)
    dated = spark.range(500).select(
        F.lit("AAA").alias("ticker"), F.format_string("a%04d", "id").alias("article_id"), F.lit(when.date()).alias("day"),
        F.timestamp_seconds(F.lit(int(when.timestamp())) + F.col("id")).alias("published_ts"),
    )
    watch = spark.range(40).select(
        F.col("id").alias("run_id"), F.lit("AAA").alias("ticker"), F.lit(when).alias("as_of"), F.lit(when.date()).alias("run_day"),
        F.lit(7).alias("lookback"), (3 + F.col("id") % 2).cast("int").alias("news_limit"),
    )
    found = requested_runs.newest_in_windows(dated, watch, 4).select("news_limit", "position", "article_id").collect()
    assert sorted(map(tuple, found)) == [(limit, n, f"a{500 - n:04}") for limit in (3, 4) for n in range(1, limit + 1)]
