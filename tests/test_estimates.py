"""Quiet days, certainty, article limits and fetching gaps against plain statements of what they give."""

import datetime as dt
import itertools
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickertone import jobs
from tickertone.operators import certainty, quiet_days
from tickertone.schemas import NEWS_PAGES
from tickertone.sources import news_gaps

D = dt.date.fromisoformat


def test_quiet_days_equal_dense_solution(spark):
    days = ["2026-01-12", "2026-01-13", "2026-01-14"]
    # HUB is named with everybody; X and Y only with each other; LONE with nobody.
    links = [("HUB", f"T{i}", i + 1) for i in range(8)] + [("T1", "T2", 5), ("X", "Y", 2)]
    scores = {("T0", 0): 80.0, ("T1", 0): 20.0, ("HUB", 1): 65.0, ("T3", 1): 30.0, ("LONE", 0): 99.0}
    names = sorted({n for link in links for n in link[:2]} | {"LONE"})
    found = quiet_days.estimate_quiet_days(
        spark.createDataFrame([(n,) for n in names], "ticker string"),
        spark.createDataFrame([(t, D(days[d]), s) for (t, d), s in scores.items()], "ticker string, day date, score double"),
        spark.createDataFrame(links, "ticker_a string, ticker_b string, articles long"), days[0], days[-1],
    ).collect()

    shared = np.zeros((len(names), len(names)))
    for a, b, n in links:
        shared[names.index(a), names.index(b)] = shared[names.index(b), names.index(a)] = n
    totals = shared.sum(1, keepdims=True)
    moves = np.divide(shared, totals, out=np.zeros_like(shared), where=totals > 0)
    end = np.where(totals[:, 0] > 0, 0.15, 1.0)
    ends = np.linalg.inv(np.eye(len(names)) - (1 - end)[:, None] * moves) * end  # where a walk from each row ends
    assert len(found) == len(names) * len(days) - len(scores)
    for row in found:
        own = [(names.index(t), s) for (t, d), s in scores.items() if D(days[d]) == row.day]
        reach = sum(ends[names.index(row.ticker), i] for i, _ in own)
        mean = sum(ends[names.index(row.ticker), i] * s for i, s in own) / reach if reach else 50.0
        assert row.reach == pytest.approx(reach, abs=1e-9) and row.est_score == pytest.approx(mean, abs=1e-6)


def test_certainty_equals_all_redraws(spark):
    verdicts = {"AA": [(80, 90), (55, 0), (20, 60)], "BB": [(60, 33.4), (60, 55.5)], "CC": [(40, 10)], "DD": [(70, 50), (50, 50), (10, 5), (90, 80)]}
    rows = [(t, i, float(s), float(c)) for t, found in verdicts.items() for i, (s, c) in enumerate(found)]
    for row in certainty.score_certainty(spark.createDataFrame(rows, "ticker string, position int, score double, confidence double")).collect():
        mine = [(s, c if c > 0 else 50) for s, c in verdicts[row.ticker]]
        draws = np.array([sum(s * w for s, w in draw) / sum(w for _, w in draw) for draw in itertools.product(mine, repeat=len(mine))])
        draws = draws.round(9)
        assert row.articles == len(mine)
        assert row.p_bullish == pytest.approx(np.mean(draws >= 60), abs=0.02)
        assert row.p_bearish == pytest.approx(np.mean(draws <= 40), abs=0.02)
        assert row.p_bullish + row.p_neutral + row.p_bearish == pytest.approx(1)
        assert np.mean(draws < round(row.low, 9)) <= 0.07 and np.mean(draws <= round(row.low, 9)) >= 0.03
        assert np.mean(draws > round(row.high, 9)) <= 0.07 and np.mean(draws >= round(row.high, 9)) >= 0.03
        if len({s for s, _ in mine}) == 1:
            assert row.low == row.high and 1 in (row.p_bullish, row.p_neutral, row.p_bearish)


@pytest.mark.parametrize("limits", [(1, 3, 7)])
def test_limits_equal_whole_runs(spark, odd_dir, limits):
    found = {r.news_limit: r for r in jobs.news_limit_tradeoff(spark, odd_dir, max_limit=8).collect()}
    assert sorted(found) == list(range(1, 9))
    symbols = [r.ticker for r in jobs.normalize_watchlists(spark, odd_dir).select("ticker").distinct().collect()]

    def scores(limit):
        run = jobs._run(spark, odd_dir, jobs.REPORT_AS_OF, 7, limit, "default", tickers=symbols)[0]
        return {r.ticker: r for r in run.aggregates.select("ticker", "news_count", "raw_score").collect()}

    tone = lambda score: "bullish" if score >= 60 else "bearish" if score <= 40 else "neutral"
    full = scores(1_000_000)
    for limit in limits:
        some = scores(limit)
        pairs = [(some[t].raw_score if t in some else 50.0, full[t].raw_score) for t in full]
        assert found[limit].calls == sum(r.news_count for r in some.values())
        assert found[limit].label_changes == sum(tone(a) != tone(b) for a, b in pairs)
        assert found[limit].mean_change == pytest.approx(np.mean([abs(a - b) for a, b in pairs]) if pairs else None)


def test_backfill_lists_uncovered_days(spark):
    at = lambda text: dt.datetime.fromisoformat(text + "+00:00")
    news = lambda *times, status="OK": json.dumps({"status": status, "results": [{"published_utc": t} for t in times]})
    pages = [
        (" aa ", "2026-01-01", "2026-01-03", 2, at("2026-01-09T00:00:00"), 200, news("2026-01-02")),
        ("AA", "2026-01-05", "2026-01-08", 2, at("2026-01-08T23:00:00"), 200, news()),  # its last day was not over
        ("BB", "2026-01-01", "2026-01-08", 2, at("2026-01-09T00:00:00"), 200, news("2026-01-07T01:00:00Z", "2026-01-05")),  # may lack older news
        ("BB", "2026-01-01", "2026-01-08", 1, at("2026-01-09T00:00:00"), 200, news("soon")),
        ("CC", "2026-01-01", "2026-01-08", 2, at("2026-01-09T00:00:00"), 500, news()),
        ("CC", "2026-01-01", "2026-01-08", 2, at("2026-01-09T00:00:00"), 200, news(status="ERROR")),
        ("CC", "early", "2026-01-08", 2, at("2026-01-09T00:00:00"), 200, news()),
        ("CC", "2026-01-01", "2026-01-08", 2, at("2026-01-09T00:00:00"), 200, '{"status": "OK"'),
        ("DD", "2026-01-01", "2026-01-08", 2, at("2026-01-09T00:00:00"), 200, '{"status": "OK"}'),
    ]
    stored = spark.createDataFrame([(n, *page, None) for n, page in enumerate(pages)], NEWS_PAGES)
    tickers = spark.createDataFrame([(t,) for t in ("AA", "AA", "BB", "CC", "DD")], "ticker string")
    gaps = news_gaps.plan_news_backfill(tickers, stored, "2026-01-01", "2026-01-08")
    assert sorted(map(tuple, gaps.collect())) == [
        ("AA", D("2026-01-04"), D("2026-01-04")), ("AA", D("2026-01-08"), D("2026-01-08")),
        ("BB", D("2026-01-01"), D("2026-01-05")), ("CC", D("2026-01-01"), D("2026-01-08")),
    ]
    # Fetching the gaps leaves none.
    answers = gaps.select(
        F.lit(99).cast("long").alias("page_id"), "ticker", F.col("gte").cast("string").alias("gte"), F.col("lte").cast("string").alias("lte"),
        F.lit(20).alias("req_limit"), F.lit(at("2026-01-10T00:00:00")).alias("fetched_ts"), F.lit(200).alias("http_status"),
        F.lit(news()).alias("body"), F.lit(None).cast("string").alias("error"),
    )
    assert news_gaps.plan_news_backfill(tickers, stored.unionByName(answers), "2026-01-01", "2026-01-08").isEmpty()
