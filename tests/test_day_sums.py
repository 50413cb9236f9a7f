"""Span scores, tone shifts, untagged mentions and consensus labels against plain versions on made-up rows."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickertone.operators import consensus, day_sums, untagged
from tickertone.schemas import FEED_ARTICLES

DAY = dt.date(2026, 1, 5)
STAMP = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def made_up_feed(spark, rows):
    """(article_id, day number, tickers, title, description) as deliveries."""
    return spark.createDataFrame(
        [(i, (DAY + dt.timedelta(days=day)).isoformat(), title, text, None, None, None, tickers, None, STAMP) for i, day, tickers, title, text in rows],
        FEED_ARTICLES,
    )


def test_any_span_equals_a_direct_sum(spark):
    rng = random.Random(4)
    feed = [(f"a{i}", rng.randrange(80), rng.choice([["A"], ["B", "a "], None]), rng.choice(["t", "t", ""]), "d") for i in range(300)]
    verdicts = [(t, f"a{i}", rng.choice([60.0, 20.5, 100.0]), rng.choice([0.0, 33.3, 80.0])) for i in range(0, 300, 2) for t in "AB"]
    spans = [(DAY + dt.timedelta(days=a), DAY + dt.timedelta(days=b)) for a, b in [(0, 0), (3, 3), (0, 79), (7, 22), (7, 22), (-50, 200), (31, 32), (90, 99)]]
    sums = day_sums.daily_sums(made_up_feed(spark, feed), spark.createDataFrame(verdicts, "ticker string, article_id string, score double, confidence double"))
    spans_df = spark.createDataFrame(spans, "first_day date, last_day date")
    found = {(r.first_day, r.last_day, r.ticker): r for r in day_sums.span_scores(day_sums.day_blocks(sums), spans_df).collect()}
    stored, expected = {(t, a): (s, c) for t, a, s, c in verdicts}, set()
    for first, last in set(spans):
        for ticker in "AB":
            own = [stored.get((ticker, i), (50.0, 0.0)) for i, day, tickers, title, _ in feed
                   if title and first <= DAY + dt.timedelta(days=day) <= last and ticker in {t.strip().upper() for t in tickers or []}]
            if own:
                expected.add((first, last, ticker))
                weights = [c if c > 0 else 50.0 for _, c in own]
                row = found[first, last, ticker]
                assert row.news_count == len(own)
                assert row.score == pytest.approx(sum(s * w for (s, _), w in zip(own, weights)) / sum(weights), abs=0.006)
                assert row.avg_confidence == pytest.approx(sum(c for _, c in own) / len(own), abs=0.006)
    assert set(found) == expected
    widest = day_sums.span_blocks(spans_df).groupBy("first_day", "last_day").count().agg(F.max("count")).first()[0]
    assert widest <= 2 * math.ceil(math.log2(251))


def plain_split(values, shortest, strength):
    """Try every split."""
    n = len(values)
    penalty = strength * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    splits = []
    for shifts in range(n // shortest):
        for starts in itertools.combinations(range(1, n), shifts):
            ends = [0, *starts, n]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(ends, ends[1:])) + penalty * shifts
                splits.append((round(float(cost), 6), shifts, list(starts)))
    return min(splits)[2]


def test_the_best_of_all_splits_is_found():
    rng = np.random.default_rng(2)
    for n in (10, 14, 17):
        for _ in range(8):
            values = rng.normal(50, 3, n) + np.where(np.arange(n) >= rng.integers(3, n), rng.choice([0, 12, 30]), 0)
            assert day_sums.segment_starts(values) == plain_split(values, 5, 3.0)
    assert day_sums.segment_starts(np.full(60, 50.1)) == [] and day_sums.segment_starts(np.arange(9.0)) == []
    assert day_sums.segment_starts(np.array([10.0] * 8 + [90.0] * 8)) == [8]


def test_tone_shifts_skip_quiet_days(spark):
    # A score of 30 on every other day, then 70 from the tenth day with news.
    feed = [(f"a{i}", 2 * i, ["A"], "t", "d") for i in range(20)]
    verdicts = spark.createDataFrame([("A", f"a{i}", 30.0 if i < 9 else 70.0, 80.0) for i in range(20)], "ticker string, article_id string, score double, confidence double")
    rows = day_sums.tone_shifts(day_sums.daily_sums(made_up_feed(spark, feed), verdicts)).collect()
    assert [tuple(r) for r in rows] == [("A", DAY + dt.timedelta(days=18), 30.0, 70.0)]


def plain_mentions(text, symbol):
    joins = lambda c: c.isalpha() or c.isdecimal()
    count = 0
    for i in range(len(text) - len(symbol) + 1):
        before, after = text[:i][::-1], text[i + len(symbol) :]
        free = lambda side: not (side and (joins(side[0]) or (side[0] == "." and len(side) > 1 and joins(side[1]))))
        count += text[i:].startswith(symbol) and free(before) and free(after)
    return count


def test_untagged_mentions_equal_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["QV", "QV.B", "B", "BF-B", "qv", "X", "(", ")", ".", " ", "é", "٣", "-", "..", "😀"]
    symbols = ["QV", "QV.B", "B", "BF-B", "X", "NONE"]
    feed = [(f"a{i}", 0, rng.choice([["qv "], None, ["X", "B"]]), "".join(rng.choices(parts, k=rng.randrange(12))), rng.choice([None, "QV."])) for i in range(300)]
    found = untagged.untagged_mentions(made_up_feed(spark, feed), spark.createDataFrame([(s,) for s in symbols * 2], "ticker string")).collect()
    expected = set()
    for i, _, tags, title, text in feed:
        for symbol in symbols:
            n = plain_mentions(f"{title} {text or ''}", symbol)
            if n and symbol not in {t.strip().upper() for t in tags or []}:
                expected.add((i, symbol, n))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 50
    assert untagged.untagged_mentions(made_up_feed(spark, feed), spark.createDataFrame([], "ticker string")).count() == 0


# Made-up models and how often each gives the true label; its errors fall on the other two alike.
RIGHT = {"fair": 0.8, "poor": 0.5, "sound": 0.95}


def test_planted_error_rates_are_recovered():
    chance = lambda model, true, vote: RIGHT[model] if vote == true else (1 - RIGHT[model]) / 2
    ballots = np.array(list(itertools.product(range(3), repeat=3)))
    true_share = (0.5, 0.3, 0.2)
    counts = np.array([1e6 * sum(share * math.prod(chance(m, true, v) for m, v in zip(RIGHT, ballot)) for true, share in enumerate(true_share)) for ballot in ballots])
    _, errors = consensus.estimate_errors(ballots, counts)
    expected = [[[chance(model, true, vote) for vote in range(3)] for true in range(3)] for model in RIGHT]
    assert np.abs(errors - np.array(expected)).max() < 0.01


def test_consensus_finds_most_true_labels(spark):
    rng = random.Random(7)
    truth = {f"a{i}": rng.choice(consensus.LABELS) for i in range(3000)}
    votes = [("T", i, model, true if rng.random() < p else rng.choice([x for x in consensus.LABELS if x != true]))
             for i, true in truth.items() for model, p in RIGHT.items() if rng.random() < 0.9]
    found = consensus.consensus_labels(spark.createDataFrame(votes, "ticker string, article_id string, model string, vote string"))
    rows = found.labels.collect()
    assert sum(r.consensus == truth[r.article_id] for r in rows) / len(rows) > 0.88
    assert all(0.3 < r.certainty <= 1 and 0 <= r.agree <= r.votes <= 3 for r in rows)
    empty = spark.createDataFrame([], "ticker string, article_id string, model string, vote string")
    assert consensus.consensus_labels(empty).labels.count() == 0
