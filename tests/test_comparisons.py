"""Two runs side by side, and days on which a label changed, on made-up rows."""

import datetime as dt

from tickertone.operators.history import label_transitions
from tickertone.plans.requested_runs import compare_runs


def test_runs_side_by_side(spark):
    ranked = spark.createDataFrame(
        [(1, 1, "A", 70.0, "bullish"), (1, 2, "B", 50.0, "neutral"), (2, 1, "C", 60.0, "bullish"), (2, 2, "A", 30.5, "bearish"), (3, 1, "A", 1.0, "bearish")],
        "run_id long, rank long, ticker string, score double, sentiment string")
    assert sorted(map(tuple, compare_runs(ranked, 1, 2).collect())) == [
        ("A", 1, 2, 70.0, 30.5, "bullish", "bearish", -39.5),
        ("B", 2, None, 50.0, None, "neutral", None, None),
        ("C", None, 1, None, 60.0, None, "bullish", None),
    ]


def test_label_changes_skip_days_without_news(spark):
    day = lambda n: dt.date(2026, 1, n)
    daily = spark.createDataFrame(
        [("A", day(5), 50.0, "neutral"), ("A", day(1), 45.0, "neutral"), ("A", day(9), 62.0, "bullish"), ("A", day(10), 61.0, "bullish"), ("B", day(9), 20.0, "bearish")],
        "ticker string, day date, score double, sentiment string")
    assert [tuple(r) for r in label_transitions(daily).collect()] == [("A", day(9), day(5), "neutral", "bullish", 12.0)]
