"""Unit tests of the job's rules on small hand-made rows."""

import json

import pytest
from pyspark.sql import functions as F

from tickertone.functions.jsontext import strict_json, strip_fences
from tickertone.functions.numbers import fixed1, round2, shortest_number
from tickertone.functions.text import clean_symbol
from tickertone.functions.timeparse import parse_published
from tickertone.operators import aggregate
from tickertone.operators.replies import parse_replies, parse_verdicts
from tickertone.sources import news_pages
from tickertone.streaming.queries import ticker_sums


def _envelope(text, code=200):
    return json.dumps({"code": code, "message": "success", "data": {"outputs": [text]}})


# Model reply texts made up for the test, many deliberately malformed: (text, status, score, confidence).
REPLY_CASES = [
    ('{"sentiment": "bullish", "score": 80, "confidence": 70, "reason": "r"}', "ok", 80.0, 70.0),
    ('```json\n{"sentiment": "neutral", "score": 55, "confidence": 70}\n```', "ok", 55.0, 70.0),
    ('Here it is:\n```\n{"sentiment": "bearish", "score": 10, "confidence": 50}\n```', "ok", 10.0, 50.0),
    ('```json\n{"score": 61}', "ok", 61.0, 50.0),
    ('```JSON\n{"score": 61}\n```', "bad_json", 50.0, 0.0),
    ('{"score": 1} trailing', "bad_json", 50.0, 0.0),
    ('{"a": 1}{"b": 2}', "bad_json", 50.0, 0.0),
    ("{'score': 1}", "bad_json", 50.0, 0.0),
    ('{"score": 1,}', "bad_json", 50.0, 0.0),
    ("", "bad_json", 50.0, 0.0),
    ('[{"score": 1}]', "bad_json", 50.0, 0.0),
    ("42", "bad_json", 50.0, 0.0),
    ("null", "bad_json", 50.0, 0.0),
    ("{}", "ok", 50.0, 50.0),
    ('{"score": 72.5}', "ok", 72.5, 50.0),
    ('{"score": null}', "bad_field", 50.0, 0.0),
    ('{"score": "75"}', "bad_field", 50.0, 0.0),
    ('{"score": true}', "bad_field", 50.0, 0.0),
    ('{"score": 1, "score": 2}', "bad_json", 50.0, 0.0),
    ('{"score": NaN}', "bad_json", 50.0, 0.0),
    ('{"score": 1},0]', "bad_json", 50.0, 0.0),
    ('{"score": 150, "confidence": -10}', "ok", 150.0, -10.0),
]


def test_reply_statuses(spark):
    rows = [(i, "T", f"a{i}", _envelope(text), None) for i, (text, *_rest) in enumerate(REPLY_CASES)]
    df = spark.createDataFrame(rows, "reply_id long, ticker string, article_id string, response string, error string")
    got = {r.reply_id: r for r in parse_replies(df).collect()}
    for i, (text, status, score, conf) in enumerate(REPLY_CASES):
        assert (got[i].status, got[i].score, got[i].confidence) == (status, score, conf), text


def test_failed_calls(spark):
    rows = [
        (1, "T", "a", None, "timeout"),
        (2, "T", "b", json.dumps({"code": 429, "message": "slow down", "data": None}), None),
        (3, "T", "c", json.dumps({"code": 200, "data": {"outputs": []}}), None),
        (4, "T", "d", "<html>bad gateway</html>", None),  # made-up gateway page for the test
        (5, "T", "e", json.dumps({"code": 200, "data": {"outputs": [None]}}), None),
    ]
    df = spark.createDataFrame(rows, "reply_id long, ticker string, article_id string, response string, error string")
    got = {r.reply_id: r for r in parse_replies(df).collect()}
    assert {r.status for r in got.values()} == {"call_failed"}
    assert got[1].reason == "Analysis failed, using default"
    from tickertone.operators.replies import unwrap_replies

    failures = {r.reply_id: r.failure for r in unwrap_replies(df).collect()}
    assert failures == {1: "timeout", 2: "slow down", 3: "Unknown error", 4: "Unknown error", 5: "Unknown error"}


def test_verdict_fields_without_defaults(spark):
    df = spark.createDataFrame(
        [(1, "T", "a", _envelope('{"sentiment": 5, "reason": "x"}'), None)],
        "reply_id long, ticker string, article_id string, response string, error string",
    )
    row = parse_verdicts(df).collect()[0]
    assert (row.status, row.sentiment, row.score, row.confidence, row.reason) == ("ok", None, None, None, "x")


@pytest.mark.parametrize(
    "text,want",
    [
        ("no fence", "no fence"),
        ("```\n{}\n```", "{}"),
        ("a ```x``` b ```json {\"s\":1} ``` c", '{"s":1}'),
        ("```json\n{\"s\": 1}", '{"s": 1}'),
        ("only ``` one", "one"),
        ("````{}````", "`{}"),
        ("``````", ""),
        ("```json````{}", ""),
    ],
)
def test_strip_fences(spark, text, want):
    assert spark.range(1).select(strip_fences(F.lit(text))).first()[0] == want


def test_rounding_matches_python(spark):
    values = [51.645, 68.25, 51.65, 2.675, 0.125, 0.375, -0.005, 59.996, 1e-9, 123456.785]
    got = spark.createDataFrame([(v,) for v in values], "x double").select(
        "x", round2(F.col("x")).alias("r"), fixed1(F.col("x")).alias("f")
    ).collect()
    for row in got:
        assert row.r == round(row.x, 2)
        assert row.f == f"{row.x:.1f}"


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2026-01-05T00:17:48Z", True),
        ("2026-01-05T00:17:48.212Z", True),
        ("2026-01-05T00:17:48+00:00", True),
        ("2026-01-05", True),
        ("", False),
        (None, False),
        ("2026-01-05 00:17:48", False),
        ("2026-01-05\n", False),
        ("2026-01-05T00:17:48Z\n", False),
        ("2026-01-05T00:17:48+01:00", False),
    ],
)
def test_published_times(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(parse_published(F.col("s"))).first()[0]
    assert (got is not None) == ok


def test_shortest_numbers(spark):
    cases = {75.0: "75", 72.5: "72.5", 0.0005: "0.0005", 12345678.5: "12345678.5", -0.0: "0", -3.25: "-3.25", 1e20: "1" + "0" * 20}
    rows = spark.createDataFrame([(v,) for v in cases], "x double").select("x", shortest_number(F.col("x")).alias("s")).collect()
    assert {r.x: r.s for r in rows} == cases


def test_odd_page_elements_cost_no_other_article(spark):
    # Page bodies made up for the test.
    bodies = [
        '{"status": "OK", "results": [1, {"id": "b", "publisher": {"name": "P"}}, null, {"id": "c", "publisher": 5}]}',
        '{"status": "OK", "results": {"id": "x"}}',
        '{"results": []}',
        '{"results": [',
    ]
    pages = spark.createDataFrame(
        [(i, "T", 200, body) for i, body in enumerate(bodies)], "page_id long, ticker string, http_status int, body string"
    )
    rows = news_pages.unwrap_news(pages).orderBy("page_id", "position").collect()
    assert [(r.page_id, r.position, r.article_id, r.publisher_name) for r in rows] == [
        (0, 1, None, None), (0, 2, "b", "P"), (0, 3, None, None), (0, 4, "c", None),
    ]
    outcomes = {r.page_id: (r.outcome, r.n_results) for r in news_pages.page_outcomes(pages).collect()}
    assert outcomes == {0: ("ok", 4), 1: ("no_results", 0), 2: ("no_results", 0), 3: ("bad_body", None)}


def test_running_sums_keep_small_and_large_numbers(spark):
    rows = [("A", 1, "ok", 59.99996, 50.0), ("B", 1, "ok", 70.0, 0.00001), ("C", 1, "ok", 1e30, 50.0), ("C", -1, "ok", 1e30, 50.0), ("C", 1, "ok", 40.0, 50.0)]
    sums = {r.ticker: r for r in ticker_sums(spark.createDataFrame(rows, "ticker string, sign int, status string, score double, confidence double")).collect()}
    assert float(sums["A"].sum_sw) / float(sums["A"].sum_w) == 59.99996
    assert float(sums["B"].sum_sw) / float(sums["B"].sum_w) == 70.0
    assert (float(sums["C"].sum_sw), sums["C"].rest, sums["C"].articles) == (2000.0, 0, 1)


def test_clean_symbol(spark):
    rows = [(" aapl\n",), ("Brk.b",), ("",), ("  ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(clean_symbol(F.col("t"))).collect()]
    assert got == ["AAPL", "BRK.B", None, None, None]


def test_strict_json_objects(spark):
    got = spark.createDataFrame([('{"a": [1, {"b": "]"}]}',), ('{"a": 1} ,0]',)], "t string").select(
        strict_json(F.col("t")).isNotNull()
    ).collect()
    assert [r[0] for r in got] == [True, False]


# Verdicts of one saved 20-article run: (label, score, confidence), newest first.
GOLDEN = [
    ("neutral", 50, 60), ("neutral", 50, 70), ("neutral", 55, 70), ("bullish", 65, 70), ("bearish", 35, 75),
    ("bullish", 85, 60), ("neutral", 50, 60), ("bullish", 65, 75), ("bearish", 35, 75), ("neutral", 50, 40),
    ("bullish", 85, 80), ("neutral", 55, 70), ("bearish", 15, 90), ("neutral", 50, 70), ("neutral", 50, 70),
    ("neutral", 50, 70), ("bearish", 25, 85), ("bullish", 75, 80), ("neutral", 50, 70), ("neutral", 50, 25),
]


def _attached(spark, rows):
    data = [("AAPL", f"a{i}", i + 1, "ok", s, float(sc), float(c), None, "t", "src", "2026-02-06")
            for i, (s, sc, c) in enumerate(rows)]
    return spark.createDataFrame(
        data,
        "ticker string, article_id string, position int, status string, sentiment string, score double, "
        "confidence double, reason string, title string, source string, published_utc string",
    )


def test_golden_saved_run(spark):
    att = _attached(spark, GOLDEN)
    row = aggregate.sentiment_aggregates(att).collect()[0]
    assert round(row.raw_score, 2) == 51.65
    assert row.raw_confidence == 68.25
    assert (row.bullish_count, row.neutral_count, row.bearish_count, row.news_count) == (5, 11, 4, 20)
    shown = spark.createDataFrame([(row.raw_score, 68.25)], "s double, c double")
    s, c, r = shown.select(fixed1(round2(F.col("s"))), fixed1(F.col("c")), round2(F.col("s"))).first()
    assert (s, c, r) == ("51.6", "68.2", 51.65)


@pytest.mark.parametrize(
    "rows,score,label,conf",
    [
        ([("x", 90, 100), ("neutral", 50, 0)], 76.67, "bullish", 50.0),
        ([("x", 100, 1), ("x", 0, 0)], 1.96, "bearish", 0.5),
        ([("x", 80, -10)], 80.0, "bullish", -10.0),
        ([("x", 60, 55)], 60.0, "bullish", 55.0),
        ([("x", 40, 49)], 40.0, "bearish", 49.0),
        ([("x", 60, 100)] * 3 + [("x", 59, 1)], 60.0, "neutral", 75.25),
        ([("x", 150, 100)], 150.0, "bullish", 100.0),
        ([("x", 59.99996, 50)], 60.0, "neutral", 50.0),
        ([("x", 70, 0.00001)], 70.0, "bullish", 0.00001),
        ([("x", 1e30, 50), ("x", 0, 50)], 5e29, "bullish", 50.0),
        ([("x", 1e-12, 1e9)], 0.0, "bearish", 1e9),
    ],
)
def test_aggregation_edges(spark, rows, score, label, conf):
    row = aggregate.sentiment_aggregates(_attached(spark, rows)).collect()[0]
    assert round(row.raw_score, 2) == score
    assert aggregate_label(row.raw_score) == label
    assert row.raw_confidence == conf


def aggregate_label(raw):
    return "bullish" if raw >= 60 else "bearish" if raw <= 40 else "neutral"


def test_labels_are_case_sensitive(spark):
    row = aggregate.sentiment_aggregates(_attached(spark, [("Bullish", 70, 50), ("bullish", 70, 50)])).collect()[0]
    assert (row.news_count, row.bullish_count) == (2, 1)
