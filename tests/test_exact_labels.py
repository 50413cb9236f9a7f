"""Labels are taken from exact sums: scores that lie on a threshold are labelled by it, whatever the confidences."""

import pytest
from pyspark.sql import functions as F

from tickertone.operators import aggregate
from tickertone.operators.reports import score_band
from tickertone.streaming import queries, tables

# Made-up verdicts: (ticker, score, confidence).
ON_THE_LINE = [
    ("A", 60.0, 55.5), ("A", 60.0, 33.4), ("B", 60.0, 1.1), ("B", 60.0, 8.3), ("C", 40.0, 1.1), ("C", 40.0, 8.3),
    ("D", 60.0, 99.9), ("D", 59.99999999, 0.00000001), ("E", 40.0, 99.9), ("E", 40.00000001, 0.00000001),
    ("F", 80.0, 33.3), ("F", 40.0, 33.3), ("G", 30.0, 7.7), ("G", 30.0, 1.3),
]
LABELS = {"A": "bullish", "B": "bullish", "C": "bearish", "D": "neutral", "E": "neutral", "F": "bullish", "G": "bearish"}


def test_labels_at_the_thresholds(spark, tmp_path):
    verdicts = spark.createDataFrame(ON_THE_LINE, "ticker string, score double, confidence double").withColumn("status", F.lit("ok"))
    batch = {r.ticker: r for r in aggregate.classify_score(verdicts).withColumn("band", score_band(F.col("raw_score"))).collect()}
    assert {t: r.sentiment for t, r in batch.items()} == LABELS
    assert batch["A"].raw_score == 60.0 and batch["G"].band == "BEARISH" and batch["D"].band == "NEUTRAL"
    sums = queries.ticker_sums(verdicts.withColumn("sign", F.lit(1)))
    tables.write_batch(sums, 0, str(tmp_path / "sums"))
    streamed = queries.read_ticker_sentiment(spark, str(tmp_path / "sums")).collect()
    assert {r.ticker: r.sentiment for r in streamed} == LABELS


def test_only_a_missing_table_is_empty(spark, tmp_path):
    schema = "ticker string, n int"
    assert tables.read_append_table(spark, str(tmp_path / "none"), spark.createDataFrame([], schema).schema).count() == 0
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    (damaged / "part-0.parquet").write_bytes(b"deliberately broken for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        tables.read_append_table(spark, str(damaged), spark.createDataFrame([], schema).schema).collect()
