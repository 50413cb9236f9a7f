"""Feed validation splits made-up deliveries into a quarantine and a table to read onward."""

import datetime as dt

from tickertone import jobs
from tickertone.schemas import FEED_ARTICLES

STAMP = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


def test_deliveries_are_split_by_use(spark, tmp_path):
    wire = ("Wire", None)
    rows = [
        ("good", "2026-03-19", "t", "d", None, None, wire, ["AA"], None, STAMP),
        ("good", "2026-03-19", "t", "d", None, None, wire, ["AA"], None, STAMP),  # an exact repeat
        ("good", "2026-03-19", "", None, None, None, None, ["AA"], None, STAMP + dt.timedelta(hours=1)),
        ("late", "soon", "t", " ", None, None, wire, ["AA"], None, STAMP),
        ("none", "2026-03-19", "t", "d", None, None, (None, None), [" ", None], None, STAMP),
    ]
    spark.createDataFrame(rows, FEED_ARTICLES).write.parquet(str(tmp_path / "feed_articles.parquet"))
    out = tmp_path / "out"
    report = jobs.validate_feed(spark, str(tmp_path), out_dir=str(out))
    found = sorted((r.article_id, r.repeats, r.problems, r.usable) for r in report.collect())
    assert found == [
        ("good", 1, ["no_title", "no_description", "no_publisher"], True), ("good", 2, [], True),
        ("late", 1, ["bad_time"], False), ("none", 1, ["no_tickers", "no_publisher"], False),
    ]
    assert sorted(r.article_id for r in spark.read.parquet(str(out / "quarantine")).collect()) == ["late", "none"]
    usable = spark.read.parquet(str(out / "usable"))
    assert usable.columns == FEED_ARTICLES.names and sorted((r.article_id, r.title) for r in usable.collect()) == [("good", ""), ("good", "t")]
