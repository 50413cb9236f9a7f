"""Results never depend on the session time zone."""

from tickertone import jobs


def _collect(spark, folder):
    return (
        sorted(tuple(r) for r in jobs.select_news(spark, folder).collect()),
        sorted(tuple(r) for r in jobs.news_volume(spark, folder).collect()),
        sorted(tuple(r) for r in jobs.daily_ticker_scores(spark, folder, "2026-03-20", "2026-03-29").collect()),
        sorted(tuple(r) for r in jobs.reply_latency_percentiles(spark, folder).collect()),
    )


def test_same_results_in_another_zone(spark, small_dir):
    base = _collect(spark, small_dir)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _collect(spark, small_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [len(x) for x in base] == [len(x) for x in other]
    assert base[1] == other[1] and base[2] == other[2] and base[3] == other[3]
    assert [r[:3] for r in base[0]] == [r[:3] for r in other[0]]


def test_analysis_time_is_the_run_instant(spark, small_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = jobs.ticker_results(spark, small_dir).selectExpr("unix_micros(analysis_time) AS m").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.m == 1774785600 * 1_000_000  # 2026-03-29T12:00:00Z
