"""The physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

from tickertone.operators.articles import CHOICE_FIELDS, latest_n, select_news
from tickertone.operators.feed import current_articles
from tickertone.params import RunParams
from tickertone.plans.watchlist_run import verdicts_for
from tickertone.sources import tables
from tickertone.sources.watchlists import watchlist


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_n_is_limited_before_the_shuffle(spark, small_dir):
    current = current_articles(tables.feed_articles(spark, small_dir), ("published_utc", "tickers"))
    plan = _plan(latest_n(current, 20))
    assert "WindowGroupLimit" in plan


def test_watchlist_filter_reaches_the_scan(spark, small_dir):
    entries = tables.watch_entries(spark, small_dir)
    plan = _plan(watchlist(entries, "default"))
    assert "PushedFilters: [IsNotNull(list_name), EqualTo(list_name,default)]" in plan


def test_select_news_broadcasts_the_checked_watchlist(spark, small_dir):
    feed = tables.feed_articles(spark, small_dir)
    tickers = watchlist(tables.watch_entries(spark, small_dir))
    params = RunParams(as_of=dt.datetime(2026, 3, 29, 12, tzinfo=dt.timezone.utc))
    selected = select_news(current_articles(feed, CHOICE_FIELDS), feed, tickers, params)
    plan = _plan(selected)
    assert "BroadcastHashJoin" in plan and "WindowGroupLimit" in plan
    # Everything below the newest-N limit, its shuffles included, works without the articles' text.
    below_limit = plan[plan.index("WindowGroupLimit"):]
    assert "Exchange" in below_limit and "title" not in below_limit and "description" not in below_limit


def test_replies_are_filtered_map_side_to_selected_pairs(spark, small_dir):
    replies = tables.model_replies(spark, small_dir)
    keys = spark.createDataFrame([("QZAX", "nw0")], "ticker string, article_id string")
    plan = _plan(verdicts_for(keys, replies, bound_rows=1))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # Only the columns the verdict needs are read.
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    read = scan.split("FileScan parquet [", 1)[1].split("]", 1)[0]
    assert "latency_ms" not in read and "model" not in read


def test_current_table_is_read_by_lookback_partitions(spark, small_dir):
    import os
    import tempfile

    from tickertone import jobs
    from tickertone.sinks.snapshot import read_current_window

    path = os.path.join(tempfile.mkdtemp(prefix="current-"), "table")
    jobs.merge_feed_articles(spark, small_dir, out_dir=path)
    plan = _plan(read_current_window(spark, path, dt.date(2026, 3, 22), dt.date(2026, 3, 29)))
    assert "PartitionFilters: [isnotnull(published_day" in plan
    from_table = jobs.analyze_watchlist(spark, small_dir, current_dir=path).collect()
    from_raw = jobs.analyze_watchlist(spark, small_dir).collect()
    assert from_table == from_raw


def test_runs_and_history_read_the_current_table_alike(spark, small_dir):
    import os
    import tempfile

    from tickertone import jobs

    root = tempfile.mkdtemp(prefix="current-runs-")
    path = os.path.join(root, "table")
    jobs.merge_feed_articles(spark, small_dir, out_dir=path)
    with_table = jobs.run_requested_analyses(spark, small_dir, out_dir=os.path.join(root, "a"), current_dir=path)
    raw = jobs.run_requested_analyses(spark, small_dir, out_dir=os.path.join(root, "b"))
    assert sorted(map(tuple, with_table.collect())) == sorted(map(tuple, raw.collect()))
    daily_table = jobs.daily_ticker_scores(spark, small_dir, "2026-03-01", "2026-03-29", current_dir=path)
    daily_raw = jobs.daily_ticker_scores(spark, small_dir, "2026-03-01", "2026-03-29")
    assert sorted(map(tuple, daily_table.collect())) == sorted(map(tuple, daily_raw.collect()))
