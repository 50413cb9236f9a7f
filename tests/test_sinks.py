"""Saved runs: a run id is replaced, never appended; restarts skip written runs."""

import os
import tempfile

from tickertone import jobs
from tickertone.sinks.results import read_results_json, read_summary_csv


def test_saving_a_run_twice_replaces_it(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "runs")
    first = sorted(map(tuple, jobs.analyze_watchlist(spark, small_dir, out_dir=out).collect()))
    second = sorted(map(tuple, jobs.analyze_watchlist(spark, small_dir, out_dir=out).collect()))
    assert first == second
    watchlist_size = jobs.watchlist(spark, small_dir).count()
    assert read_results_json(spark, out).count() == watchlist_size
    assert read_summary_csv(spark, out).count() == watchlist_size


def test_requested_runs_restart_skips_written_runs(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="runs-"), "runs")
    first = sorted(map(tuple, jobs.run_requested_analyses(spark, small_dir, out_dir=out).collect()))
    completed = spark.read.parquet(os.path.join(out, "completed_runs")).count()
    again = sorted(map(tuple, jobs.run_requested_analyses(spark, small_dir, out_dir=out).collect()))
    assert first == again
    # The second start found every run written and recorded nothing new.
    assert spark.read.parquet(os.path.join(out, "completed_runs")).count() == completed


def test_an_empty_run_replaces_the_saved_one(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="empty-"), "runs")
    assert jobs.analyze_watchlist(spark, small_dir, out_dir=out).count() > 0
    assert jobs.analyze_watchlist(spark, small_dir, list_name="no_such_list", out_dir=out).count() == 0
    assert read_results_json(spark, out).count() == 0


def test_lists_and_single_tickers_are_saved_apart(spark, small_dir):
    size = jobs.analyze_watchlist(spark, small_dir).count()
    assert jobs.analyze_watchlist(spark, small_dir, list_name="no_such_list").count() == 0
    jobs.analyze_ticker(spark, small_dir, ticker="ZZZZ").collect()
    assert jobs.write_ticker_json(spark, small_dir).count() == size
