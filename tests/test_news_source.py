"""News is fetched once per request: through the data source, by polling watchlists, and in restarted live runs."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tickertone.params import RunParams
from tickertone.schemas import WATCH_ENTRIES
from tickertone.sources.news_service import fetch_missing_pages, news_requests
from tickertone.sources.news_source import FORMAT, news_source
from tickertone.sources.watchlists import run_tickers, watchlist_folder
from tickertone.streaming import polling
from tickertone.streaming.tables import stream_source

AS_OF = dt.datetime(2026, 3, 29, 12, tzinfo=dt.timezone.utc)


def make_transport(log, down=()):
    """Made-up news service: one article per request, a note in ``log`` for every call, failures for ``down``."""
    log, down = str(log), tuple(down)
    os.makedirs(log, exist_ok=True)

    def fetch(request, timeout):
        import uuid

        assert timeout == 30
        with open(os.path.join(log, uuid.uuid4().hex), "w") as note:
            note.write(f"{request['ticker']} {request['gte']} {request['lte']} {request['req_limit']}")
        if request["ticker"] in down:
            raise TimeoutError("made-up timeout")
        return 200, json.dumps({"status": "OK", "results": [{"id": request["ticker"], "title": "t", "description": "d"}]}), None

    return fetch


def calls(log):
    return sorted(open(os.path.join(log, name)).read() for name in os.listdir(log))


def test_single_read_sends_each_request_once(spark, tmp_path):
    spark.dataSource.register(news_source(make_transport(tmp_path / "log", down=["CD"])))
    pages = spark.read.format(FORMAT).options(tickers="ab, CD,AB", gte="2026-03-22", lte="2026-03-29", limit="5").load()
    assert pages.rdd.getNumPartitions() == 2
    rows = {r.ticker: r for r in pages.collect()}
    assert rows["AB"].http_status == 200 and rows["CD"].error == "TimeoutError" and rows["CD"].http_status is None
    assert calls(tmp_path / "log") == ["AB 2026-03-22 2026-03-29 5", "CD 2026-03-22 2026-03-29 5"]


def test_stream_restarts_after_the_last_day(spark, tmp_path):
    def poll(today):
        spark.dataSource.register(news_source(make_transport(tmp_path / "log"), today=lambda: today))
        pages = spark.readStream.format(FORMAT).options(tickers="AB", first_day="2026-03-22").load()
        query = pages.writeStream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True)
        query.format("parquet").option("path", str(tmp_path / "pages")).start().awaitTermination()

    poll(dt.date(2026, 3, 25))
    poll(dt.date(2026, 3, 25))
    poll(dt.date(2026, 3, 27))
    assert calls(tmp_path / "log") == ["AB 2026-03-22 2026-03-24 20", "AB 2026-03-25 2026-03-26 20"]
    assert spark.read.parquet(str(tmp_path / "pages")).count() == 2


def test_only_the_same_request_is_reused(spark, tmp_path):
    tickers = spark.createDataFrame([("AB",), ("CD",)], "ticker string")
    week, month = RunParams(as_of=AS_OF), RunParams(as_of=AS_OF, lookback_days=30, news_limit=50)
    fetch = lambda params, down=(): fetch_missing_pages(news_requests(tickers, params), make_transport(tmp_path / "log", down), str(tmp_path / "pages"))
    assert {r.ticker: r.http_status for r in fetch(week, ["CD"]).collect()} == {"AB": 200, "CD": None}
    assert {r.ticker: r.http_status for r in fetch(week).collect()} == {"AB": 200, "CD": 200}  # only the failed one again
    assert fetch(week).count() == 2
    assert {r.req_limit for r in fetch(month).collect()} == {50}
    assert len(calls(tmp_path / "log")) == 2 + 1 + 2


def test_polling_asks_once_per_symbol(spark, tmp_path):
    def land(number, *symbols):
        rows = [(number * 100 + i, f"list{i}", symbol, AS_OF) for i, symbol in enumerate(symbols)]
        spark.createDataFrame(rows, WATCH_ENTRIES).coalesce(1).write.mode("append").parquet(str(tmp_path / "entries"))

    def poll(*down):
        entries = stream_source(spark, str(tmp_path / "entries"), WATCH_ENTRIES, max_files_per_trigger=1)
        polling.start_news_polling(entries, RunParams(as_of=AS_OF), make_transport(tmp_path / "log", down), str(tmp_path / "out")).awaitTermination()
        return {r.ticker: (r.outcome, r.articles) for r in polling.read_polled(spark, str(tmp_path / "out")).collect()}

    land(1, "ab", " AB ", "CD", "", None)
    assert poll("CD") == {"AB": ("ok", 1), "CD": ("timeout", 0)}
    land(2, "ab", "ef")
    land(3, "CD")
    assert poll() == {"AB": ("ok", 1), "CD": ("ok", 1), "EF": ("ok", 1)}
    assert poll() == {"AB": ("ok", 1), "CD": ("ok", 1), "EF": ("ok", 1)}
    assert [call.split()[0] for call in calls(tmp_path / "log")] == ["AB", "CD", "CD", "EF"]
    quarantined = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert [(r.ticker, r.reason) for r in quarantined] == [("CD", "null_body")]


def test_given_tickers_replace_the_list(spark):
    entries = spark.createDataFrame([(1, "default", "AB", AS_OF)], WATCH_ENTRIES)
    symbols = lambda tickers: sorted(r.ticker for r in run_tickers(entries, "default", tickers).collect())
    assert symbols(None) == symbols([]) == ["AB"] and symbols([" cd", "CD", ""]) == ["CD"]
    assert watchlist_folder("default", ["cd", "X"]) == watchlist_folder("other", ["X", "CD"]) != watchlist_folder("default")


def test_task_functions_need_no_package_on_workers(tmp_path):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from tickertone.operators.day_sums import segment_starts
    from tickertone.operators.untagged import stands_alone
    from tickertone.sources.news_service import fetch_page

    (tmp_path / "functions").write_bytes(cloudpickle.dumps([fetch_page, stands_alone, segment_starts]))
    code = "import pickle; print(pickle.load(open('functions', 'rb'))[1]('(QV)', 1, 3))"
    assert subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True, check=True).stdout == "True\n"
