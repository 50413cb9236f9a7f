"""The live job end to end with in-process doubles for the news service and the model."""

import json
import os
import tempfile

from tickertone.params import RunParams
from tickertone.plans.live import analyze_watchlist_live

# Made-up provider pages for the test, keyed by ticker.
PAGES = {
    "GOOD": (200, json.dumps({"status": "OK", "results": [
        {"id": "g1", "title": "Up", "description": "beats", "published_utc": "2026-03-28T10:00:00Z",
         "publisher": {"name": "Wire"}},
        {"id": "g2", "title": "Down", "description": "misses", "published_utc": "2026-03-27T10:00:00Z"},
        {"id": "g3", "title": "", "description": "no title", "published_utc": "2026-03-26T10:00:00Z"},
    ]})),
    "EMPTY": (200, json.dumps({"status": "OK", "results": []})),
    "CUT": (200, '{"status": "OK", "results": [{"id": "c1", "title": "x"'),
    "DOWN": (503, "<html>unavailable</html>"),
}


def make_transport():
    pages = dict(PAGES)

    def fetch(request, timeout):
        assert timeout == 30
        if request["ticker"] == "SLOW":
            raise TimeoutError("made-up timeout")
        status, body = pages[request["ticker"]]
        return status, body, None

    return fetch


def make_scorer():
    # Made-up model replies: bullish for "Up", a fenced bearish verdict for "Down".
    def score(row, timeout):
        assert timeout == 60
        if "Title: Up" in row["prompt"]:
            text = '{"sentiment": "bullish", "score": 80, "confidence": 90, "reason": "r"}'
        else:
            text = '```json\n{"sentiment": "bearish", "score": 20, "confidence": 60}\n```'
        return 200, json.dumps({"code": 200, "message": "success", "data": {"outputs": [text]}}), None

    return score


def test_live_run(spark):
    tickers = spark.createDataFrame([(t,) for t in ["GOOD", "EMPTY", "CUT", "DOWN", "SLOW"]], "ticker string")
    store = os.path.join(tempfile.mkdtemp(prefix="live-"), "store")
    params = RunParams(as_of="2026-03-29T12:00:00Z")
    rows = {r.ticker: r for r in analyze_watchlist_live(tickers, params, make_transport(), make_scorer(), "m", store).collect()}
    good = rows["GOOD"]
    # (80*90 + 20*60) / (90 + 60) = 56.0; the untitled article is dropped.
    assert (good.score, good.sentiment, good.news_count, good.bullish, good.bearish) == (56.0, "neutral", 2, 1, 1)
    for t in ("EMPTY", "CUT", "DOWN", "SLOW"):
        assert (rows[t].score, rows[t].sentiment, rows[t].news_count) == (50.0, "neutral", 0)
    assert [rows[t].rank for t in ("GOOD", "CUT", "DOWN", "EMPTY", "SLOW")] == [1, 2, 3, 4, 5]
    pages = spark.read.parquet(os.path.join(store, "run_id=20260329_120000", "pages"))
    assert pages.count() == 5 and pages.where("ticker = 'SLOW'").first().error == "TimeoutError"
