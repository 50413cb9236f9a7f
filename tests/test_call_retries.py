"""Failed calls are repeated when due, a bounded number of times, and never paid for twice."""

import datetime as dt
import json

from tickertone.schemas import MODEL_REPLIES
from tickertone.streaming.retries import CallRetries, start_call_retries
from tickertone.streaming.tables import stream_source

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
after = lambda seconds: START + dt.timedelta(seconds=seconds)


def answer(score):
    return json.dumps({"code": 200, "data": {"outputs": [json.dumps({"sentiment": "bullish", "score": score, "confidence": 70})]}})


def test_outage_heals(spark, tmp_path):
    landing, calls_log = str(tmp_path / "landing"), str(tmp_path / "log")
    clock = {"now": START, "up": False}

    def scorer_while(up):
        def score(row, timeout):
            with open(calls_log, "a") as log:
                log.write(row["article_id"] + "\n")
            if not up or row["article_id"] == "never":
                raise TimeoutError
            return 200, row["answer"], None

        return score

    def retries():
        prompts = spark.createDataFrame([("AA", name, answer(80)) for name in ("a1", "a2", "never")], "ticker string, article_id string, answer string")
        return CallRetries(
            str(tmp_path / "tables"), scorer_while(clock["up"]), "m", lambda pairs: pairs.join(prompts, ["ticker", "article_id"]),
            max_retries=3, now=lambda: clock["now"],
        )

    def land(*rows):
        full = [(n, "AA", name, "m", at, 1, 200 if response else None, response, None, 5) for n, name, at, response in rows]
        spark.createDataFrame(full, MODEL_REPLIES).coalesce(1).write.mode("append").parquet(landing)
        start_call_retries(stream_source(spark, landing, MODEL_REPLIES), retries(), str(tmp_path / "checkpoint")).awaitTermination()

    def seen():
        return {r.article_id: (r.status, r.score, r.retries, r.last_call_ts.astimezone(dt.timezone.utc)) for r in retries().read(spark).collect()}

    made = lambda: sorted(open(calls_log).read().split())
    clock["now"] = after(59)
    land((1, "a1", START, None), (2, "never", START, None), (3, "fine", START, answer(30)))
    waiting = ("call_failed", 50.0, 0, START)
    assert seen() == {"a1": waiting, "never": waiting, "fine": ("ok", 30.0, 0, START)}

    clock["now"] = after(179)  # the second wait, 120 s, is not over
    retries().call_due(spark)
    assert seen()["a1"] == ("call_failed", 50.0, 1, after(60)) and made() == ["a1", "never"]

    # The service is back; the job stops after storing the answers, which the next start takes over.
    clock.update(now=after(180), up=True)
    assert retries().store_due_calls(spark)
    land((4, "a2", after(170), None), (5, "a1", after(-10), None))  # an older call changes nothing
    assert seen()["a1"] == ("ok", 80.0, 2, after(180)) and seen()["never"] == ("call_failed", 50.0, 2, after(180))
    assert seen()["a2"] == ("call_failed", 50.0, 0, after(170)) and made() == ["a1", "a1", "never", "never"]

    clock["now"] = after(100_000)
    land((6, "fine", after(200), None))  # a later failed call counts, but has no prompt
    assert seen() == {
        "a1": ("ok", 80.0, 2, after(180)), "a2": ("ok", 80.0, 1, after(230)),
        "never": ("call_failed", 50.0, 3, after(420)), "fine": ("call_failed", 50.0, 0, after(200)),
    }
    retries().call_due(spark)
    assert made() == ["a1", "a1", "a2", "never", "never", "never"]
