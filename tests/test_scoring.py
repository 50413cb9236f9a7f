"""Model calls: one stored reply per prompt, retries in bounded rounds, prompt filling."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tickertone.operators.scoring import render_prompts, retry_failed_calls, score_articles, store_replies
from tickertone.schemas import MODEL_REPLIES


def make_scorer():
    # Made-up model for the test: fails for the ticker FAIL, answers everything else.
    import uuid

    def score(row, timeout):
        if row["ticker"] == "FAIL":
            raise ConnectionError("made-up outage")
        text = json.dumps({"sentiment": "neutral", "score": 50, "confidence": 50, "reason": str(uuid.uuid4())})
        return 200, json.dumps({"code": 200, "data": {"outputs": [text]}}), None

    return score


def _selected(spark):
    rows = [("AAA", "a1", 1, "Title {title}", "d", "2026-03-28"), ("AAA", "a2", 2, "t", "d", "2026-03-27"),
            ("BBB", "b1", 1, "t", "d", "2026-03-28"), ("FAIL", "f1", 1, "t", "d", "2026-03-28")]
    return spark.createDataFrame(
        rows, "ticker string, article_id string, position int, title string, description string, published_utc string"
    )


def test_one_stored_reply_per_prompt(spark):
    prompts = render_prompts(_selected(spark))
    store = os.path.join(tempfile.mkdtemp(prefix="replies-"), "store")
    store_replies(score_articles(prompts, make_scorer(), "m", concurrency=2, calls_per_task=3), store)
    stored = spark.read.schema(MODEL_REPLIES).parquet(store)
    first = sorted(r.response or "" for r in stored.collect())
    # Reading the store again never calls the model again: the replies are fixed.
    assert len(first) == 4 and sorted(r.response or "" for r in stored.collect()) == first
    assert stored.where("ticker = 'FAIL'").first().error == "ConnectionError"


def test_retries_stop_at_the_attempt_limit(spark):
    selected = _selected(spark)
    prompts = render_prompts(selected)
    store = os.path.join(tempfile.mkdtemp(prefix="retry-"), "store")
    store_replies(score_articles(prompts, make_scorer(), "m"), store)
    pending = retry_failed_calls(selected, prompts, store, make_scorer(), "m", max_attempts=3)
    assert [tuple(r) for r in pending.collect()] == [("FAIL", "f1", "call_failed")]
    attempts = spark.read.schema(MODEL_REPLIES).parquet(store).where("ticker = 'FAIL'").select("attempt")
    assert sorted(r.attempt for r in attempts.collect()) == [1, 2, 3]


def test_braces_in_values_are_not_placeholders(spark):
    prompt = render_prompts(_selected(spark), "T={ticker}|{title}|{published_date}").where(
        F.col("article_id") == "a1"
    ).first().prompt
    assert prompt == "T=AAA|Title {title}|2026-03-28"
