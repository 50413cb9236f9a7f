"""Score estimates on made-up news with planted differences between tickers and telling words."""

import datetime as dt
import json
import random

import pytest

from tickertone.operators import score_model
from tickertone.schemas import FEED_ARTICLES, MODEL_REPLIES

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def made_up_news(spark, n, unscored):
    rng = random.Random(3)
    feed, replies = [], []
    for i in range(n):
        ticker, good = rng.choice(["UPP", "LOW"]), rng.random() < 0.5
        words = [rng.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(8)] + ["soars" if good else "slumps"]
        time = (DAY + dt.timedelta(days=rng.randrange(20))).strftime("%Y-%m-%dT%H:%M:%SZ")
        feed.append((f"a{i}", time, "News", " ".join(words), None, None, None, [ticker], None, DAY))
        score = (65 if ticker == "UPP" else 35) + (15 if good else -15) + rng.gauss(0, 5)
        body = json.dumps({"code": 200, "data": {"outputs": [json.dumps({"score": round(score, 1), "confidence": 80})]}})
        if i >= unscored:
            replies.append((i, ticker, f"a{i}", "m", DAY, 1, 200, body, None, 10))
    truth = {row[0]: (row[7][0] == "UPP", row[3].endswith("soars")) for row in feed}
    return spark.createDataFrame(feed, FEED_ARTICLES), spark.createDataFrame(replies, MODEL_REPLIES), truth


@pytest.fixture(scope="module")
def news(spark):
    return made_up_news(spark, 1500, 100)


def test_tickers_and_words_are_learned_and_kept(spark, news, tmp_path):
    feed, replies, truth = news
    found = score_model.estimate_unscored_news(feed, replies, str(tmp_path / "fit")).collect()
    assert {r.article_id for r in found} == {f"a{i}" for i in range(100)}
    for row in found:
        up, good = truth[row.article_id]
        assert abs(row.est_score - ((65 if up else 35) + (15 if good else -15))) < 12
    error = spark.read.parquet(str(tmp_path / "fit" / "error")).first()
    assert error["pairs"] > 200 and error["error"] < 0.5 * error["error_of_mean"]
    again = score_model.estimate_unscored_news(feed, replies, model_dir=str(tmp_path / "fit" / "model")).collect()
    assert {r.article_id: round(r.est_score, 6) for r in again} == {r.article_id: round(r.est_score, 6) for r in found}


def test_without_verdicts_every_estimate_is_fifty(news):
    feed, replies, truth = news
    found = score_model.estimate_unscored_news(feed, replies.limit(0)).collect()
    assert len(found) == len(truth) and {r.est_score for r in found} == {50.0}
