"""Prompt rendering and calls of the hosted scoring model.

Calls run inside ``mapInPandas``: the number of partitions bounds how many
calls run at once.  The model client is injected as a function of one
prompt row and a time limit in seconds, returning ``(http_status, response, error)``, so credentials stay
on the executors and tests use an in-process double.  Every reply is
written to the reply store before anything reads it, because a lazy plan
would otherwise call the paid model again on every action or task retry.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.replies import chosen_verdicts
from tickertone.schemas import MODEL_REPLIES

# Prompt sent for each article; placeholders are filled with the article's values.
DEFAULT_TEMPLATE = (
    "Ticker: {ticker}\n"
    "Title: {title}\n"
    "Summary: {description}\n"
    "Published: {published_date}\n"
    "Reply with one JSON object: sentiment (bullish, neutral or bearish), "
    "score 0-100, confidence 0-100, reason under 30 words."
)
PLACEHOLDERS = ("ticker", "title", "description", "published_date")
MODEL_TIMEOUT_SECONDS = 60  # per call, no retry inside a call
DEFAULT_CONCURRENCY = 5  # concurrent model calls

Scorer = Callable[[dict, float], tuple[int | None, str | None, str | None]]


def render_prompt(template: str, values: dict[str, Column]) -> Column:
    """Fill ``template`` by splitting it at its placeholders.

    Values are concatenated verbatim, so braces inside a title are never
    taken for placeholders.
    """
    pattern = "(" + "|".join(re.escape("{" + p + "}") for p in PLACEHOLDERS) + ")"
    parts: list[Column] = []
    for piece in re.split(pattern, template):
        if not piece:
            continue
        name = piece[1:-1]
        parts.append(values[name] if piece.startswith("{") and name in values else F.lit(piece))
    return F.concat(*parts) if parts else F.lit("")


def render_prompts(selected: DataFrame, template: str = DEFAULT_TEMPLATE, keys: tuple[str, ...] = ()) -> DataFrame:
    """One prompt per selected article.  Columns: *keys, ticker, article_id, prompt."""
    values = {
        "ticker": F.coalesce("ticker", F.lit("Unknown")),
        "title": F.coalesce("title", F.lit("")),
        "description": F.coalesce("description", F.lit("")),
        "published_date": F.coalesce("published_utc", F.lit("")),
    }
    return selected.select(*keys, "ticker", "article_id", render_prompt(template, values).alias("prompt"))


def _call_partition(
    scorer: Scorer, model: str, attempt: int, calls_per_task: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    columns = ["ticker", "article_id", "model", "requested_ts", "attempt", "http_status", "response", "error", "latency_ms"]

    def call(row: dict) -> list:
        started = time.monotonic()
        requested = pd.Timestamp.now(tz="UTC")
        try:
            status, response, error = scorer(row, MODEL_TIMEOUT_SECONDS)
        except Exception as exc:  # a failed call stays in its row
            status, response, error = None, None, type(exc).__name__
        return [row["ticker"], row["article_id"], model, requested, attempt, status, response, error,
                int((time.monotonic() - started) * 1000)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, calls_per_task)) as pool:
            for batch in batches:
                out = list(pool.map(call, batch.to_dict("records")))
                yield pd.DataFrame(out, columns=columns)

    return run


def score_articles(
    prompts: DataFrame,
    scorer: Scorer,
    model: str,
    concurrency: int = DEFAULT_CONCURRENCY,
    attempt: int = 1,
    calls_per_task: int = 1,
) -> DataFrame:
    """Call the model once per prompt row; one reply row per prompt.

    At most ``concurrency`` tasks run, each with up to ``calls_per_task``
    calls in flight, so concurrent calls never exceed their product.
    Columns follow the reply store: reply_id, ticker, article_id, model,
    requested_ts, attempt, http_status, response, error, latency_ms.  The
    result is lazy: write it with ``store_replies`` before using it.
    """
    schema = (
        "ticker string, article_id string, model string, requested_ts timestamp, attempt int, "
        "http_status int, response string, error string, latency_ms int"
    )
    called = prompts.repartition(concurrency).mapInPandas(_call_partition(scorer, model, attempt, calls_per_task), schema)
    reply_id = F.xxhash64("ticker", "article_id", "model", "attempt", "requested_ts")
    return called.select(reply_id.alias("reply_id"), *[f.name for f in MODEL_REPLIES.fields if f.name != "reply_id"])


def store_replies(new_replies: DataFrame, store_path: str) -> None:
    """Append replies to the reply store (Parquet).

    Speculative execution should stay off for jobs that call the model, so a
    slow call is not made twice.
    """
    new_replies.write.mode("append").parquet(store_path)


def resume_scoring(selected: DataFrame, replies: DataFrame) -> DataFrame:
    """Selected articles that still need a call: no stored reply, or the chosen one failed.

    bad_json and bad_field replies are final.  Columns: ticker, article_id, reason.
    """
    keys = selected.select("ticker", "article_id").distinct()
    verdicts = chosen_verdicts(replies.join(keys, ["ticker", "article_id"], "left_semi"))
    joined = keys.join(verdicts.select("ticker", "article_id", "status"), ["ticker", "article_id"], "left")
    reason = F.when(F.col("status").isNull(), F.lit("missing")).when(
        F.col("status") == "call_failed", F.lit("call_failed")
    )
    return joined.select("ticker", "article_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def retry_failed_calls(
    selected: DataFrame,
    prompts: DataFrame,
    store_path: str,
    scorer: Scorer,
    model: str,
    max_attempts: int = 3,
    concurrency: int = DEFAULT_CONCURRENCY,
    calls_per_task: int = 1,
) -> DataFrame:
    """Call again, in rounds, for selected articles whose chosen reply failed or is missing.

    Each round's replies are stored before the next round reads the store;
    rounds stop when nothing is left or after ``max_attempts``.  Returns the
    articles still needing a call (columns: ticker, article_id, reason).
    """
    spark = prompts.sparkSession
    for attempt in range(2, max_attempts + 1):
        pending = resume_scoring(selected, spark.read.schema(MODEL_REPLIES).parquet(store_path))
        todo = prompts.join(pending.select("ticker", "article_id"), ["ticker", "article_id"], "left_semi")
        if todo.isEmpty():
            break
        store_replies(score_articles(todo, scorer, model, concurrency, attempt, calls_per_task), store_path)
    return resume_scoring(selected, spark.read.schema(MODEL_REPLIES).parquet(store_path))
