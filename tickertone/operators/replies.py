"""Stored model replies: pick the reply that counts, read its verdict, fall back.

A reply row is one call of the scoring model for a (ticker, article).  Its
``response`` is the provider's JSON envelope ``{code, message, data{outputs}}``
whose first output is the model's reply text, which should be one JSON object
``{sentiment, score, confidence, reason}`` but often is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.jsontext import (
    is_json_number,
    is_json_object,
    json_type,
    let,
    number_field,
    strict_json,
    string_field,
    strip_fences as strip_fences_expr,
)
from tickertone.functions.text import strip_ws
from tickertone.operators.sizing import spread_for_cpu

# The neutral verdict used for failed calls and unreadable replies.
FALLBACK_SENTIMENT = "neutral"
FALLBACK_SCORE = 50.0
FALLBACK_CONFIDENCE = 0.0
FALLBACK_REASON = "Analysis failed, using default"
# Value of a score or confidence key that the reply leaves out.
ABSENT_DEFAULT = 50.0

REPLY_COLUMNS = ("reply_id", "model", "requested_ts", "attempt", "http_status", "response", "error", "latency_ms")


def resolve_replies(replies: DataFrame, columns: tuple[str, ...] = REPLY_COLUMNS) -> DataFrame:
    """The one reply that counts per (ticker, article_id): latest call, then largest reply_id.

    calls counts the pair's rows.  Partial aggregation keeps a pair with very
    many calls from landing whole in one task; only ``columns`` are carried.
    Columns: ticker, article_id, *columns, calls.
    """
    chosen = replies.groupBy("ticker", "article_id").agg(
        F.max_by(F.struct(*columns), F.struct("requested_ts", "reply_id")).alias("_r"),
        F.count(F.lit(1)).alias("calls"),
    )
    return chosen.select("ticker", "article_id", *[F.col(f"_r.{c}").alias(c) for c in columns], "calls")


def envelope(response: Column, error: Column) -> Column:
    """Struct (call_ok, reply_text, failure) read from a stored response envelope.

    The call succeeded when the response is one JSON object whose numeric
    code is 200 and whose data.outputs starts with a non-null element.
    """

    def read(env: Column) -> Column:
        code_ok = F.coalesce(is_json_number(json_type(env, "$.code")), F.lit(False)) & (
            F.try_variant_get(env, "$.code", "double") == F.lit(200.0)
        )
        first_type = json_type(env, "$.data.outputs[0]")
        call_ok = F.coalesce(
            is_json_object(response, env) & code_ok & first_type.isNotNull() & (first_type != "VOID"),
            F.lit(False),
        )
        message = F.when(json_type(env, "$.message") != "VOID", F.variant_get(env, "$.message", "string"))
        failure = F.when(response.isNull(), error).otherwise(F.coalesce(message, F.lit("Unknown error")))
        return let(
            call_ok,
            lambda ok: F.struct(
                ok.alias("call_ok"),
                F.when(ok, F.variant_get(env, "$.data.outputs[0]", "string")).alias("reply_text"),
                F.when(~ok, failure).alias("failure"),
            ),
        )

    return let(strict_json(response), read)


def parsed_verdict(verdict_text: Column) -> Column:
    """Struct (status, sentiment, score, confidence, reason) of a fence-stripped verdict.

    status is bad_json unless the text, trimmed, is exactly one JSON object
    with distinct keys and no NaN/Infinity; bad_field when score or
    confidence is present but not a number; else ok.  Fields are null unless
    ok, and null when absent (sentiment and reason also when not strings).
    """

    def read(vt: Column) -> Column:
        def fields(parsed: Column) -> Column:
            is_object = F.coalesce(is_json_object(vt, parsed), F.lit(False))
            score_present, score_numeric, score = number_field(parsed, "$.score")
            conf_present, conf_numeric, confidence = number_field(parsed, "$.confidence")
            bad_field = (score_present & ~score_numeric) | (conf_present & ~conf_numeric)
            status = F.when(~is_object, F.lit("bad_json")).when(bad_field, F.lit("bad_field")).otherwise(F.lit("ok"))

            def build(st: Column) -> Column:
                ok = st == "ok"
                return F.struct(
                    st.alias("status"),
                    F.when(ok, string_field(parsed, "$.sentiment")).alias("sentiment"),
                    F.when(ok, score).alias("score"),
                    F.when(ok, confidence).alias("confidence"),
                    F.when(ok, string_field(parsed, "$.reason")).alias("reason"),
                )

            return let(status, build)

        return let(strict_json(vt), fields)

    return let(strip_ws(verdict_text), read)


def verdict(response: Column, error: Column) -> Column:
    """Final verdict struct of a stored reply: status (ok, call_failed,
    bad_json, bad_field), sentiment, score, confidence, reason.

    ok keeps the parsed fields with absent score and confidence as 50; every
    other status gets the neutral fallback.
    """

    def read(env: Column) -> Column:
        def decide(v: Column) -> Column:
            status = F.when(~env["call_ok"], F.lit("call_failed")).otherwise(v["status"])

            def build(st: Column) -> Column:
                ok = st == "ok"
                return F.struct(
                    st.alias("status"),
                    F.when(ok, v["sentiment"]).otherwise(F.lit(FALLBACK_SENTIMENT)).alias("sentiment"),
                    F.when(ok, F.coalesce(v["score"], F.lit(ABSENT_DEFAULT))).otherwise(F.lit(FALLBACK_SCORE)).alias("score"),
                    F.when(ok, F.coalesce(v["confidence"], F.lit(ABSENT_DEFAULT)))
                    .otherwise(F.lit(FALLBACK_CONFIDENCE))
                    .alias("confidence"),
                    F.when(ok, v["reason"]).otherwise(F.lit(FALLBACK_REASON)).alias("reason"),
                )

            return let(status, build)

        return let(parsed_verdict(strip_fences_expr(env["reply_text"])), decide)

    return let(envelope(response, error), read)


def unwrap_replies(replies: DataFrame) -> DataFrame:
    """Reply text of each stored response, or why the call failed.

    Columns: reply_id, call_ok, reply_text, failure.
    """
    return spread_for_cpu(replies).select("reply_id", envelope(F.col("response"), F.col("error")).alias("_e")).select(
        "reply_id", "_e.call_ok", "_e.reply_text", "_e.failure"
    )


def strip_fences(replies: DataFrame) -> DataFrame:
    """Verdict text of each successful call, cut out of Markdown fences.

    Columns: reply_id, verdict_text.
    """
    unwrapped = unwrap_replies(replies).where("call_ok")
    return unwrapped.select("reply_id", strip_fences_expr(F.col("reply_text")).alias("verdict_text"))


def parse_verdicts(replies: DataFrame) -> DataFrame:
    """Status and raw fields of each successful call's verdict (see ``parsed_verdict``).

    Columns: reply_id, status, sentiment, score, confidence, reason.
    """
    stripped = strip_fences(replies)
    return stripped.select("reply_id", parsed_verdict(F.col("verdict_text")).alias("_v")).select(
        "reply_id", *[f"_v.{k}" for k in ("status", "sentiment", "score", "confidence", "reason")]
    )


def with_verdict(df: DataFrame) -> DataFrame:
    """Add the verdict columns (status, sentiment, score, confidence, reason)
    of the stored reply in ``response``/``error``."""
    return df.withColumn("_v", verdict(F.col("response"), F.col("error"))).select(
        "*", *[F.col(f"_v.{k}").alias(k) for k in ("status", "sentiment", "score", "confidence", "reason")]
    ).drop("_v")


VERDICT_FIELDS = ("status", "sentiment", "score", "confidence", "reason")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Classify every stored reply and give its verdict, with the neutral fallback.

    Columns: reply_id, ticker, article_id, status, sentiment, score, confidence, reason.
    """
    return with_verdict(spread_for_cpu(replies.select("reply_id", "ticker", "article_id", "response", "error"))).select(
        "reply_id", "ticker", "article_id", *VERDICT_FIELDS
    )


def chosen_verdicts(replies: DataFrame) -> DataFrame:
    """The verdict of the chosen reply of every (ticker, article_id).

    Only chosen replies are parsed.  Columns: ticker, article_id, reply_id,
    status, sentiment, score, confidence, reason.
    """
    chosen = resolve_replies(replies, ("reply_id", "response", "error"))
    return with_verdict(chosen).select("ticker", "article_id", "reply_id", *VERDICT_FIELDS)


def apply_fallback(replies: DataFrame) -> DataFrame:
    """Chosen verdict per pair with is_fallback marking failed or unreadable replies.

    Columns: ticker, article_id, status, is_fallback, sentiment, score, confidence, reason.
    """
    return chosen_verdicts(replies).select(
        "ticker",
        "article_id",
        "status",
        (F.col("status") != "ok").alias("is_fallback"),
        "sentiment",
        "score",
        "confidence",
        "reason",
    )


def weight(confidence: Column) -> Column:
    """Article weight: confidence/100 when positive, else one half."""
    return F.when(confidence > 0, confidence / 100.0).otherwise(F.lit(0.5))


def article_weights(replies: DataFrame) -> DataFrame:
    """Chosen verdict per pair with its weight.

    Columns: ticker, article_id, status, score, confidence, weight.
    """
    return chosen_verdicts(replies).select(
        "ticker", "article_id", "status", "score", "confidence", weight(F.col("confidence")).alias("weight")
    )


def attach_article(
    selected: DataFrame, verdicts: DataFrame, keys: tuple[str, ...] = ("ticker",),
    carried: tuple[str, ...] = ("title", "source", "published_utc"),
) -> DataFrame:
    """Pair each selected article with its one verdict.

    Articles without a stored reply get the call_failed fallback.  The
    article's own title, source and publication time are kept.  ``keys`` are
    the per-article scope columns besides article_id (the ticker, and a run id
    for batches of runs).  Columns: *keys, article_id, position, status,
    sentiment, score, confidence, reason, *carried (the article's own).
    """
    joined = selected.join(
        verdicts.select("ticker", "article_id", *VERDICT_FIELDS), ["ticker", "article_id"], "left"
    )
    missing = F.col("status").isNull()
    return joined.select(
        *keys,
        "article_id",
        "position",
        F.coalesce("status", F.lit("call_failed")).alias("status"),
        F.when(missing, F.lit(FALLBACK_SENTIMENT)).otherwise(F.col("sentiment")).alias("sentiment"),
        F.when(missing, F.lit(FALLBACK_SCORE)).otherwise(F.col("score")).alias("score"),
        F.when(missing, F.lit(FALLBACK_CONFIDENCE)).otherwise(F.col("confidence")).alias("confidence"),
        F.when(missing, F.lit(FALLBACK_REASON)).otherwise(F.col("reason")).alias("reason"),
        *carried,
    )
