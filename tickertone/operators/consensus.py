"""One label per article from several models' verdicts, each model weighed by its estimated error rates."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import strip_ws
from tickertone.operators.replies import chosen_verdicts
from tickertone.session import materialize

LABELS = ("bearish", "neutral", "bullish")

# Distinct combinations of votes that one machine estimates from; eight models have 65,536 at most.
MAX_COMBINATIONS = 200_000


class Consensus(NamedTuple):
    """``labels`` has a row per article; ``errors`` maps (model, true label, given label) to its probability."""

    labels: DataFrame
    errors: dict[tuple[str, str, str], float]


def model_votes(replies: DataFrame) -> DataFrame:
    """The readable label of every model's chosen verdict, whatever its case.  Columns: ticker, article_id, model, vote."""
    models = [row["model"] for row in replies.select("model").distinct().collect()]  # one row per model
    found = None
    for model in models:
        own = chosen_verdicts(replies.where(F.col("model") == model)).where("status = 'ok'")
        votes = own.select("ticker", "article_id", F.lit(model).alias("model"), F.lower(strip_ws(F.col("sentiment"))).alias("vote"))
        found = votes if found is None else found.unionByName(votes)
    if found is None:
        return replies.select("ticker", "article_id", "model", F.lit(None).cast("string").alias("vote")).limit(0)
    return found.where(F.col("vote").isin(*LABELS))


def estimate_errors(
    ballots: np.ndarray, counts: np.ndarray, max_rounds: int = 500, close: float = 1e-6, smoothing: float = 0.5
) -> tuple[np.ndarray, np.ndarray]:
    """Likely labels of every ballot, and each model's error rates.

    ``ballots`` has a row per combination of votes and a column per model, with
    the label's number or -1 for no vote; ``counts`` says how many articles have
    it.  Starts from majorities, then alternates: error rates follow from the
    likely labels, and likely labels from the error rates (Dawid and Skene's
    expectation maximisation).
    """
    given = ballots[:, :, None] == np.arange(len(LABELS))  # ballot, model, vote
    likely = given.sum(axis=1) / given.sum(axis=(1, 2))[:, None]
    errors = np.zeros((ballots.shape[1], len(LABELS), len(LABELS)))  # model, true label, vote
    for _ in range(max_rounds):
        before = errors
        weights = np.einsum("b,bt,bmv->mtv", counts, likely, given) + smoothing
        errors = weights / weights.sum(axis=2, keepdims=True)
        chance = counts @ likely + smoothing
        logs = np.log(chance / chance.sum()) + np.einsum("bmv,mtv->bt", given, np.log(errors))
        likely = np.exp(logs - logs.max(axis=1, keepdims=True))
        likely /= likely.sum(axis=1, keepdims=True)
        if np.abs(errors - before).max() < close:
            break
    return likely, errors


def consensus_labels(votes: DataFrame) -> Consensus:
    """Estimate every article's true label and every model's error rates together.

    Articles with the same votes are alike, so the estimate works on the distinct
    combinations of votes and their counts: with three labels at most 4 to the
    power of the number of models, however many articles there are.

    ``labels`` has ticker, article_id, consensus, certainty (its probability),
    votes and agree (votes for the consensus).  An article without votes has no row.
    """
    pair = ["ticker", "article_id"]
    ballots = materialize(votes.groupBy(*pair).agg(F.array_sort(F.collect_set(F.struct("model", "vote"))).alias("ballot")))
    combined = ballots.groupBy("ballot").agg(F.count("*").alias("n"))
    if combined.count() > MAX_COMBINATIONS:
        raise ValueError("too many models: compare them in smaller groups")
    rows = combined.collect()
    models = sorted({vote["model"] for row in rows for vote in row["ballot"]})
    table = np.full((len(rows), len(models)), -1)
    for i, row in enumerate(rows):
        for vote in row["ballot"]:
            table[i, models.index(vote["model"])] = LABELS.index(vote["vote"])
    none = np.zeros((0, len(LABELS))), np.zeros((0, len(LABELS), len(LABELS)))
    likely, errors = estimate_errors(table, np.array([row["n"] for row in rows], float)) if rows else none
    best = likely.argmax(axis=1)
    decided = [
        (row["ballot"], LABELS[label], float(likely[i, label]), len(row["ballot"]), int((table[i] == label).sum()))
        for i, (row, label) in enumerate(zip(rows, best))
    ]
    schema = f"ballot {ballots.schema['ballot'].dataType.simpleString()}, consensus string, certainty double, votes int, agree int"
    labels = ballots.join(F.broadcast(votes.sparkSession.createDataFrame(decided, schema)), "ballot").drop("ballot")
    rates = {(model, true, vote): float(errors[m, t, v]) for m, model in enumerate(models) for t, true in enumerate(LABELS) for v, vote in enumerate(LABELS)}
    return Consensus(labels, rates)
