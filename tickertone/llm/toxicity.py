"""Score toxicity by sentences while learning from labels of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.words import slices, sums_between, word_codes

PREFIXES = (3, 4, 5, 6, 7)  # letters of a word's leading parts that count as features, beside the whole word
OFFENDING = 0.5  # probability from which a sentence is reported


def features(words: pa.Array) -> list[pa.Array]:
    """Per word its whole (marked by a final dot) and its leading parts, lower-case letters only; null where too short."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", "")
    length = pc.utf8_length(letters)
    none = pa.scalar(None, letters.type)
    parts = [pc.if_else(pc.greater_equal(length, k), pc.utf8_slice_codeunits(letters, 0, k), none) for k in PREFIXES]
    whole = pc.if_else(pc.greater(length, 0), pc.binary_join_element_wise(letters, ".", ""), none)
    return [whole, *parts]


def sentence_starts(words: pa.Array, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sentences start among the words, and where each text's sentences start among them.

    A sentence ends after a word with a full stop, question or exclamation mark
    behind its last letter or digit, and at the end of its text.
    """
    ends = pc.match_substring_regex(words, r"[.!?][^\p{L}\p{N}]*$").to_numpy(zero_copy_only=False)[codes]
    cuts = np.unique(np.concatenate([starts, np.flatnonzero(ends) + 1]))
    return cuts, np.searchsorted(cuts, starts)


def telling_features(ids: np.ndarray, word: np.ndarray, seen: tuple[np.ndarray, np.ndarray], toxic: np.ndarray, least: float) -> np.ndarray:
    """Features that toxic texts hold more often than chance explains, by at least ``least`` standard deviations.

    ``ids`` and ``word`` pair features with words, ``seen`` pairs texts with the words they hold.
    """
    by_word = np.argsort(word, kind="stable")
    first = np.searchsorted(word[by_word], seen[1])
    many = np.searchsorted(word[by_word], seen[1], "right") - first
    text = np.repeat(seen[0], many)
    place = np.repeat(first - np.cumsum(many) + many, many) + np.arange(len(text))
    pairs = np.unique(ids[by_word][place].astype(np.int64) * len(toxic) + text)
    feature, text = np.divmod(pairs, len(toxic))
    holding, usual = np.bincount(feature, minlength=ids.max(initial=-1) + 1), toxic.mean()
    excess = np.bincount(feature, toxic[text], len(holding)) - usual * holding
    return np.flatnonzero(excess > least * np.sqrt(np.maximum(holding, 1) * usual * (1 - usual)))


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-4, least: float = 5.0) -> tuple[dict[str, float], float]:
    """Weights of telling features and bias of the sentence scorer, fitted to document labels.

    A document is toxic if any of its sentences is: its probability is one minus
    the product of the sentences' chances to be clean.  Full-batch gradient
    steps raise the likelihood of the document labels under that rule.  Features
    only ever speak for toxicity, so harmless words cannot hide an offence.
    """
    words, codes, starts = word_codes(texts)
    cuts, doc_cuts = sentence_starts(words, codes, starts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    seen = np.divmod(np.unique(owner.astype(np.int64) * max(1, len(words)) + codes), max(1, len(words)))
    found = pa.concat_arrays(features(words)).dictionary_encode()
    ids = pc.fill_null(found.indices, -1).to_numpy(zero_copy_only=False)
    word = np.tile(np.arange(len(words)), len(PREFIXES) + 1)[ids >= 0]
    ids = ids[ids >= 0]
    telling = telling_features(ids, word, seen, toxic, least)
    if not len(telling):
        return {}, -5.0
    used = np.isin(ids, telling)
    ids, word = np.searchsorted(telling, ids[used]), word[used]
    sentence = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    document = np.repeat(np.arange(len(texts)), np.diff(doc_cuts))

    weights, bias = np.zeros(len(telling)), -5.0
    moments = [np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)]
    for step in range(1, steps + 1):
        z = np.bincount(sentence, np.bincount(word, weights[ids], len(words))[codes], len(cuts) - 1) + bias
        total = np.maximum(np.bincount(document, np.logaddexp(0, z), len(texts)), 1e-9)
        pull = np.where(toxic == 1, -1 / np.expm1(np.minimum(total, 50)), 1.0)
        by_sentence = pull[document] * np.exp(-np.logaddexp(0, -z))
        by_word = np.bincount(codes, by_sentence[sentence], len(words))
        grad = np.append(np.bincount(ids, by_word[word], len(weights)) / len(texts) + decay, by_sentence.sum() / len(texts))
        moments[0] = 0.9 * moments[0] + 0.1 * grad
        moments[1] = 0.99 * moments[1] + 0.01 * grad**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-6)
        weights, bias = np.maximum(0, weights - move[:-1]), bias - move[-1]
    kept = np.flatnonzero(weights > 1e-3)
    return dict(zip(found.dictionary.take(pa.array(telling[kept])).to_pylist(), weights[kept].tolist())), float(bias)


def learn_toxicity(labelled: DataFrame, max_docs: int = 6_000) -> tuple[dict[str, float], float]:
    """Fit the sentence scorer to ``text`` and ``toxic`` (0 or 1; rows without a label are ignored).

    Learns in one task from a random sample of about ``max_docs`` documents,
    chosen by a hash of the text.
    """
    known = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    sample = known.where(draw < max_docs / max(1, known.count())).withColumn("all", F.lit(1))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        weights, bias = fit(pa.array(group["text"], pa.string()), group["toxic"].to_numpy())
        return pd.DataFrame({"feature": ["", *weights], "weight": [bias, *weights.values()]})

    learned = {row["feature"]: row["weight"] for row in sample.groupBy("all").applyInPandas(learn, "feature string, weight double").collect()}
    return learned, learned.pop("", -5.0)


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``score`` and ``offending`` of every document, learned from ``labelled`` (``text``, ``toxic``).

    ``score`` is the probability that any sentence is toxic; ``offending`` lists
    the sentences that are likelier toxic than not (words joined by one space)
    with their own probability.  Null and empty texts score 0; without any
    labels every score is near 0; repeated rows are scored alike; an empty table
    gives no rows.
    """
    weights, bias = learn_toxicity(labelled)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sentences = "array<struct<sentence:string,score:double>>"
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double, offending {sentences}"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(list(weights), pa.string())
        value = np.append(list(weights.values()), 0.0)
        for part in slices(batches):
            words, codes, starts = word_codes(part["text"])
            cuts, doc_cuts = sentence_starts(words, codes, starts)
            per_word = np.zeros(len(words))
            for found in features(words):
                places = pc.fill_null(pc.index_in(found.cast(pa.string()), known), len(known))
                per_word += value[places.to_numpy(zero_copy_only=False)]
            z = sums_between(per_word[codes], cuts) + bias
            total = sums_between(np.logaddexp(0, z), doc_cuts)
            likely, chance = np.flatnonzero(z > np.log(OFFENDING / (1 - OFFENDING))), 1 / (1 + np.exp(-z))
            offending: list[list[dict]] = [[] for _ in range(len(part))]
            for s, doc in zip(likely.tolist(), (np.searchsorted(doc_cuts, likely, "right") - 1).tolist()):
                text = " ".join(words.take(pa.array(codes[cuts[s] : cuts[s + 1]])).to_pylist())
                offending[doc].append({"sentence": text, "score": float(chance[s])})
            kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
            kept = part.drop_columns(["text"]).append_column("score", pa.array(-np.expm1(-total)))
            yield kept.append_column("offending", pa.array(offending, kind))

    return rows.mapInArrow(score, schema)
