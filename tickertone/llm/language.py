"""Tell a text's language from the pieces of a fixed vocabulary, over all ways to cut it."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.words import slices, sums_between, word_codes

MAX_PIECE = 8  # bytes of the longest pieces used
MAX_UNIT = 32  # longer words are cut into runs of this many bytes
UNKNOWN = "und"


def read_pieces(path: str) -> list[bytes]:
    """Pieces of up to ``MAX_PIECE`` bytes from a file of base64 pieces and ranks; all single bytes are added."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    return sorted({p for p in pieces if len(p) <= MAX_PIECE} | {bytes([b]) for b in range(256)})


class Pieces:
    """Looks up the pieces that end at each byte of many equally long words."""

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        self.by_length = {}
        for length in range(1, MAX_PIECE + 1):
            own = sorted((int.from_bytes(p, "big"), i) for i, p in enumerate(pieces) if len(p) == length)
            keys, ids = zip(*own) if own else ((), ())
            self.by_length[length] = np.array(keys, np.uint64), np.array(ids, np.int64)

    def ending_at(self, units: np.ndarray, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """For every piece length the piece id in each unit, or ``size`` where there is none."""
        value = np.zeros(len(units), np.uint64)
        for length in range(1, min(end, MAX_PIECE) + 1):
            value |= units[:, end - length].astype(np.uint64) << np.uint64(8 * (length - 1))
            keys, ids = self.by_length[length]
            if len(keys):
                place = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
                yield length, np.where(keys[place] == value, ids[place], self.size)


def units_of(words: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words as groups of equally long byte runs, each word led by a space.

    Returns the word each unit belongs to, and per length the units' places and bytes.
    """
    units, owner = [], []
    for i, word in enumerate(words.to_pylist()):
        word = b" " + word.encode()
        for start in range(0, len(word), MAX_UNIT):
            units.append(word[start : start + MAX_UNIT])
            owner.append(i)
    lengths = np.array([len(u) for u in units], np.int64)
    groups = []
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        joined = b"".join([units[i] for i in places])
        groups.append((places, np.frombuffer(joined, np.uint8).reshape(-1, length)))
    return np.array(owner, np.int64), groups


def word_scores(words: pa.Array, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word per language, summed over all its segmentations.

    ``chances`` has a row per piece, plus a last row of zeros, and a column per
    language.  The forward sum up to a byte adds, for every piece that ends
    there, the piece's probability times the sum up to where it starts.
    """
    owner, groups = units_of(words)
    logs = np.zeros((len(owner), chances.shape[1]))
    for places, units in groups:
        forward = [np.ones((len(units), chances.shape[1]))]
        for end in range(1, units.shape[1] + 1):
            forward.append(sum(chances[ids] * forward[end - length] for length, ids in pieces.ending_at(units, end)))
        logs[places] = np.log(forward[-1])
    scores = np.zeros((len(words), chances.shape[1]))
    np.add.at(scores, owner, logs)
    return scores


def learn_chances(texts: pa.Array, pieces: Pieces, rounds: int = 3, smoothing: float = 0.05) -> np.ndarray:
    """Piece probabilities that fit ``texts``, by expectation maximisation over all segmentations."""
    words, codes, _ = word_codes(pc.utf8_lower(texts))
    owner, groups = units_of(words)
    weight = np.bincount(codes, minlength=len(words))[owner] if len(words) else np.zeros(0)
    chances = np.full(pieces.size + 1, 1 / pieces.size)
    chances[-1] = 0
    for _ in range(rounds):
        counts = np.zeros(pieces.size + 1)
        for places, units in groups:
            n, length = units.shape
            found = [list(pieces.ending_at(units, end)) for end in range(1, length + 1)]
            forward, backward = [np.ones(n)], [np.zeros(n) for _ in range(length)] + [np.ones(n)]
            for end in range(1, length + 1):
                forward.append(sum(chances[ids] * forward[end - size] for size, ids in found[end - 1]))
            for end in range(length, 0, -1):
                for size, ids in found[end - 1]:
                    through = chances[ids] * backward[end]
                    backward[end - size] += through
                    counts += np.bincount(ids, weight[places] * through * forward[end - size] / forward[-1], len(counts))
        counts[-1] = 0
        counts[:-1] += smoothing
        chances = counts / counts.sum()
    return chances[:-1]


def learn_languages(labelled: DataFrame, piece_path: str, docs_per_language: int = 600) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities from ``text`` and ``lang``.

    Learns from a random sample of about ``docs_per_language`` documents each
    (chosen by a hash of the text), one task per language.  Rows without a
    language are ignored.
    """
    names = read_pieces(piece_path)
    known = labelled.where("lang is not null").select("lang", F.coalesce("text", F.lit("")).alias("text"))
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((len(names) + 1, 0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    sample = known.where(draw < F.element_at(share, F.col("lang")))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        chances = learn_chances(pa.array(group["text"], pa.string()), Pieces(names))
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "chances": [chances]})

    learned = sample.groupBy("lang").applyInPandas(learn, "lang string, chances array<double>").collect()
    learned.sort(key=lambda row: row["lang"])
    table = np.zeros((len(names) + 1, len(learned)))
    for i, row in enumerate(learned):
        table[:-1, i] = row["chances"]
    return [row["lang"] for row in learned], table


def identify_language(
    docs: DataFrame, labelled: DataFrame, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` of every document, learned from ``labelled`` (``text``, ``lang``).

    Every language gives the whole text the product of its words'
    probabilities; ``score`` is the best language's share of all.  A text
    without a letter, a null one, and any text when nothing was labelled get
    ``und`` with score 0.  Repeated rows are scored alike; an empty table gives
    no rows.
    """
    langs, chances = learn_languages(labelled, piece_path)
    names = read_pieces(piece_path)
    shared = docs.sparkSession.sparkContext.broadcast(chances)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(names)
        for part in slices(batches):
            words, codes, starts = word_codes(pc.utf8_lower(part["text"]))
            letters = pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)
            has_letter = sums_between(letters[codes].astype(float), starts) > 0
            if langs:
                logs = sums_between(word_scores(words, pieces, shared.value)[codes], starts)
                best = logs.argmax(axis=1)
                score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                pred = np.where(has_letter, np.array(langs, object)[best], UNKNOWN)
            else:
                pred, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
            score = np.where(pred == UNKNOWN, 0.0, score)
            kept = part.drop_columns(["text"])
            yield kept.append_column("lang_pred", pa.array(pred, pa.string())).append_column("score", pa.array(score))

    return rows.mapInArrow(identify, schema)
