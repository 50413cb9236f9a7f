"""Score texts with a Katz backoff language model of words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import stored
from tickertone.llm.words import slices, word_codes

START, END = np.uint64(1), np.uint64(2)  # stand beside the words' 64-bit hashes
ORDER = 3  # words in the longest n-grams
PART_TOKENS = 1_000_000  # tokens whose n-grams are counted together
LARGEST_DISCOUNTED = 5

# Keys of n-grams keep their upper 52 bits.  Among a billion n-grams about two in ten million are taken for another.
KEY_BITS = ~np.uint64(0xFFF)

# Text bytes whose n-grams a task looks up together, which bounds its memory.
LM_SLICE = 4 << 20


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``LARGEST_DISCOUNTED`` + 1, the last of which is 1.

    ``counts_of_counts[r]`` is how many n-grams occur r times.  Where too few do
    for factors between 0 and 1, half an occurrence is taken off each.
    """
    k = LARGEST_DISCOUNTED
    n = np.asarray(counts_of_counts, float)[: k + 2]
    r = np.arange(1, k + 1)
    with np.errstate(all="ignore"):
        spare = (k + 1) * n[k + 1] / n[1]
        factors = ((r + 1) * n[2 : k + 2] / n[1 : k + 1] / r - spare) / (1 - spare)
    if not np.all((factors > 0) & (factors < 1)):
        factors = (r - 0.5) / r
    return np.concatenate([[0.0], factors, [1.0]])


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words with A-Z in lower case, and the texts as codes into them."""
    from xxhash import xxh64_intdigest

    words, codes, starts = word_codes(pc.ascii_lower(texts))
    return np.array([xxh64_intdigest(w) for w in words.to_pylist()], np.uint64), codes, starts


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers, all first bytes before all second ones and so on."""
    from zstandard import compress

    return compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    from zstandard import decompress

    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(decompress(data), np.uint8).reshape(size, -1).T.tobytes(), kind)


def pack_sums(sums: np.ndarray) -> bytes:
    """Compressed sums, of which many are equal: how many differ, those, and every sum's place among them."""
    distinct, places = np.unique(sums, return_inverse=True)
    return pack(np.concatenate([[len(distinct)], distinct.view(np.int64), places]))


def unpack_sums(data: bytes) -> np.ndarray:
    values = unpack(data)
    distinct, places = np.split(values[1:], [values[0]])
    return distinct.view(np.float64)[places]


def before(values: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
    """Value of the token before each one, and ``start`` for the first of a text."""
    shifted = np.roll(values, 1)
    shifted[first] = start
    return shifted


def ngrams(tokens: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed keys of the n-grams that end at each token, and of their contexts, for n from 1 to ``ORDER``."""
    key = tokens
    yield key, np.zeros_like(tokens)
    for _ in range(1, ORDER):
        context = before(key, first, START)
        key = context * np.uint64(0x9E3779B97F4A7C15) + tokens
        key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        key = (key ^ (key >> np.uint64(32))) & KEY_BITS
        yield key, context


def by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Ranges of sorted keys that belong to the same part."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    bounds = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    for a, b in zip(bounds, bounds[1:]):
        yield int(part[a]), slice(a, b)


def ngram_counts(
    tokens: np.ndarray, lengths: np.ndarray, train: np.ndarray, which: slice = slice(None)
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n the distinct n-grams of some texts, and twice their count in training plus 1 if other texts have them."""
    for keys, _ in islice(ngrams(tokens, np.cumsum(lengths) - lengths), which.start, which.stop):
        distinct, at = np.unique(keys, return_inverse=True)
        training = np.repeat(train, lengths)
        counts = np.bincount(at, training, len(distinct)).astype(np.int64)
        yield distinct, 2 * counts + (np.bincount(at, ~training, len(distinct)) > 0)


@dataclass
class Model:
    """What every task knows: sizes of the training texts, discounts for each n, and the chance of an unknown word."""

    tokens: int
    types: int
    texts: int
    factors: list[np.ndarray]
    unknown: float


@dataclass
class Level:
    """n-grams of one length that end at each token of some texts.

    ``mass`` is the discounted count, ``total`` the context's.  ``own`` are the
    tokens whose n-gram these texts have to add to the sums of its context.
    ``open`` marks n-grams not seen after a context that was.
    """

    context: np.ndarray
    count: np.ndarray
    mass: np.ndarray
    total: np.ndarray
    own: np.ndarray
    open: np.ndarray

    def share(self) -> np.ndarray:
        return self.mass / (self.total + 1)


def levels(tokens: np.ndarray, lengths: np.ndarray, replies: Iterator[np.ndarray], model: Model, start: int = 0) -> Iterator[Level]:
    """Levels 1 to ``ORDER`` from what ``total_counts`` replied for the distinct n-grams, one at a time to save memory.

    With a later ``start`` the first level given knows its own counts but not its contexts'.
    """
    first = np.cumsum(lengths) - lengths
    total, asked = np.full(len(tokens), model.tokens), np.ones(len(tokens), bool)
    for (keys, context), reply, factors in zip(islice(ngrams(tokens, first), start, None), replies, model.factors[start:]):
        distinct, at = np.unique(keys, return_inverse=True)
        place = np.empty(len(distinct), np.int64)
        place[at] = np.arange(len(at))
        count, own = (reply >> 2)[at], place[reply & 2 > 0]
        mass = factors[np.minimum(count, LARGEST_DISCOUNTED + 1)] * count
        yield Level(context, count, mass, total, own[asked[own]], (count == 0) & (total > 0))
        total, asked = before(count, first, model.texts), before((reply & 1 > 0)[at], first, True)


def total_counts(group: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of n-grams and reply to every slice that sent some.

    A reply is four times the count in all training texts, plus 2 for the first
    slice that has the n-gram in training, plus 1 if other texts have it.
    """
    group = group.sort_values("slice")
    keys = [np.cumsum(unpack(data, np.uint64), dtype=np.uint64) for data in group["keys"]]
    sent = np.concatenate([unpack(data, np.int64) for data in group["data"]])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, sent >> 1, len(distinct)).astype(np.int64)
    asked = np.bincount(at, sent & 1, len(distinct)) > 0
    reply = 4 * total[at] + asked[at]
    counted = np.flatnonzero(sent >> 1)
    reply[counted[np.unique(at[counted], return_index=True)[1]]] += 2
    ends = np.cumsum([len(k) for k in keys])
    having = np.bincount(np.minimum(total, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3).tolist()
    return pd.DataFrame({
        "slice": group["slice"], "step": 0, "n": group["n"], "part": group["part"],
        "data": [pack(part) for part in np.split(reply, ends[:-1])], "having": [having] + [None] * (len(group) - 1),
    })


def context_sums(group: pd.DataFrame) -> pd.DataFrame:
    """Add up the two sums of every context and reply with those that a slice asked for."""
    group = group.sort_values("slice")
    keys = [np.cumsum(unpack(data, np.uint64), dtype=np.uint64) for data in group["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = [np.bincount(at, np.concatenate([unpack_sums(data) for data in group[name]]), len(distinct)) for name in ("data", "shorter")]
    parts = np.split(np.stack(sums, axis=1)[at], np.cumsum([len(k) for k in keys])[:-1])
    data = [pack_sums(part[unpack(wanted, np.bool_)].ravel()) for part, wanted in zip(parts, group["wanted"])]
    return pd.DataFrame({"slice": group["slice"], "step": 1, "n": group["n"], "part": group["part"], "data": data})


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``training`` holds.

    Tokens are the words of a text (runs without ASCII white space, A-Z in lower
    case) and one end.  An n-gram seen in training gets its Good-Turing
    discounted share of its context's count; any other gets the probability
    after the context without its first word, times the weight that makes all
    successors sum to one.  All words not seen in training count as one.

    Texts stay together in slices.  A slice sends each of its distinct n-grams
    once, to the part that counts it, and gets the total back; then it does the
    same with the sums behind the weights.  So neither a frequent n-gram nor a
    frequent context makes a part large, and every n-gram keeps its own count.
    One length of n-grams follows the other, so that the disks hold what is sent
    for a single length.

    Returns ``id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one smoothed single tokens) and
    ``score``.  Ids must be long.  A null text is empty and consists of its end;
    repeated rows are scored, and counted, each for itself; an empty table gives
    no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 33
        for texts in slices(batches, size=LM_SLICE):
            words, codes, starts = hashed_words(texts["text"])
            codes = np.insert(codes, starts[1:], len(words)).astype(np.int32)
            lengths, train = np.diff(starts) + 1, texts["train"].to_numpy(zero_copy_only=False)
            ids, no_id = texts["id"].fill_null(0).to_numpy(), texts["id"].is_null().to_numpy(zero_copy_only=False)
            packed = [pack(c) for c in (ids, no_id, train, lengths, codes, np.append(words, END))]
            sizes = [int(lengths.sum()), int(lengths[train].sum()), int(train.sum())]
            yield pa.record_batch(
                [pa.array([value]) for value in (number, *packed, *sizes)],
                ["slice", "ids", "no_id", "train", "lengths", "codes", "words", "tokens", "train_tokens", "train_texts"],
            )
            number += 1

    texts = stored(rows.mapInArrow(
        tokenise, "slice long, ids binary, no_id binary, train binary, lengths binary, codes binary, words binary, "
        "tokens long, train_tokens long, train_texts long"
    ))
    sizes = texts.agg(*[F.coalesce(F.sum(name), F.lit(0)) for name in ("tokens", "train_tokens", "train_texts")]).first()
    parts = max(1, -(-sizes[0] // PART_TOKENS))
    columns = ["ids", "no_id", "train", "lengths", "codes", "words"]

    def read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return unpack(row["words"], np.uint64)[unpack(row["codes"], np.int32)], unpack(row["lengths"], np.int64), unpack(row["train"], np.bool_)

    def send(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def send_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    for keys, counts in ngram_counts(*read(row), slice(n, n + 1)):
                        found = [(row["slice"], n, p, pack(np.diff(keys[at], prepend=np.uint64(0))), pack(counts[at])) for p, at in by_part(keys, parts)]
                        kinds = pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()
                        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], ["slice", "n", "part", "keys", "data"])

        return send_ngrams

    reply = "slice long, step int, n int, part int, data binary"
    counts, having = [], np.zeros((ORDER, LARGEST_DISCOUNTED + 3))
    for n in range(ORDER):
        sent = texts.select("slice", "train", "lengths", "codes", "words").mapInArrow(send(n), "slice long, n int, part int, keys binary, data binary")
        counted = stored(sent.groupBy("n", "part").applyInPandas(total_counts, f"{reply}, having array<long>"), release=True)
        having[n] = counted.agg(*[F.coalesce(F.sum(F.col("having")[r]), F.lit(0)) for r in range(LARGEST_DISCOUNTED + 3)]).first()
        counts.append(counted.drop("having"))
    factors, few = [discounts(h) for h in having], np.arange(1, LARGEST_DISCOUNTED + 1)
    taken = float((having[0][few] * few * (1 - factors[0][few])).sum())
    model = Model(sizes[1], int(having[0][1:].sum()), sizes[2], factors, (1 + taken) / (sizes[1] + 1))
    content = texts.select("slice", F.lit(-1).alias("step"), F.posexplode(F.array(*columns)).alias("n", "data"))
    content = content.select("slice", "step", "n", F.lit(0).alias("part"), "data")

    def content_of(rows: pd.DataFrame) -> dict:
        mine = rows[rows["step"] == -1]
        return {columns[n]: data for n, data in zip(mine["n"], mine["data"])}

    def replied(replies: pd.DataFrame, step: int, n: int, read_part: Callable[[bytes], np.ndarray] = unpack) -> np.ndarray:
        mine = replies[(replies["step"] == step) & (replies["n"] == n)].sort_values("part")
        return np.concatenate([np.empty(0, np.int64), *map(read_part, mine["data"])])

    def sum_contexts(n: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def sum_slice(rows: pd.DataFrame) -> pd.DataFrame:
            number, found = int(rows["slice"].iloc[0]), []
            tokens, lengths, _ = read(content_of(rows))
            shorter_level, level = levels(tokens, lengths, (replied(rows, 0, m) for m in (n - 1, n)), model, start=n - 1)
            own = level.own
            asked = np.unique(level.context[level.open])
            keys, at = np.unique(np.concatenate([level.context[own], asked]), return_inverse=True)
            seen, shorter = (np.bincount(at[: len(own)], g.mass[own], len(keys)).astype(float) for g in (level, shorter_level))
            wanted = np.zeros(len(keys), bool)
            wanted[at[len(own) :]] = True
            for p, part in by_part(keys, parts):
                sent = pack(np.diff(keys[part], prepend=np.uint64(0))), pack_sums(seen[part]), pack_sums(shorter[part]), pack(wanted[part])
                found.append((number, n, p, *sent))
            return pd.DataFrame(found, columns=["slice", "n", "part", "keys", "data", "shorter", "wanted"])

        return sum_slice

    def score(rows: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        row = content_of(rows)
        tokens, lengths, _ = read(row)
        grams = levels(tokens, lengths, (replied(rows, 0, n) for n in range(ORDER)), model)
        level, first = next(grams), np.cumsum(lengths) - lengths
        known, base = np.add.reduceat((level.count > 0).astype(np.int64), first), np.add.reduceat(np.log10(level.count + 1.0), first)
        chance, total = np.where(level.count > 0, level.share(), model.unknown), level.total
        for n, level in enumerate(grams, 1):
            weight = np.ones(len(tokens))
            seen, shorter = replied(sums, 1, n, unpack_sums).reshape(-1, 2)[np.unique(level.context[level.open], return_inverse=True)[1]].T
            weight[level.open] = (1 - seen / (level.total[level.open] + 1)) / (1 - shorter / (total[level.open] + 1))
            chance, total = np.where(level.count > 0, level.share(), weight * chance), level.total
        logs = np.add.reduceat(np.log10(chance), first)
        return pd.DataFrame({"id": pd.arrays.IntegerArray(unpack(row["ids"], np.int64), unpack(row["no_id"], np.bool_)), "n_tokens": lengths, "n_known": known, "base": base, "score": logs})

    sums = []
    for n in range(1, ORDER):
        held = reduce(DataFrame.union, counts[n - 1 : n + 1], content).groupBy("slice")
        contexts = held.applyInPandas(sum_contexts(n), "slice long, n int, part int, keys binary, data binary, shorter binary, wanted binary")
        sums.append(stored(contexts.groupBy("n", "part").applyInPandas(context_sums, reply), release=True))
    held, replies = reduce(DataFrame.union, counts, content).groupBy("slice"), reduce(DataFrame.union, sums).groupBy("slice")
    scored = held.cogroup(replies).applyInPandas(score, "id long, n_tokens long, n_known long, base double, score double")
    return scored.select(
        "id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))).alias("base_score"), "score",
    )
