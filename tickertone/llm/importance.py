"""Draw the documents that look most like a target corpus, by importance resampling.

Texts are described by hashed runs of one to three words.  What a bucket is
worth follows from how much more often it occurs in the target than in the
documents.  Drawing without replacement by these weights comes down to adding
random noise to every weight and taking the highest sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickertone.llm.frames import stored

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20

# Bytes of one text that are cut into words at a time, which bounds memory for long texts.
BLOCK = 1 << 20

# Random pivots of a selection round: each round leaves about one in so many of the candidates.
PIVOTS = 15

# Bytes of words as they are and A-Z in lower case; every other byte separates words.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size."""
    start = 0
    while start < len(text):
        stop = start + BLOCK
        part = text[start:stop].translate(WORD_BYTES)
        while stop < len(text) and part[-1] != 0x20:  # finish a word that the block would cut
            more = text[stop : stop + BLOCK].translate(WORD_BYTES)
            end = more.find(b" ") + 1 or len(more)
            part, stop = part + more[:end], stop + end
        yield part.split()
        start = stop


def text_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Per block of a text, its number of words and the buckets of all runs of words that end in it."""
    earlier: list[bytes] = []
    for words in word_blocks(text):
        joined = [b" " + word for word in earlier + words]
        sums = np.fromiter(map(crc32, earlier + words), np.uint32, len(joined))
        found = [sums[len(earlier) :]]
        for length in range(2, LONGEST_RUN + 1):  # a longer run's checksum continues that of its first words
            sums = np.fromiter(map(crc32, joined[length - 1 :], sums.tolist()), np.uint32, max(0, len(joined) - length + 1))
            found.append(sums[max(0, len(earlier) - length + 1) :])
        earlier = (earlier + words)[-(LONGEST_RUN - 1) :]
        yield len(words), np.concatenate(found) % BUCKETS


def bucket_counts(texts: DataFrame, text_col: str) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, buckets in text_buckets(text.as_py() or b""):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one occurrence of each bucket adds to a text's weight, in thousandths."""
    s, t = source.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, carry: list[str]) -> DataFrame:
    """``id``, the carried columns as struct ``carried``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    carried = F.struct(F.lit(None).cast("int").alias("_"), *[F.col(f"`{name}`") for name in carry]).alias("carried")
    rows = docs.select(F.col(id_col).alias("id"), carried, F.col(text_col).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    schema = rows.drop("text").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((3, len(batch)), np.int64)
            for i, text in enumerate(batch["text"]):
                for n_words, buckets in text_buckets(text.as_py() or b""):
                    totals[:, i] += n_words, len(buckets), shared.value[buckets].sum()
            kept = batch.drop_columns(["text"])
            for name, values in zip(("n_words", "n_features", "weight"), totals):
                kept = kept.append_column(name, pa.array(values))
            yield kept

    return rows.mapInArrow(weigh, schema)


def noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the id; a null id hashes like an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def before(key: Row, keys: list[str], or_equal: bool = False) -> Column:
    """Whether a row comes before ``key`` in ascending order of ``keys``, none of which is null."""
    result = F.lit(or_equal)
    for name in reversed(keys):
        result = (F.col(name) < F.lit(key[name])) | ((F.col(name) == F.lit(key[name])) & result)
    return result


def select_kth(rows: DataFrame, keys: list[str], k: int) -> Row | None:
    """The ``k``-th smallest composite key of ``rows``, or None if there are fewer rows.

    Every round draws random pivot keys among the rows still in question,
    counts the rows before and at each pivot exactly, and keeps those between
    two neighbouring pivots.  Only pivots and counts reach the driver, and no
    round sorts the rows.
    """
    open_rows, seed = rows.select(*keys), 0
    while k > 0:
        drawn = F.xxhash64(*keys, F.lit(seed))
        pivots = open_rows.orderBy(drawn).limit(PIVOTS).distinct().collect()
        if not pivots:
            return None
        pivots.sort(key=lambda row: tuple(row))
        sides = [F.count_if(before(p, keys, or_equal)).alias(f"{name}{i}")
                 for i, p in enumerate(pivots) for name, or_equal in (("below", False), ("upto", True))]
        counts = open_rows.agg(*sides).first()
        bounds, passed = [], 0
        for i, pivot in enumerate(pivots):
            if counts[f"below{i}"] >= k:
                bounds.append(before(pivot, keys))
                break
            if counts[f"upto{i}"] >= k:
                return pivot
            passed, lower = counts[f"upto{i}"], ~before(pivot, keys, or_equal=True)
        if passed:
            bounds.append(lower)
        open_rows, k, seed = open_rows.where(reduce(Column.__and__, bounds)), k - passed, seed + 1
    return None


def ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3... in ascending order of ``keys``, sorted in ranges over many tasks."""
    place = F.monotonically_increasing_id()  # the sorted range in the upper bits, the place in it in the lower 33
    ordered = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", place))
    part = F.shiftright("place", 33)
    sizes = {row["part"]: row["count"] for row in ordered.groupBy(part.alias("part")).count().collect()}  # one per range
    starts = np.cumsum([0] + [sizes.get(number, 0) for number in range(max(sizes, default=0))]).tolist()
    start = F.element_at(F.array(*[F.lit(n).cast("long") for n in starts]), (part + 1).cast("int"))
    rank = start + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.withColumn("rank", rank.cast("long")).drop("place")


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    min_words: int = MIN_WORDS,
    seed: int = 42,
    carry: list[str] | None = None,
) -> DataFrame:
    """Weigh all ``docs`` by likeness to ``target`` and draw ``percent`` of those with at least ``min_words`` words.

    Returns ``id``, ``carried`` (a struct with the columns named in ``carry``,
    such as the text), ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which is null for documents that were not drawn.  Equal scores go
    to the smaller id, null ids last.  Null and empty texts have no features and
    weight 0.  Of repeated rows each can be drawn; if the last place falls among
    equal rows, as many of them are ranked as fit.  An empty target weighs by
    rarity in ``docs``; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    scores = weighted(docs, gains, id_col, text_col, carry or []).withColumn("score", F.col("weight") + noise("id", seed))
    scores = stored(scores)
    zero = {"string": ""}.get(scores.schema["id"].dataType.simpleString(), 0)
    keyed = scores.select("*", (-F.col("score")).alias("low"), F.col("id").isNull().alias("no_id"),
                          F.coalesce("id", F.lit(zero)).alias("known_id"))
    keys = ["low", "no_id", "known_id"]
    long_enough = F.col("n_words") >= min_words
    drawn = percent * keyed.where(long_enough).count() // 100
    last = select_kth(keyed.where(long_enough), keys, drawn)
    if last is None:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    wins = long_enough & before(last, keys, or_equal=True)
    winners = ranked(keyed.where(wins), keys)
    winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = keyed.where(~wins).withColumn("rank", F.lit(None).cast("long"))
    return winners.unionByName(others).drop(*keys)
