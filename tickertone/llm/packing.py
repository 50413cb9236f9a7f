"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import base64
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.frames import stored
from tickertone.llm.words import slices

SEQUENCE_TOKENS = 2048
END_ID = 0

# How byte-level vocabularies of this family split text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"  # takes the id after the last piece


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and ids of a byte-level vocabulary from a file of base64 pieces and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def tokenise(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    Every document ends with ``END_ID``; only documents above ``capacity`` are
    cut, their first piece being the short one.
    """
    ranks = read_ranks(tokenizer_path)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tiktoken import Encoding

        tokenizer = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        for part in slices(batches):
            docs, found = [], []
            for doc, text in enumerate(part["text"].to_pylist()):
                ids = np.append(tokenizer.encode_to_numpy(text, allowed_special="all"), END_ID).astype("<u4")
                start, stop = 0, (len(ids) - 1) % capacity + 1
                while start < len(ids):
                    docs.append(doc)
                    found.append((-(-start // capacity), start, stop - start, ids[start:stop].tobytes()))
                    start, stop = stop, stop + capacity
            columns = list(zip(*found))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch(
                [part["doc_id"].take(pa.array(docs)), *[pa.array(c, kind) for c, kind in zip(columns, kinds)]],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return rows.mapInArrow(encode, schema)


class _Stock:
    """Counts of items by length, for one side of the packing problem."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: n for length, n in counts.items() if n > 0}
        self.lengths = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.lengths.pop(bisect_left(self.lengths, length))

    def smallest(self, n: int) -> list[int]:
        found: list[int] = []
        for length in self.lengths:
            found += [length] * min(n - len(found), self.counts[length])
            if len(found) == n:
                break
        return found

    def largest_within(self, room: int) -> int:
        place = bisect_left(self.lengths, room + 1)
        return self.lengths[place - 1] if place else 0

    def best_pair(self, room: int) -> int:
        """The largest sum of two items within ``room``, 0 if none fits."""
        best, low, high = 0, 0, len(self.lengths) - 1
        while low <= high:
            total = self.lengths[low] + self.lengths[high]
            if total > room:
                high -= 1
            elif low == high and self.counts[self.lengths[low]] < 2:
                break
            else:
                best, low = max(best, total), low + 1
        return best


def fix_dominating(stock: _Stock, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Take out sets of one or two items that no other filling of their sequence can beat.

    For an item, longest first: alone if nothing fits beside it; with a partner
    that fills the sequence exactly; with the longest partner that fits if no
    two others fit together, or if no three do and no two are longer than it.
    Whatever else could join the item can then go where the partner would have
    gone.  Removing items only makes further sets dominating, so passes repeat
    until one changes nothing.  Returns (sequences, [(length, items each)]).
    """
    fixed, changed = [], True
    while changed:
        changed = False
        for item in reversed(list(stock.lengths)):
            while n := stock.counts.get(item, 0):
                stock.take(item, 1)  # look at the others only
                room, partner = capacity - item, stock.largest_within(capacity - item)
                least = stock.smallest(3)
                alone = not partner
                paired = partner == room or sum(least[:2]) > room or len(least) < 2
                paired = paired or ((sum(least) > room or len(least) < 3) and partner >= stock.best_pair(room))
                stock.counts[item] = stock.counts.get(item, 0) + 1
                if stock.counts[item] == 1:
                    insort(stock.lengths, item)
                if alone:
                    fixed.append((n, [(item, 1)]))
                    stock.take(item, n)
                elif paired and partner == item:
                    fixed.append((n // 2, [(item, 2)]))
                    stock.take(item, n // 2 * 2)
                elif paired:
                    pairs = min(n, stock.counts[partner])
                    fixed.append((pairs, [(item, 1), (partner, 1)]))
                    stock.take(item, pairs)
                    stock.take(partner, pairs)
                else:
                    break
                changed = True
    return fixed


def best_fit(stock: _Stock, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Put items, longest first, where they leave the least room, many equal ones at a time."""
    open_bins: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    rooms: list[int] = []

    def keep(room: int, n: int, content: list[tuple[int, int]]) -> None:
        if n:
            if room not in open_bins:
                open_bins[room] = []
                insort(rooms, room)
            open_bins[room].append((n, content))

    for item in reversed(list(stock.lengths)):
        left = stock.counts[item]
        while left:
            place = bisect_left(rooms, item)
            if place < len(rooms):
                room = rooms[place]
                bins, content = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room]
                    rooms.pop(place)
            else:
                room, bins, content = capacity, left, []
            each = room // item
            full = min(bins, left // each)
            keep(room - each * item, full, [*content, (item, each)])
            left, bins = left - full * each, bins - full
            if left and left < each and bins:
                keep(room - left * item, 1, [*content, (item, left)])
                left, bins = 0, bins - 1
            if content:
                keep(room, bins, content)
    return [entry for entries in open_bins.values() for entry in entries]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Where the items of each length go, from nothing but how many there are of each.

    Returns rows of length, first and end rank among the items of that length,
    items per sequence, first sequence, and offset in the sequence.
    """
    stock = _Stock(counts)
    filled = fix_dominating(stock, capacity) + best_fit(stock, capacity)
    rows, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for bins, content in filled:
        offset = 0
        for length, each in content:
            rows.append((length, used[length], used[length] + bins * each, each, sequence, offset))
            used[length] += bins * each
            offset += length * each
        sequence += bins
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``place``, ``sequence_id`` and ``offset`` for pieces given by unique long ``place`` and ``length``.

    Sequences are planned on the counts of pieces per length, at most
    ``capacity`` numbers however many pieces there are.  Each piece then finds
    its own spot by its rank among the pieces of its length; ranks are counted
    within parts of the input and added up, so no length meets in one task.
    """
    parted = pieces.select("place", "length", F.shiftright("place", 33).alias("part"))
    counts = parted.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    offsets = stored(counts.withColumn("before", before))
    totals = {row["length"]: row["n"] for row in offsets.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(totals, capacity), "length long, first long, end long, each long, sequence long, at long"
    )
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("place")) - 1
    ranked = parted.withColumn("within", within).join(offsets, ["length", "part"])
    ranked = ranked.select("place", "length", (F.col("before") + F.col("within")).alias("rank"))
    here = (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    nth = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(plan), here).select(
        "place",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * ranked["length"]).alias("offset"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS,
    **digests: Column,
) -> DataFrame:
    """Tokenise and pack: one row per piece with its tokens, its sequence and its offset there.

    ``digests`` are expressions over the pieces' columns that take the place of
    ``ids`` in the result, for callers that do not need the tokens themselves.
    Null texts are empty, which leaves just the end token; repeated rows are
    packed as often as they occur; an empty table gives no rows; columns other
    than id and text are ignored.
    """
    pieces = stored(tokenise(docs, tokenizer_path, id_col, text_col, capacity).withColumn("place", F.monotonically_increasing_id()))
    wanted = [value.alias(name) for name, value in digests.items()] or [F.col("ids")]
    placed = pack(pieces.select("place", "length"), capacity)
    return pieces.select("place", "doc_id", "piece", "start", "length", *wanted).join(placed, "place").drop("place")
