"""Near-duplicates by SimHash fingerprints, found with covering hash tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.components import connected_components
from tickertone.llm.frames import stored, without

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Shingles whose bits are counted at a time, which bounds memory for long texts.
BLOCK = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space after lower-casing A-Z; shingles
    are runs of ``shingle_words`` words joined by a space, repeats included, or
    all words when there are fewer.  Hashes are XXH64 with seed 42.  A text
    without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, BLOCK):
        stop = min(n, start + BLOCK)
        runs = [words[start + k : stop + k] for k in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
        hashes = np.array([xxh64_intdigest(b" ".join(run), 42) for run in zip(*runs)], np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int("".join("1" if 2 * c > n else "0" for c in ones.tolist()), 2)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every document."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([simhash(text, shingle_words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints.view(np.int64)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def covering_masks(max_distance: int = MAX_DISTANCE) -> list[int]:
    """Bit masks such that any ``max_distance`` bits are all cleared by at least one of them.

    Every bit position gets a non-zero code of ``max_distance + 1`` bits, in
    turn; a mask keeps the positions whose code has odd overlap with the mask's
    own number.  Codes of ``max_distance`` positions cannot span all code bits,
    so some mask overlaps evenly with each of them: two fingerprints that differ
    only there agree under it.
    """
    codes = 2 ** (max_distance + 1)
    return [
        sum(1 << bit for bit in range(BITS) if bin((bit % (codes - 1) + 1) & number).count("1") % 2)
        for number in range(1, codes)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_distance`` (1 or 2) bits.

    ``prints`` has ``fingerprint`` and a long ``node`` for each.  Fingerprints
    that agree under a covering mask collide.  Inside a collision no pairs are
    formed: each member also files itself under its variants with one free bit
    changed, and members meeting at a variant are within two bits of each other.
    At most one member per changed bit can meet there, so no meeting is large,
    and linking each to the smallest of them keeps all connections.  Distance 1
    is checked by filing only the member with that bit cleared.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    masks = [_signed(mask) for mask in covering_masks(max_distance)]
    tables = F.posexplode(F.array(*[F.lit(mask).cast("long") for mask in masks])).alias("table", "mask")
    keyed = prints.select("node", "fingerprint", tables).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    collided = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").select("table", "key")
    members = keyed.join(collided, ["table", "key"], "left_semi")
    single_bits = F.array(*[F.lit(_signed(1 << bit)).cast("long") for bit in range(BITS)])
    free = F.filter(single_bits, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    if max_distance == 2:
        variants = F.concat(
            F.array("fingerprint"), F.transform(free, lambda bit: F.col("fingerprint").bitwiseXOR(bit))
        )
        meeting = members.select("node", "table", F.explode(variants).alias("variant"), F.lit(0).cast("long").alias("bit"))
    else:
        cleared = F.transform(free, lambda bit: F.struct(F.col("fingerprint").bitwiseAND(F.bitwise_not(bit)).alias("v"), bit.alias("b")))
        meeting = members.select("node", "table", F.explode(cleared).alias("c")).select(
            "node", "table", F.col("c.v").alias("variant"), F.col("c.b").alias("bit")
        )
    at_variant = meeting.groupBy("table", "variant", "bit").agg(F.min("node").alias("b"), F.collect_list("node").alias("nodes"))
    return at_variant.where(F.size("nodes") > 1).select(F.explode("nodes").alias("a"), "b").where("a <> b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id reachable over
    links, the document's own included.  Ids must be long and not null.  Null
    and empty texts have fingerprint 0 and are linked like any other; repeated
    rows stay repeated; an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node")))
    # An id that repeats with different texts stands for several fingerprints, which it connects.
    components = connected_components(near_links(nodes, max_distance))
    linked = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(linked, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Ids must be long.  Null ids come after all others, and of different texts
    under the smallest id one stays.  A repeated or null id neither links its
    texts nor makes them share their fate; only rows with equal id and text do.
    """
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    key = F.concat(digest, F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    prints = stored(fingerprints(docs.select(key.alias("id"), F.col(text_col).alias("text")), "id", "text", shingle_words))
    number = F.substring("id", 65, 20).try_cast("long")
    heads = stored(
        prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min(F.struct(number.isNull().alias("last"), number.alias("number"), "id")).alias("head"))
    )
    components = connected_components(near_links(heads.select("node", F.col("node").alias("fingerprint")), max_distance))
    grouped = stored(heads.join(components, "node", "left").select("node", "head", F.coalesce("component", "node").alias("component")))
    first = grouped.groupBy("component").agg(F.min("head").alias("first"))
    kept = grouped.join(first, "component").select(F.col("node").alias("fingerprint"), F.col("first.id").alias("kept_id"))
    return without(docs, key, prints.join(kept, "fingerprint").where("id <> kept_id"))
