"""Place documents on shards with a lookup table that the shards fill in turns."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.frames import packed, unpacked
from tickertone.session import shared_dir

# A prime well above a hundred times the number of shards keeps their shares within a percent.
TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """The shard index of every slot.

    Each shard prefers the slots in its own order, ``offset + k * skip`` modulo
    the prime table size, which visits every slot once.  The shards take turns,
    each claiming its first free slot, until the table is full; their shares
    differ by at most one slot, and adding or removing a shard moves few others.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct and at least one")
    if not _is_prime(table_size) or table_size < len(shards):
        raise ValueError("table_size must be a prime of at least the number of shards")
    order = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        offset = int.from_bytes(digest[:8], "big") % table_size
        skip = int.from_bytes(digest[8:16], "big") % (table_size - 1) + 1 if table_size > 2 else 1
        order.append((offset, skip))
    slots, tried, free = [-1] * table_size, [0] * len(shards), table_size
    while free:
        for i, (offset, skip) in enumerate(order[:free]):
            slot = (offset + tried[i] * skip) % table_size
            while slots[slot] >= 0:
                tried[i] += 1
                slot = (offset + tried[i] * skip) % table_size
            slots[slot] = i
            tried[i] += 1
            free -= 1
    return slots


def lookup_table(spark: SparkSession, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows ``slot``, ``shard``."""
    rows = [(slot, shards[i]) for slot, i in enumerate(fill_table(shards, table_size))]
    return spark.createDataFrame(rows, "slot int, shard string")


def assign_shards(rows: DataFrame, key: str | Column, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; no row moves for it.

    The key's hash picks the slot and the broadcast table (``table_size`` rows,
    whatever the data) names the shard.  Equal keys share a shard; null keys
    share one as well, and an empty table stays empty.  Input columns named ``slot`` or ``shard`` are replaced.
    """
    key = F.col(key) if isinstance(key, str) else key
    placed = packed(rows, slot=F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int"))
    table = F.broadcast(lookup_table(rows.sparkSession, shards, table_size))
    return unpacked(placed.join(table, "slot"), rows.columns, slot=F.col("slot"), shard=F.col("shard"))


def write_shards(placed: DataFrame, path: str) -> DataFrame:
    """Write placed rows to a folder per shard under ``path`` and return what is read back.

    Each row moves once.  Spark splits large shards over several tasks and files, by size, and leaves small ones whole.
    Shards without rows get no folder.
    """
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return placed.sparkSession.read.schema(placed.schema).parquet(path).select(*[F.col(f"`{name}`") for name in placed.columns])


def shard_documents(docs: DataFrame, key: str | Column, shards: list[str]) -> DataFrame:
    """Place whole rows on ``shards``, written in a new folder of the shared folder."""
    return write_shards(assign_shards(docs, key, shards), f"{shared_dir(docs.sparkSession)}/shards/{uuid.uuid4().hex}")
