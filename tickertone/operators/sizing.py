"""Size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a small side that is broadcast to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Broadcast ``df`` only when a count proves it small; else leave it to a shuffle join.

    Meant for cheap, small inputs such as one watchlist.  Returns the frame to
    join with and the counted rows, so callers can bound what derives from it.
    """
    rows = df.count()
    return (F.broadcast(df) if rows <= max_rows else df), rows


def broadcast_if_bounded(df: DataFrame, bound_rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when an upper bound on its rows, known from parameters, is small."""
    return F.broadcast(df) if bound_rows <= max_rows else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy per-row work (JSON parsing) over every core.

    When the input arrives in fewer partitions than the cluster has cores (a
    small table in one Parquet row group, say), rows are dealt round-robin
    into ``defaultParallelism`` partitions first; inputs that are already
    split widely are left as they are.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the input's layout
        return df
    return df.repartition(target) if current < target else df
