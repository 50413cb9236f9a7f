"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import stored


def _attach_to_smallest(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Point the neighbours ``b`` of every node ``a`` at the smallest id among them and ``a``.

    With ``keep_larger_only`` only neighbours above ``a`` move, which keeps
    every component connected when ``links`` holds both directions.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("b_min")).select(
        "a", F.least("a", "b_min").alias("root")
    )
    moved = links.join(smallest, "a")
    if keep_larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            smallest.select("a", F.col("root").alias("b"))
        )
    return moved.where("a <> b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node either points at one smaller id or is only pointed at."""
    ends = F.array(*[F.struct(F.col(end).alias("node"), F.lit(out).alias("out")) for end, out in (("a", 1), ("b", 0))])
    nodes = edges.select(F.inline(ends)).groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return nodes.where("out > 1 or (out = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest id of its component.

    ``links`` has long columns ``a`` and ``b``, in any direction and with any
    repeats.  Alternates two steps until only stars are left: larger neighbours of
    each node are attached to its smallest neighbour, then smaller neighbours
    are.  Every step is a grouped minimum and a join, so hubs are
    pre-aggregated, and the number of rounds grows with the logarithm of the
    longest chain.  Returns ``node``, ``component`` for every node that is not
    itself the smallest of its component; an input without links gives no rows.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        stars = _attach_to_smallest(both, keep_larger_only=True)
        ordered = stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = stored(_attach_to_smallest(ordered, keep_larger_only=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
