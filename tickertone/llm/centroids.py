"""Cluster vectors around centroids, passing over centroids that pivot distances rule out."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.llm.frames import stored

DIMENSIONS = 64
SCALE = 1024

# Vectors compared at a time, which bounds a task's memory.
BLOCK = 4_096

# Distances to pivots are rounded to doubles; bounds are lowered by more than that can change.
SLACK = 1e-9


class Clusters(NamedTuple):
    """``vectors`` has ``id``, ``cluster`` and ``distance``; row i of ``centroids`` is the centre of cluster i."""

    vectors: DataFrame
    centroids: np.ndarray


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and integer ``v`` of vectors with all components present and finite."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where((F.size("v") == dimensions) & finite).select("id", F.transform("v", lambda x: F.floor(x * scale)).alias("v"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def distances_to(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances, a row per point and a column per centre."""
    return np.stack([np.square(points - centre).sum(axis=1) for centre in centres], axis=1)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each point and its exact squared distance; ties go to the smaller number.

    By the triangle inequality a centroid is at least as far from a point as
    their distances to any pivot differ.  The centroid with the lowest bound is
    measured first; of the others only those whose bound lies within that
    distance are.
    """
    between = np.sqrt(distances_to(centroids, pivots))
    bounds = np.abs(to_pivots[:, None, :] - between[None, :, :]).max(axis=2)
    first = bounds.argmin(axis=1)
    rows = np.arange(len(points))
    reached = np.square(points - centroids[first]).sum(axis=1)
    found = np.full(bounds.shape, np.iinfo(np.int64).max)
    found[rows, first] = reached
    open_pairs = bounds * (1 - SLACK) - SLACK <= np.sqrt(reached)[:, None]
    open_pairs[rows, first] = False
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero(open_pairs[:, number])
        found[left, number] = np.square(points[left] - centroid).sum(axis=1)
    best = found.argmin(axis=1)
    return best, found[rows, best]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            yield batch.slice(start, BLOCK)


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = 3,
) -> Clusters:
    """Group vectors around ``k`` centroids, in whole numbers, so that every run gives the same result.

    Components are multiplied by ``scale`` and rounded down; they must lie
    within 100,000 before that for sums to stay exact.  The first centroids are
    the vectors whose ids have the smallest hashes, and they stay the pivots:
    each vector's distances to them are stored once.  Every round assigns all
    vectors and moves each centroid to the rounded-down mean of its own; a
    centroid without vectors stays.

    Vectors that are null, of another length or hold null or non-finite
    components are left out.  Repeated rows each count, and can become equal
    centroids, of which the first gets the vectors.  A null id hashes like an
    empty one.  With fewer than ``k`` vectors there are as many centroids; an
    empty table gives no rows.
    """
    points = whole_vectors(vectors, id_col, vector_col, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = points.orderBy(order, "v").limit(k).collect()
    pivots = np.array([row["v"] for row in chosen], np.int64).reshape(-1, dimensions)
    if not len(pivots):
        return Clusters(points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            to_pivots = np.sqrt(distances_to(matrix(batch["v"], dimensions), pivots))
            yield batch.append_column("to_pivots", pa.array(list(to_pivots), pa.list_(pa.float64())))

    schema = T.StructType([*points.schema.fields, T.StructField("to_pivots", T.ArrayType(T.DoubleType()))])
    table = stored(points.mapInArrow(measure, schema))
    centroids = pivots
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            best, distance = nearest(matrix(batch["v"], dimensions), matrix(batch["to_pivots"], len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(best, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    schema = f"id {table.schema['id'].dataType.simpleString()}, cluster int, distance long"
    return Clusters(table.mapInArrow(assign, schema), centroids)


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round; tasks send one sum per centroid and component."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in blocks(batches):
            points = matrix(batch["v"], dimensions)
            best, _ = nearest(points, matrix(batch["to_pivots"], len(pivots)), centroids, pivots)
            for number in range(k):
                own = points[best == number]
                sums[number] += own.sum(axis=0)
                counts[number] += len(own)
        places = np.arange(k * dimensions)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()), pa.array(counts[places // dimensions])], ["place", "total", "n"])

    parts = table.mapInArrow(add_up, "place long, total long, n long")
    moved = centroids.copy()
    for row in parts.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        moved[divmod(row["place"], dimensions)] = row["total"] // row["n"]
    return moved
