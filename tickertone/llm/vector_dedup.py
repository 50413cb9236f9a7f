"""Near-duplicate vectors by cosine, found with navigable small-world graphs per shard."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.components import connected_components
from tickertone.llm.frames import stored

MIN_COSINE = 0.9
SHARD_VECTORS = 20_000  # vectors of a shard, about, which bounds a task's memory
MIN_SHARDS = 11
NEIGHBOURS = 12  # links a vector gets on each upper level; twice as many on the ground level
FIRST_BEAM = 32
WIDEST_BEAM = 256  # queries that need more are compared with the whole shard
AUDITED = 200  # queries of a batch whose answers are compared with brute force
MIN_RECALL = 0.99
QUERY_BLOCK = 1_000  # queries searched together
PAIR_BLOCK = 50_000  # pairs whose cosines are checked together


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors
        n = len(vectors)
        levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(NEIGHBOURS)).astype(int)
        self.order = np.argsort(-levels, kind="stable")  # vectors of high levels come first
        self.levels = [self._build(self.order[: int((levels >= level).sum())], level) for level in range(levels.max(initial=0) + 1)]

    def _build(self, members: np.ndarray, level: int) -> np.ndarray:
        """Links of one level: members join in growing batches, each linked to the nearest found so far."""
        width = NEIGHBOURS * (2 if level == 0 else 1)
        links = np.full((len(self.vectors), width), -1, np.int64)
        joined = min(len(members), 4 * width)
        self._link(links, members[:joined], np.broadcast_to(members[:joined], (joined, joined)))
        while joined < len(members):
            new = members[joined : 2 * joined][:2_000]
            near = self._walk(links, self.vectors[new], np.broadcast_to(members[:8], (len(new), min(8, joined))), 2 * width)[0]
            peers = np.argsort(-(self.vectors[new] @ self.vectors[new].T), axis=1)[:, : width // 2 + 1]
            self._link(links, new, np.concatenate([near, new[peers]], axis=1))
            joined += len(new)
        return links

    def _link(self, links: np.ndarray, new: np.ndarray, candidates: np.ndarray) -> None:
        """Link new vectors to a diverse choice of their candidates, and those back to them."""
        width = links.shape[1]
        chosen = self._diverse(new, candidates, width)
        links[new] = chosen
        source, target = np.repeat(new, width), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        ends, first, many = np.unique(target, return_index=True, return_counts=True)
        for start in range(0, len(ends), QUERY_BLOCK):
            some, at, count = ends[start : start + QUERY_BLOCK], first[start : start + QUERY_BLOCK], many[start : start + QUERY_BLOCK]
            most = int(min(count.max(), 4 * width))
            place = at[:, None] + np.arange(most)
            back = np.where(np.arange(most) < count[:, None], source[np.minimum(place, len(source) - 1)], -1)
            links[some] = self._diverse(some, np.concatenate([links[some], back], axis=1), width)

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, width: int) -> np.ndarray:
        """The nearest candidates, but those closer to a chosen one than to the node only where room is left."""
        near = np.einsum("nd,ncd->nc", self.vectors[nodes], self.vectors[candidates])
        near[(candidates < 0) | (candidates == nodes[:, None])] = -np.inf
        order = np.argsort(-near, axis=1, kind="stable")[:, : 3 * width]
        candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
        repeated = (candidates[:, :, None] == candidates[:, None, :]) & np.tri(candidates.shape[1], k=-1, dtype=bool)
        usable = np.isfinite(near) & ~repeated.any(axis=2)
        picked = self.vectors[candidates]
        between = picked @ picked.transpose(0, 2, 1)
        chosen = np.zeros(candidates.shape, bool)
        for c in range(candidates.shape[1]):
            crowded = (chosen[:, :c] & (between[:, c, :c] > near[:, c, None])).any(axis=1)
            chosen[:, c] = usable[:, c] & ~crowded & (chosen.sum(axis=1) < width)
        rank = np.where(chosen, 0, np.where(usable, 1, 2))
        order = np.argsort(rank, axis=1, kind="stable")[:, :width]
        kept = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(candidates, order, 1), -1)
        return np.pad(kept, ((0, 0), (0, width - kept.shape[1])), constant_values=-1)

    def _walk(self, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one level for all queries together: the ``beam`` nearest found and their cosines."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        seen[rows, entries] = True
        found = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        found[:, : entries.shape[1]] = entries[:, :beam]
        near[:, : entries.shape[1]] = np.einsum("qd,qed->qe", queries, self.vectors[entries])[:, :beam]
        expanded = found < 0
        active = np.arange(len(queries))
        while len(active):
            waiting = np.where(expanded[active], -np.inf, near[active])
            nearest = np.argsort(-waiting, axis=1)[:, :4]  # a few steps at a time
            open_rows = np.isfinite(waiting[np.arange(len(active)), nearest[:, 0]])
            active, nearest, waiting = active[open_rows], nearest[open_rows], waiting[open_rows]
            if not len(active):
                break
            usable = np.isfinite(np.take_along_axis(waiting, nearest, 1))
            expanded[active[:, None], nearest] = True
            step = links[np.take_along_axis(found[active], nearest, 1)]
            step = np.where(usable[:, :, None], step, -1).reshape(len(active), -1)
            fresh = (step >= 0) & ~seen[active[:, None], step]
            q, c = np.nonzero(fresh)
            new = step[q, c]
            keys, first = np.unique(q * len(self.vectors) + new, return_index=True)
            q, new = q[first], new[first]
            seen[active[q], new] = True
            cosine = np.einsum("nd,nd->n", queries[active[q]], self.vectors[new])
            many = np.bincount(q, minlength=len(active))
            slot = np.arange(len(q)) - np.repeat(np.cumsum(many) - many, many)
            extra, extra_near = np.full((len(active), many.max(initial=0)), -1, np.int64), np.full((len(active), many.max(initial=0)), -np.inf, np.float32)
            extra[q, slot], extra_near[q, slot] = new, cosine
            all_near = np.concatenate([near[active], extra_near], axis=1)
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, best, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], extra], axis=1), best, 1)
            done = np.concatenate([expanded[active], extra < 0], axis=1)
            expanded[active] = np.take_along_axis(done, best, 1)
        return found, near

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query, going down level by level."""
        entries = np.broadcast_to(self.order[:1], (len(queries), 1))
        for links in reversed(self.levels[1:]):
            found, near = self._walk(links, queries, entries, 4)
            best = near.argmax(axis=1)
            entries = found[np.arange(len(queries)), best][:, None]
        return self._walk(self.levels[0], queries, entries, min(beam, len(self.vectors)))


def close_pairs(graph: SmallWorld, queries: np.ndarray, min_cosine: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query and vector places of all pairs found at ``min_cosine`` or more, some at a time.

    The beam doubles for queries all of whose answers are that close, since
    there may be more.  Those that outgrow ``WIDEST_BEAM``, as in large groups
    of near copies, are compared with every vector of the shard.
    """
    for start in range(0, len(queries), QUERY_BLOCK):
        places, width = np.arange(start, min(start + QUERY_BLOCK, len(queries))), beam
        while len(places) and width <= WIDEST_BEAM:
            found, near = graph.search(queries[places], width)
            close = near >= min_cosine - 1e-4
            more = close.all(axis=1) & (width < len(graph.vectors))
            q, c = np.nonzero(close & ~more[:, None])
            yield places[q], found[q, c]
            places, width = places[more], width * 2
        for some in np.array_split(places, -(-len(places) // AUDITED) or 1):
            q, c = np.nonzero(queries[some] @ graph.vectors.T >= min_cosine - 1e-4)
            yield some[q], c


def close_enough(a: np.ndarray, b: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Those pairs of rows of ``a`` and ``b`` whose cosine is at least ``min_cosine``, a block at a time."""
    for start in range(0, len(pairs[0]), PAIR_BLOCK):
        q, c = (side[start : start + PAIR_BLOCK] for side in pairs)
        sure = np.einsum("nd,nd->n", a[q], b[c]) >= min_cosine
        yield q[sure], c[sure]


def audited_beam(graph: SmallWorld, queries: np.ndarray, min_cosine: float) -> int:
    """The smallest beam that finds ``MIN_RECALL`` of the pairs brute force finds for some of the queries."""
    some = queries[:: max(1, len(queries) // AUDITED)]
    truth, beam = int((some @ graph.vectors.T >= min_cosine).sum()), FIRST_BEAM
    while beam <= WIDEST_BEAM:
        pairs = (found for pairs in close_pairs(graph, some, min_cosine, beam) for found in close_enough(some, graph.vectors, pairs, min_cosine))
        if sum(len(q) for q, _ in pairs) >= MIN_RECALL * truth:
            break
        beam *= 2
    return beam


def _unit(column: pa.ListArray) -> np.ndarray:
    vectors = column.flatten().to_numpy().reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def shard_links(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links between the vectors of a shard and those that ask for it.

    ``turn`` is twice the shard's number for its own vectors, which come first
    and make up its graph, and one more for the vectors to look up, which are
    only held a batch at a time.
    """
    shard, held, graph = None, [], None
    for batch in batches:
        turn, node = batch["turn"].to_numpy(), batch["node"].to_numpy()
        for start, end in pairwise(np.flatnonzero(np.diff(turn, prepend=-1, append=-1))):
            number, asking = divmod(int(turn[start]), 2)
            rows = node[start:end], _unit(batch["vector"].slice(start, end - start))
            if not asking:
                if number != shard:
                    shard, held, graph = number, [], None
                held.append(rows)
            elif number == shard:  # else that shard has no vectors
                if graph is None:
                    nodes, exact = map(np.concatenate, zip(*held))
                    held, graph = [], SmallWorld(exact.astype(np.float32))
                queries = rows[1].astype(np.float32)
                for pairs in close_pairs(graph, queries, min_cosine, audited_beam(graph, queries, min_cosine)):
                    for q, c in close_enough(rows[1], exact, pairs, min_cosine):
                        a, b = rows[0][q], nodes[c]
                        yield pa.record_batch([a[a != b], b[a != b]], ["a", "b"])


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors with a cosine of at least ``min_cosine`` and group them.

    Equal vectors are searched once.  The distinct ones are dealt over shards,
    each of which builds a graph.  Every vector is looked up in its own shard and
    in the following half of the others, so that each two shards meet once, with
    a beam that an audit against brute force has proved wide enough; the cosine
    of every pair found is then checked in double precision.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether it is the
    vector's own).  Ids must be long.  Vectors that are null, empty or all zero,
    or hold null or non-finite values, link with nothing, nor do vectors of
    different length with each other; repeated rows count as several vectors; an
    empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    sound = stored(rows.withColumn("vector", F.when(usable, F.col("vector"))))
    distinct = stored(sound.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    shards = max(MIN_SHARDS, -(-distinct.count() // SHARD_VECTORS)) | 1  # an odd number
    # Vectors of one length make up their own run of shards.
    own, first = F.pmod(F.xxhash64("node"), F.lit(shards)), F.size("vector") * F.lit(shards).cast("long")
    asked = F.transform(F.sequence(F.lit(0), F.lit(shards // 2)), lambda step: 2 * (first + (own + step) % shards) + 1)
    dealt = distinct.select("node", "vector", F.explode(F.concat(F.array(2 * (first + own)), asked)).alias("turn"))
    by_shard = dealt.repartitionById(shards, (F.floor(F.col("turn") / 2) % shards).cast("int")).sortWithinPartitions("turn")
    links = stored(by_shard.mapInArrow(lambda batches: shard_links(batches, min_cosine), "a long, b long"))
    links = links.union(links.select("b", "a")).distinct()

    copies = distinct.select(F.col("node").alias("b"), "copies")
    others = links.join(copies, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    groups = (
        distinct.join(others, "node", "left").join(connected_components(links), "node", "left")
        .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("group"))
    )
    component = F.coalesce("group", "vec_id")
    return sound.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
    )
