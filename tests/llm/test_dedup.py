"""Exact, SimHash and vector deduplication against brute force."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickertone.llm import components, exact_dedup, simhash, vector_dedup


def smallest_reachable(links, nodes):
    """Component of each node by repeated minimum, for small graphs."""
    label, changed = {n: n for n in nodes}, True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)] + [(1000 + i, 1001 + i) for i in range(60)] + [(7, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = smallest_reachable(links, {n for link in links for n in link})
    assert found == {n: c for n, c in want.items() if n != c}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_groups_match_brute_force(odd_docs, make_docs):
    long = "a b " * 500
    more = make_docs([(20 + i, long + tail, None, None) for i, tail in enumerate(["x", "y", "x", "", "x" * 64, "x" * 64])])
    docs = odd_docs.union(more)
    rows = exact_dedup.exact_groups(docs).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row)
    assert len(rows) == docs.count()
    for members in groups.values():
        assert {r.keep_id for r in members} == {min(r.doc_id for r in members)}
        assert {r.group_size for r in members} == {len(members)}
        assert [r.doc_id for r in members if r.kept is True] == [min(r.doc_id for r in members)]
    assert {(r["size"], r["row"]) for r in rows} == {("s", "r")}


def test_equal_ids_with_different_texts_stay_apart(make_docs):
    lead = "same start " * 20
    docs = make_docs([(1, lead + "a" * 300, None, None), (1, lead + "b" * 300, None, None), (None, lead + "b" * 300, None, None)])
    assert sorted((r.text[-1], r.group_size, r.kept) for r in exact_dedup.exact_groups(docs).collect()) == [
        ("a", 1, True), ("b", 2, False), ("b", 2, True)
    ]


def test_exact_groups_of_nothing(no_docs):
    assert exact_dedup.exact_groups(no_docs).count() == 0


def test_fingerprint_counts_bits_of_all_shingles(spark):
    text = "A b  c\td b c"
    shingles = ["a b c", "b c d", "c d b", "d b c"]
    hashes = [h % 2**64 for h in spark.range(1).select(*[F.xxhash64(F.lit(s)) for s in shingles]).first()]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) == want
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


@pytest.mark.parametrize("distance", [1, 2])
def test_masks_cover_and_links_connect(spark, distance):
    masks = simhash.covering_masks(distance)
    bits = [1 << b for b in range(64)]
    assert all(any(not m & (a | b) for m in masks) for a in bits for b in (bits if distance == 2 else [a]))
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        prints.append(rng.choice(prints) ^ bits[rng.randrange(64)] ^ (bits[rng.randrange(64)] if rng.random() < 0.7 else 0))
    prints = list(dict.fromkeys(prints))
    nodes = [(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(nodes, "node long, fingerprint long"), distance).collect()
    near = [(i, j) for i, p in enumerate(prints) for j in range(i) if bin(p ^ prints[j]).count("1") <= distance]
    assert smallest_reachable(links, range(len(prints))) == smallest_reachable(near, range(len(prints)))
    assert len(links) <= 64 * len(prints)


def test_near_duplicates_with_odd_texts(odd_docs, no_docs):
    groups = {row["id"]: row["component_id"] for row in simhash.near_duplicates(odd_docs).collect()}
    assert groups[1] == groups[2] == groups[3] == 1
    assert groups[4] == groups[5] == groups[6] == groups[7] == 4
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {1, 4, 8, 11} <= {row.doc_id for row in kept.collect()}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_near_duplicates_are_dropped_row_by_row(make_docs):
    rng = random.Random(6)
    a, b, c, d = (" ".join(str(rng.randrange(10**6)) for _ in range(80)) for _ in range(4))
    spaced = lambda text: text.replace(" ", "  ")  # equal words, so an equal fingerprint
    docs = make_docs([(i, text, None, None) for i, text in [(3, a), (6, spaced(a)), (6, b), (None, spaced(b)), (None, c), (None, d), (None, spaced(d))]])
    kept = [(row.doc_id, " ".join(row.text.split())) for row in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, a), (6, b), (None, c), (None, d)], key=str)


def test_vector_groups_match_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    vectors = [(centres[i % 60] + rng.normal(size=16) * (0.12 if i % 3 else 0.3)).tolist() for i in range(500)]
    vectors += [vectors[0]] * 5
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    found = {r.vec_id: r for r in vector_dedup.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= vector_dedup.MIN_COSINE
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(close)) if a != b]
    total = sum(r.n_links for r in found.values())
    assert 0.99 * len(links) <= total <= len(links)
    want = smallest_reachable(links, range(len(rows)))
    assert sum(found[i].component_id == want[i] for i in want) >= 0.99 * len(rows)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors), len(rows)))
    assert vector_dedup.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_vector_search_holds_only_a_batch_of_queries():
    """A shard's answers leave batch by batch, and large groups of near copies take bounded memory."""
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(8)
    vectors = rng.normal(size=64) + rng.normal(size=(2_000, 64)) * 0.05  # all close to each other
    read = []

    def batches():
        for turn in [6] + [7] * 6:
            read.append(turn)
            values = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), 64).cast(pa.list_(pa.float64()))
            yield pa.record_batch([pa.array(np.full(2_000, turn)), pa.array(np.arange(2_000)), values], ["turn", "node", "vector"])

    tracemalloc.start()
    links, first_answer = 0, None
    for batch in vector_dedup.shard_links(batches(), 0.9):
        first_answer = first_answer or len(read)
        links += batch.num_rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert first_answer == 2
    assert links == 6 * 2_000 * 1_999
    assert peak < 250e6
