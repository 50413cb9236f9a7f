"""Importance resampling, licence scans and centroid clustering against plain Python versions on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickertone.llm import centroids, importance, licenses, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_buckets(text):
    words = plain_words(text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def plain_resample(docs, target):
    """(doc_id, n_features, weight, score, rank) of every (doc_id, text)."""
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source += plain_buckets(text)
    for text in target:
        wanted += plain_buckets(text)
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000))))
    rows = []
    for doc_id, text in docs:
        found = plain_buckets(text)
        weight = sum(gain(b) * n for b, n in found.items())
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, sum(found.values()), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    texts = dict(docs)
    long_enough = sorted((r for r in rows if len(plain_words(texts[r[0]])) >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long_enough[: 5 * len(long_enough) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def made_up_text(rng, n):
    return " ".join(rng.choice(["Oak", "elm,", "fir", "été", "ash\x00yew", "x-9", "KK"]) for _ in range(n))


@pytest.fixture
def landed(spark, tmp_path):
    """Writes made-up rows as landed tables and gives their folder."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_resampling_equals_plain_version(spark, make_docs, landed):
    rng = random.Random(5)
    docs = [(i, made_up_text(rng, rng.choice([0, 3, 19, 20, 60]))) for i in range(400)] + [(900, None), (901, "oak " * 500_000), (902, "y" * 3_000_000)]
    target = ["fir fir oak elm", None, "", "ash yew"]
    base = landed(documents=make_docs([(i, text, None, None) for i, text in docs]),
                  benchmark=spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string"))
    assert sorted(map(tuple, queries.resampled_documents(spark, base).collect())) == plain_resample(docs, target)


def test_resampling_odd_rows(spark, make_docs, odd_docs, no_docs):
    target = spark.createDataFrame([("word end",)], "text string")
    same = make_docs([(7, "word " * 30, None, None)] * 60 + [(None, "word " * 30, None, None)] * 3)
    drawn = importance.resample(same, target, percent=50, carry=["text", "kept"]).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 32)) and drawn[0].carried["kept"] == "k"
    assert importance.resample(odd_docs, target).count() == odd_docs.count()
    assert importance.resample(odd_docs, target.limit(0)).count() == odd_docs.count()
    assert importance.resample(no_docs, target).count() == 0


@pytest.mark.parametrize("k", [1, 250, 1000])
def test_selection_finds_the_kth_key(spark, k):
    rng = random.Random(k)
    rows = [(rng.randint(0, 30), rng.randint(0, 40)) for _ in range(1000)]
    df = spark.createDataFrame(rows, "a long, b long")
    assert tuple(importance.select_kth(df, ["a", "b"], k)) == sorted(rows)[k - 1]
    assert importance.select_kth(df, ["a", "b"], 1001) is None


def plain_phrases(text):
    words = plain_words(text)
    return sorted((i, label) for phrase, label in licenses.PHRASES.items()
                  for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())


# Made-up notices around real licence names.
NOTICES = [
    (1, "Free: GNU General Public License, version 3 (MIT license too)", ["gpl-3.0", "mit"]),
    (2, "apache-license; Apache License 2.0. CC BY-NC 4.0", ["apache", "apache-2.0", "cc-by-nc-4.0"]),
    (3, "no licence at all, new and open", []),
    (4, None, []),
    (5, "Redistributed under GPLv2 or later. KGNU general", ["gpl-2.0-or-later"]),
    (6, "mit license " * 3_000, ["mit"]),
]


def test_license_notices(spark, make_docs, odd_docs, no_docs, landed):
    docs = make_docs([(i, text, None, None) for i, text, _ in NOTICES])
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    digests = {r.doc_id: r for r in queries.license_notices(spark, landed(documents=docs)).collect()}
    for i, text, labels in NOTICES:
        places = plain_phrases(text)
        row, digest = found[i], digests[i]
        assert row.n_words == len(plain_words(text)) and row.kept == "k"
        assert sorted((p.start, p.label) for p in row.phrases_found) == places
        assert sorted({d.label for d in row.detections}) == labels
        assert digest.n_base == len(places) and digest.base_labels == ",".join(sorted({label for _, label in places}))
        assert digest.labels == ",".join(sorted({*labels, *(label for _, label in places)}))
        assert (digest.first_word, digest.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert 0 <= digest.score <= 1 and (digest.score > 0) == bool(labels or places)
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()
    assert licenses.scan_licenses(no_docs).count() == 0


def test_suppression_keeps_the_higher_rule(make_docs):
    rules = [licenses.Rule("inner", 1.0, ("b",), "b c"), licenses.Rule("outer", 1.0, ("a",), "a b c d"), licenses.Rule("low", 1.0, ("c",), "c d")]
    row = licenses.scan_licenses(make_docs([(1, "a b c d / c d", None, None)]), phrases={}, rules=rules).first()
    assert [(d.label, d.start, d.end) for d in row.detections] == [("outer", 0, 4), ("inner", 1, 3), ("low", 4, 6)]


def test_every_license_rule_can_match():
    rules = licenses.read_rules()
    assert len(rules) > 200
    for rule in rules:
        re.compile(rule.pattern)
        assert all(re.fullmatch(r"\w+", keyword) for keyword in rule.keywords) and 0 < rule.certainty <= 1


def plain_clusters(vectors):
    """(vec_id, cluster, distance, cluster inertia, inertia, centroid digest) by comparing all vectors with all centroids."""
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
              if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(points, key=lambda p: hashlib.sha256(f"3:{p[0]}".encode()).hexdigest())[:8]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in points]

    for _ in range(10):
        groups = {}
        for (_, v), (_, n) in zip(points, assign()):
            groups.setdefault(n, []).append(v)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    found = assign()
    inertia = Counter()
    for distance, n in found:
        inertia[n] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, n, d, inertia[n], sum(inertia.values()), digest[n]) for (i, _), (d, n) in zip(points, found))


def test_clusters_equal_plain_version(spark, landed):
    rng = random.Random(8)
    corners = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    vectors = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(corners)]) for i in range(300)]
    vectors += [(400 + i, vectors[3][1]) for i in range(40)]  # many equal ones
    vectors += [(500, None), (501, []), (502, [0.5] * 63), (503, [None] + [0.5] * 63), (504, [math.nan] * 64), (505, [math.inf] * 64), (506, [0.0] * 64)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    assert sorted(map(tuple, queries.vector_clusters(spark, landed(embeddings=df)).collect())) == plain_clusters(vectors)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = centroids.cluster_vectors(spark.createDataFrame([(None, [1.0] * 64), (None, [1.0] * 64), (2, [3.0] * 64)], schema))
    assert sorted(r.distance for r in few.vectors.collect()) == [0, 0, 0] and len(few.centroids) == 3
    assert centroids.cluster_vectors(spark.createDataFrame([], schema)).vectors.count() == 0
