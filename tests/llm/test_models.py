"""Language, toxicity and word models: held-out accuracy, normalisation and odd texts."""

import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickertone.llm import backoff_lm, frames, language, toxicity
from tickertone.llm.queries import fold

# Made-up languages: each builds words from its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["ka", "sch", "ung", "wer"]}


def sentence(rng, lang, n=12):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def pieces(vocabulary):
    return os.path.join(vocabulary, "byte_bpe_multi_50k.tiktoken")


def test_forward_sums_all_segmentations():
    import pyarrow as pa

    pieces = language.Pieces([b" ", b"a", b"b", b"ab", b" a"])
    chances = np.array([[0.1], [0.2], [0.3], [0.25], [0.15], [0.0]])
    score = language.word_scores(pa.array(["ab"]), pieces, chances)[0, 0]
    assert math.exp(score) == pytest.approx(0.1 * 0.2 * 0.3 + 0.1 * 0.25 + 0.15 * 0.3)


def test_language_on_held_out_texts(make_docs, odd_docs, no_docs, pieces):
    rng = random.Random(1)
    docs = make_docs([(i, sentence(rng, lang), lang, None) for i, lang in enumerate(["aa", "bb"] * 150)])
    found = language.identify_language(docs, docs.where("doc_id < 200"), pieces).where("id >= 200").collect()
    assert len(found) == 100 and all(r.lang_pred == ["aa", "bb"][r.id % 2] and 0.5 < r.score <= 1 for r in found)
    odd = {r["id"]: r for r in language.identify_language(odd_docs, docs, pieces).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and odd[9].lang_pred in ("aa", "bb")
    assert {r.lang_pred for r in language.identify_language(odd_docs, no_docs, pieces).collect()} == {"und"}
    assert language.identify_language(no_docs, docs, pieces).count() == 0


def test_rejected_texts_take_no_others_along(spark, make_docs, vocabulary):
    from corpus_pipeline import keep_known_languages

    rng = random.Random(4)
    clean = [(i if i % 3 else None, sentence(rng, "aa"), "aa", None) for i in range(60)]
    docs = make_docs([*clean, (None, "123 456", "aa", None), (None, None, "aa", None), (1, "...", "aa", None)])
    assert sorted(row.text for row in keep_known_languages(spark, docs, "").collect()) == sorted(row[1] for row in clean)


def test_stages_leave_other_columns_alone(spark, make_docs, no_docs):
    from corpus_pipeline import STAGES

    rng = random.Random(9)
    docs = make_docs([(i, sentence(rng, "aa", 30), "aa", "ab"[i % 2]) for i in range(40)]).withColumn("copies", F.lit("mine"))
    for name, stage in STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and found.count() > 0
        assert [tuple(r) for r in found.select("kept", "size", "row", "score", "copies").distinct().collect()] == [("k", "s", "r", "x", "mine")], name
        assert stage(spark, no_docs, "").count() == 0


def test_toxic_sentences_are_found(make_docs, odd_docs, no_docs):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        sentences = [sentence(rng, "aa", 6) + "." for _ in range(5)]
        if i % 5 == 0:  # an invented insult stands for real ones
            sentences[rng.randrange(5)] = "kalo grumbol mi."
        rows.append((i, " ".join(sentences), None, None))
    docs = make_docs(rows)
    labelled = docs.where("doc_id < 400").select("text", F.when(F.col("doc_id") % 5 == 0, 1).otherwise(0).alias("toxic"))
    found = toxicity.score_toxicity(docs, labelled).where("id >= 400").collect()
    assert len(found) == 200
    assert all((r.score >= 0.7) == (r.id % 5 == 0) for r in found)
    assert all([s.sentence for s in r.offending] == (["kalo grumbol mi."] if r.id % 5 == 0 else []) for r in found)
    odd = toxicity.score_toxicity(odd_docs, labelled).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score_toxicity(odd_docs, labelled.limit(0)).count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, labelled).count() == 0


class PlainKatz:
    """The word model stated with dictionaries."""

    def __init__(self, texts):
        self.counts = [Counter() for _ in range(3)]
        for tokens in texts:
            padded = ["<", "<", *tokens]
            for i in range(2, len(padded)):
                for n in range(3):
                    self.counts[n][tuple(padded[i - n : i + 1])] += 1
        self.factors = [backoff_lm.discounts(np.array([sum(c == r for c in counts.values()) for r in range(8)])) for counts in self.counts]
        self.after = defaultdict(Counter)
        for counts in self.counts:
            for gram, count in counts.items():
                self.after[len(gram), gram[:-1]][gram[-1]] = count
        self.weights = {}

    def chance(self, *gram):
        n, after = len(gram), self.after.get((len(gram), gram[:-1]), {})
        share = lambda count: self.factors[n - 1][min(count, 6)] * count / (sum(after.values()) + 1)
        if gram[-1] in after:
            return share(after[gram[-1]])
        if gram[:-1] not in self.weights:
            shorter = sum(self.chance(*gram[1:-1], word) for word in after) if n > 1 else 0
            self.weights[gram[:-1]] = (1 - sum(map(share, after.values()))) / (1 - shorter)
        return self.weights[gram[:-1]] * (self.chance(*gram[1:]) if n > 1 else 1)


@pytest.mark.parametrize("part_tokens", [10**6, 500])
def test_scores_match_a_plain_model(monkeypatch, make_docs, part_tokens):
    monkeypatch.setattr(backoff_lm, "PART_TOKENS", part_tokens)
    rng = random.Random(7)
    docs = make_docs([(i, sentence(rng, "aa", rng.randrange(40)), None, None) for i in range(150)]).repartition(5)
    texts = {row.doc_id: [*row.text.split(), ">"] for row in docs.collect()}
    model = PlainKatz([tokens for i, tokens in texts.items() if i % 4])
    words = [gram[0] for gram in model.counts[0]] + ["unknown"]
    for context in [(), ("<",), ("<", "<"), ("ka",), ("ka", "ka"), ("ka", "unknown"), ("unknown", "ka"), next(iter(model.counts[2]))[:2]]:
        assert sum(model.chance(*context, word) for word in words) == pytest.approx(1)
    found = {row["id"]: row.score for row in backoff_lm.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    want = {}
    for i, tokens in texts.items():
        padded = ["<", "<", *tokens]
        want[i] = sum(math.log10(model.chance(*padded[k : k + 3])) for k in range(len(tokens)))
    assert found == pytest.approx(want)


def test_common_ngrams_are_sent_once():
    """However many texts start alike, a slice sends each of their n-grams once."""
    tokens = np.tile(np.array([10, 11, backoff_lm.END], np.uint64), 1000)
    sent = list(backoff_lm.ngram_counts(tokens, np.full(1000, 3), np.arange(1000) % 2 == 0))
    assert [(len(keys), counts.tolist()) for keys, counts in sent] == [(3, [1001] * 3)] * 3


def test_sent_ngrams_leave_the_disk(monkeypatch, spark, make_docs):
    """What is exchanged for one length of n-grams is gone before the next length is sent."""
    folders = [str(folder) for folder in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    left = []

    def exchanged():
        return {name for folder in folders for *_, names in os.walk(folder) for name in names if name.startswith("shuffle_")}

    def watched(df, **options):
        earlier = exchanged()
        table = frames.stored(df, **options)
        end = time.monotonic() + 10
        while exchanged() - earlier and time.monotonic() < end:
            time.sleep(0.1)
        left.append(len(exchanged() - earlier))
        return table

    monkeypatch.setattr(backoff_lm, "stored", watched)
    docs = make_docs([(i, f"one two {i % 3} four", None, None) for i in range(20)])
    assert backoff_lm.score_texts(docs, F.col("doc_id") % 4 != 0).count() == 20
    assert left == [0] * 6  # the texts, counts for three lengths, sums for two


def test_equal_sums_are_packed_once():
    rng = np.random.default_rng(5)
    sums = rng.choice(rng.random(50), 2000)
    packed = backoff_lm.pack_sums(sums)
    assert backoff_lm.unpack_sums(packed).tolist() == sums.tolist()
    assert 3 * len(packed) < len(backoff_lm.pack(sums))


def test_text_scores(make_docs, odd_docs, no_docs):
    rng = random.Random(3)
    docs = make_docs([(100 + i, sentence(rng, "aa", 40), None, None) for i in range(200)]).union(odd_docs)
    rows = backoff_lm.score_texts(docs, fold("doc_id", 7) != 2).collect()
    training = {r.doc_id for r in docs.where(fold("doc_id", 7) != 2).select("doc_id").collect()}
    texts = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in docs.collect()]
    counts = Counter(token for doc, tokens in texts if doc in training for token in tokens)
    total, kinds = sum(counts.values()), len(counts)
    want = sorted(
        (doc, len(tokens), sum(counts[t] > 0 for t in tokens), total, sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
        for doc, tokens in texts
    )
    found = sorted((r.id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows)
    assert [f[:4] for f in found] == [w[:4] for w in want]
    assert [f[4] for f in found] == pytest.approx([w[4] for w in want])
    held_out = [r for r in rows if r.id >= 100 and r.id not in training]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)
    assert backoff_lm.score_texts(no_docs, F.lit(True)).count() == 0
    assert backoff_lm.score_texts(odd_docs, F.lit(False)).count() == odd_docs.count()
    some_ids = backoff_lm.score_texts(make_docs([(2**62 + 1, "a", None, None), (None, "b", None, None)]), F.lit(True))
    assert {row["id"] for row in some_ids.collect()} == {2**62 + 1, None}
