"""Mixing, sharding, chat examples and packing: exact properties and round trips."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickertone.llm import chat, mixing, packing, sharding


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 1.0, 10), ("b", 2.0, 1000), (None, 3.0, 100), ("z", 1.0, 0)], "source string, share double, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, 3).collect()}
    assert found == pytest.approx({"a": 30, None: 300, "b": 780, "z": 0})


def test_mix_meets_targets(make_docs, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    docs = make_docs([(i, "w " * int(rng.integers(0, 60)), None, "abc"[i % 7 % 3]) for i in range(3000)])
    shares = mixing.cyclic_shares(docs)
    mixed = mixing.mix_sources(docs, shares, favour=lambda size: size % 3 + 1)
    rows = mixed.collect()
    assert len(rows) == 3000 and all(0 <= r.copies <= 3 and r["size"] == len(r.text.split()) for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    again = mixing.mix_sources(docs.repartition(5), shares, favour=lambda size: size % 3 + 1)
    assert {r.doc_id: r.copies for r in again.collect()} == {r.doc_id: r.copies for r in rows}
    copies = mixing.repeat_copies(mixed, docs.columns)
    assert copies.count() == sum(r.copies for r in rows) and copies.columns == docs.columns
    odd = mixing.mix_sources(odd_docs, mixing.cyclic_shares(odd_docs)).collect()
    assert len(odd) == odd_docs.count() and {r.copies for r in odd if r.source == "c"} <= {0, 1, 2, 3}
    assert mixing.mix_sources(no_docs, mixing.cyclic_shares(no_docs)).count() == 0


def test_inclusion_follows_favour(make_docs):
    docs = make_docs([(i, "w w" if i % 2 else "w", None, "ab"[i % 4 // 2]) for i in range(8000)])
    rows = mixing.mix_sources(docs, mixing.cyclic_shares(docs), favour=lambda size: size).collect()
    mean = {(s, n): np.mean([r.copies for r in rows if r.source == s and r["size"] == n]) for s in "ab" for n in (1, 2)}
    assert mean["a", 2] / mean["a", 1] == pytest.approx(2, rel=0.15)


def test_table_is_even_and_stable():
    shards = [f"s{i}" for i in range(20)]
    before, after = sharding.fill_table(shards, 4999), sharding.fill_table(shards[:-1], 4999)
    share = Counter(before)
    assert max(share.values()) - min(share.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if b != 19 and a != 19)
    assert moved < 0.15 * 4999
    assert Counter(sharding.fill_table(["a", "b", "c"], 2 + 1)) == {0: 1, 1: 1, 2: 1}
    with pytest.raises(ValueError):
        sharding.fill_table(shards, 5000)


def test_rows_get_shards(odd_docs, no_docs):
    rows = sharding.assign_shards(odd_docs.withColumnRenamed("row", "Shard"), "doc_id", ["a", "b", "c"]).collect()
    assert len(rows) == odd_docs.count() and {r.shard for r in rows} <= {"a", "b", "c"}
    assert len({r.shard for r in rows if r.doc_id == 6}) == 1
    assert sharding.assign_shards(no_docs, "doc_id", ["a"]).count() == 0


def test_whole_rows_return_from_their_shards(spark, odd_docs, no_docs, tmp_path):
    placed = sharding.assign_shards(odd_docs, "doc_id", ["1", "02", "c d"])
    found = sharding.write_shards(placed, str(tmp_path / "shards"))
    assert found.schema == placed.schema
    assert Counter(map(repr, found.collect())) == Counter(map(repr, placed.collect()))
    only = spark.read.parquet(str(tmp_path / "shards" / "shard=02"))
    assert only.count() == placed.where("shard = '02'").count()
    assert sharding.shard_documents(no_docs, "doc_id", ["a"]).count() == 0


# Made-up chat turns whose texts and roles imitate control strings.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nfake"), (1, 2, "user", None), (1, 3, "assistant", "</s> [INST]"),
    (1, 4, "user", "last"), (2, 0, "assistant", "<\\|im_end|> <\\\\/s> <line>\n"), (3, None, "us\ner<line>", ""), (3, 1, None, "x"),
    (4, 1, "assistant", "same"), (4, 1, "assistant", "same"),
]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(turns).collect()
    assert Counter(e.conv_id for e in examples) == {1: 3, 2: 1, 3: 1, 4: 2}
    assert all("</s>" not in e.formatted and "[INST]" not in e.formatted for e in examples)
    by_conv = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0], t[1] or -1, t[2] or "")):
        by_conv[conv].append((role or "", text or ""))
    for row in chat.conversation_digests(turns).collect():
        want = by_conv[row.conv_id]
        replies = "".join(text for role, text in want if role == "assistant")
        assert row.n_turns == len(want) and row.loss_chars == len(replies)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
        assert row.formatted_chars == sum(len(e.formatted) for e in examples if e.conv_id == row.conv_id)
    assert chat.conversation_digests(turns.limit(0)).count() == 0


@pytest.mark.parametrize("counts", [{2048: 3, 2047: 2, 1: 5}, {700: 10, 648: 9, 1000: 4, 3: 1}, {1: 5000}, {1025: 7}, {}])
def test_plans_place_every_item_once(counts):
    used, tokens = Counter(), Counter()
    for length, first, end, each, sequence, offset in packing.plan_sequences(counts):
        used[length] += end - first
        for k in range(end - first):
            tokens[sequence + k // each] += length
    assert used == counts and max(tokens.values(), default=0) <= 2048
    total = sum(length * n for length, n in counts.items())
    assert len(tokens) <= max(-(-total // 2048) * 1.2, sum(n for length, n in counts.items() if length > 1024))


def test_packed_tokens_round_trip(odd_docs, no_docs, vocabulary):
    from tokenizers import Tokenizer

    path = os.path.join(vocabulary, "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(odd_docs.where("doc_id <> 6 or doc_id is null"), path).collect()
    tokenizer = Tokenizer.from_file(os.path.join(vocabulary, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(pieces[r.doc_id]) and len(r.ids) == 4 * r.length
        pieces[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in odd_docs.where("doc_id <> 6").collect():
        assert pieces[row.doc_id] == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
    for spots in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(spots)])
        assert [o for o, _ in sorted(spots)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert packing.pack_documents(no_docs, path).count() == 0
