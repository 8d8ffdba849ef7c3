"""Packed sequences must hold every token once and fit."""

import os
import random

import pytest
from pyspark.sql import functions as F

from etlsmith.llm.packing import SPLIT, pack, packed, token_counts


def test_every_token_is_packed_once(spark):
    pick = random.Random(6)
    rows = [(i, pick.choice([1, 5, 40, 300, 1024, 5000, 8192, 8193, 40000])) for i in range(600)] + [(600, 0), (601, None), (None, 7), (3, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long").selectExpr("*", "1 as id", "2 as shard").repartition(3)
    got = packed(docs, shard_rows=200).collect()
    held = {}
    for r in got:
        assert r.used == sum(r.lengths) <= r.capacity and r.capacity in (1024, 2048, 4096, 8192)
        assert r.capacity == 1024 or r.used > r.capacity // 2
        for doc, start, length in zip(r.doc_ids, r.starts, r.lengths):
            held[doc] = held.get(doc, 0) + length
    expected = {}
    for doc, n in rows:
        if n:
            expected[doc] = expected.get(doc, 0) + n
    assert held == expected
    assert len({(r.shard, r.number) for r in got}) == len(got)
    one_size = packed(docs, lengths=(8192,), shard_rows=200).count() * 8192
    # Every piece over 4,096 tokens needs a sequence of the greatest length, and all smaller pieces fit in beside them.
    assert sum(r.capacity for r in got) <= one_size
    assert packed(docs.limit(0)).collect() == []


def test_lengths_are_chosen_by_what_fills_them():
    pieces = [(n, i, 0) for i, n in enumerate([7500, 3900, 2000, 1000] * 100)]
    made = pack(pieces)
    assert {c: sum(x == c for x, _ in made) for c in (1024, 2048, 4096, 8192)} == dict.fromkeys((1024, 2048, 4096, 8192), 100)
    # Pieces that fit badly on their own open longer sequences.
    assert {c for c, _ in pack([(2700, i, 0) for i in range(300)])} == {8192}


def test_sizes_follow_contents():
    assert [c for c, _ in pack([(10, 1, 0)])] == [1024]
    assert [c for c, _ in pack([(3000, 1, 0), (1000, 2, 0)])] == [4096]


def test_several_lengths_take_less_room_than_one():
    pieces = [(3000, i, 0) for i in range(3)] + [(700, 3, 0)]
    assert sum(c for c, _ in pack(pieces)) < sum(c for c, _ in pack(pieces, (8192,)))


def test_token_counts_match_whole_texts(spark):
    folder = os.environ.get("TOKENIZER_DIR", "")
    if not os.path.exists(os.path.join(folder, "byte_bpe_50k.tiktoken")):
        pytest.skip("TOKENIZER_DIR holds no vocabulary")
    from base64 import b64decode

    from tiktoken import Encoding

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = Encoding("t", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(7)
    texts = ["".join(pick.choice([" ", "a", "the", "\n", "é", "'s", "12", "!", " the"]) for _ in range(30)) for _ in range(300)] + [None, "", " ", "a b\n c"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = docs.select("text", token_counts(folder)(F.col("text")).alias("n")).collect()
    assert all(r.n == len(whole.encode_ordinary(r.text or "")) for r in got)
