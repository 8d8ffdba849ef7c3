"""The Jaccard join against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from etlsmith.llm import jaccard


def brute_force(rows, percent=75, size=5):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    head = list(range(len(rows)))

    def top(i):
        while head[i] != i:
            i = head[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                head[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return sorted((d, len(sets[i]), least[top(i)]) for i, (d, _) in enumerate(rows))


def corpus(seed):
    """Made-up texts: edited copies of a few bases, a passage that all share, and odd rows."""
    pick = random.Random(seed)
    common = " ".join(f"c{i}" for i in range(12))
    bases = [[f"w{pick.randrange(3000)}" for _ in range(pick.choice([6, 30, 80]))] for _ in range(12)]
    texts = []
    for _ in range(260):
        words = list(pick.choice(bases))
        for _ in range(pick.choice([0, 0, 1, 2, 4])):
            words[pick.randrange(len(words))] = f"x{pick.randrange(9)}"
        texts.append(" ".join(words) if pick.random() < 0.5 else f"{common} {' '.join(words)}")
    texts += [None, "", " \n\t", "one", "One", "one two", "one\x0btwo", "ÉTÉ", "été", "a b c d", "a " * 9000, "b " * 50 + "c", "no break"]
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("tile, frequent", [(1024, 1 << 16), (16, 0)])
def test_groups_match_all_pairs(spark, monkeypatch, tile, frequent):
    monkeypatch.setattr(jaccard, "TILE_ROWS", tile)
    monkeypatch.setattr(jaccard, "FREQUENT_SHINGLES", frequent)
    rows = corpus(tile)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as name", "1 as n", "2 as component").repartition(5)
    got = jaccard.jaccard_groups(docs).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_empty_table(spark):
    assert jaccard.jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (9, "A b")], "doc_id long, text string")
    got = [tuple(r) for r in jaccard.jaccard_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(3, 1, 3), (3, 1, 3), (None, 1, 3), (9, 1, 3)], key=str)


@pytest.mark.parametrize("most", [None, 1024])
def test_signatures_never_rule_out_a_link(most):
    pick = np.random.default_rng(4)
    batch = {c: [] for c in ("a", "b", "n_a", "n_b", "bits_a", "bits_b")}
    for i, n in enumerate([1, 3, 31, 32, 33, 500, 4096, 5000]):
        a = np.sort(pick.integers(0, 1 << 63, n).astype(np.uint64))
        for b in (a, a[: -(-3 * n // 4)], np.sort(pick.integers(0, 1 << 63, n).astype(np.uint64))):
            for key, value in zip(batch, (i, len(batch["a"]) % 3, len(a), len(b), jaccard.signature(a, most), jaccard.signature(b))):
                batch[key].append(value)
    whole = pa.RecordBatch.from_pydict(batch)
    kept = set()
    for part in (whole, whole.slice(0, 0), whole.slice(5, 7)):
        (found,) = jaccard._promising(75)([part])
        found = set(zip(*found.to_pydict().values()))
        assert {(a, b) for a, b in zip(*part.select(["a", "b"]).to_pydict().values()) if b < 2} <= found
        kept |= found
    assert not kept & {(i, 2) for i in range(5, 6 if most else 8)}


def test_sets_with_many_common_shingles_are_compared_once(spark, monkeypatch):
    pick, made, compared = random.Random(1), 40, spark.sparkContext.accumulator(0)
    texts = []
    for i in range(made):  # made-up texts, each a little too different from every other
        words = [f"w{j}" for j in range(200)]
        for at in pick.sample(range(5, 195), 4):
            words[at] = f"own{i}x{at}"
        texts.append(" ".join(words))
    tiles = jaccard._tiles

    def counted(percent):
        find = tiles(percent)

        def run(batches):
            for batch in find(batches):
                compared.add(batch.num_rows)
                yield batch

        return run

    monkeypatch.setattr(jaccard, "_tiles", counted)
    rows = list(enumerate(texts))
    got = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)
    assert 0 < compared.value <= made * (made - 1) // 2


def test_few_sets_take_few_tasks(spark, monkeypatch):
    # Made-up texts in three groups of near copies, dealt to many partitions.
    rows = [(i, " ".join(f"w{i % 3}x{k}" for k in range(60)) + f" end{i}") for i in range(30)]
    tasks = {}
    monkeypatch.setattr(jaccard, "settled", lambda made, name, write=jaccard.settled: tasks.update({name: made.rdd.getNumPartitions()}) or write(made, name))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    for k, v in zip(before, ("20", "false")):
        spark.conf.set(k, v)
    try:
        found = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.doc_id: r.component_id for r in found} == {i: i % 3 for i in range(30)}
    assert max(tasks[k] for k in ("named", "postings", "promising", "wanted", "sets", "links", "meeting", "heads")) == 1
