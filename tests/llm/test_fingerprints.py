"""Window entropy against a plain count, and likeness of edited and unrelated texts."""

import random
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from etlsmith.llm.fingerprints import KINDS, WIDTH, alike, features, filters, fingerprint, kind_rarity, likeness, window_kinds


def test_window_entropy():
    data = np.random.default_rng(1).integers(97, 105, 500).astype(np.uint8)
    data[200:260] = 97
    for i, kind in enumerate(window_kinds(data)):
        held = Counter(data[i : i + WIDTH].tolist()).values()
        share = 1 - sum(c * log2(c) for c in held) / (WIDTH * log2(WIDTH))
        assert abs(kind - share * (KINDS - 1)) < 1.01
    assert len(window_kinds(data[: WIDTH - 1])) == 0


def test_likeness(spark):
    # Made-up texts of many lengths; the edited one has its last quarter replaced.
    pick = random.Random(4)
    write = lambda n: " ".join("".join(pick.choices("aeioubcdlmnrst", k=pick.randrange(2, 9))) for _ in range(n))
    rows = []
    for n in [*range(12, 120, 6), 700, 6000]:
        text, other = write(n), write(n)
        cut = len(text) - len(text) // 4
        rows.append((text, text[:cut] + other[: len(text) // 4], other))
    rows += [(None, "", "x"), ("", "", write(30)), ("é", "é", "a")]
    texts = spark.createDataFrame(rows, "text string, edited string, other string").repartition(3)
    mark = fingerprint(kind_rarity(texts))
    marks = texts.select("text", *(mark(F.col(c)).alias(c[0]) for c in ("text", "edited", "other")))
    got = marks.select("text", "t", "e", "o", alike(F.col("t"), F.col("e")).alias("near"), alike(F.col("t"), F.col("o")).alias("far")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert 0 <= r.far < 0.2 and r.near > 0.5, r.text
    assert kind_rarity(texts.limit(0)).shape == (KINDS,)


def test_likeness_changes_smoothly_with_length():
    # Made-up text that grows by ten bytes at a time.
    pick = random.Random(8)
    text = " ".join("".join(pick.choices("aeioubcdlmnrst", k=pick.randrange(2, 9))) for _ in range(400))
    sizes = range(60, 1200, 10)
    marks = [filters(own).tobytes().hex() for own in features(pa.array([text[:n] for n in sizes]), np.arange(KINDS, dtype=np.uint8))]
    for n, a, b in zip(sizes, marks, marks[1:]):
        assert likeness(a, b) > 0.65, n


def test_repetitive_texts():
    # Made-up junk; the edited texts have their last quarter replaced.
    phrases = ["buy now ", "a", "ab", "abc", "sell", "sixteen letters ", "a phrase of thirty-two letters. "]
    pick = random.Random(6)
    for size in (96, 200, 3000, 40000):
        whole = [(p * size)[:size] for p in phrases]
        edited = [t[: size - size // 4] + "".join(pick.choices("aeioubcdlmnrst ", k=size // 4)) for t in whole]
        marks = [filters(own).tobytes().hex() for own in features(pa.array(whole + edited), np.arange(KINDS, dtype=np.uint8))]
        assert all(marks)
        for i, mark in enumerate(marks[: len(whole)]):
            assert likeness(mark, marks[len(whole) + i]) > 0.3, (phrases[i], size)
            assert all(likeness(mark, other) < 0.2 for other in marks[i + 1 : len(whole)]), (phrases[i], size)
