"""Repeat removal against a dictionary of all windows."""

import random
import re

import pytest

from etlsmith.llm.repeats import remove_repeats


def brute_force(rows, length):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - length + 1):
            first.setdefault(tuple(words[d][i : i + length]), d)
    out = []
    for d, own in words.items():
        gone = set()
        for i in range(len(own) - length + 1):
            if first[tuple(own[i : i + length])] < d:
                gone.update(range(i, i + length))
        out.append((d, " ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone)))
    return sorted(out)


@pytest.mark.parametrize("length", [50, 8])
def test_matches_all_windows(spark, length):
    # Made-up texts: passages shared in part, copies, edits, periodic text and odd rows.
    pick = random.Random(length)
    passages = [[f"p{i}_{j}" for j in range(pick.randrange(length - 3, 3 * length))] for i in range(6)]
    rows = []
    for d in range(150):
        words = [f"w{pick.randrange(9999)}" for _ in range(pick.randrange(60))]
        for _ in range(pick.randrange(3)):
            p = pick.choice(passages)
            words += p[pick.randrange(4) : len(p) - pick.randrange(4)] + [f"w{pick.randrange(9999)}"]
        if words and pick.random() < 0.3:
            words[pick.randrange(len(words))] = "edit"
        rows.append((d * 11 % 997, pick.choice([" ", "\n", " \t"]).join(words)))
    rows += [(1001, None), (1002, ""), (1003, " "), (1004, "a " * 400), (1005, "a " * 300), (1006, "A " * 300), (1007, "é b " * 70), (1008, "é b " * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "'r' as row", "2 as n_words").repartition(4)
    got = remove_repeats(docs, length)
    assert got.columns == ["doc_id", "text", "id", "row", "n_words", "n_removed"]
    assert sorted((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()) == brute_force(rows, length)


def test_empty_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(map(str, range(60)))
    got = remove_repeats(spark.createDataFrame([(None, text), (2, text), (2, text), (3, text)], schema)).collect()
    assert sorted(((r.doc_id or 0), r.n_removed) for r in got) == [(0, 0), (2, 0), (2, 0), (3, 60)]
