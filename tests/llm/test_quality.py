"""Counts against plain Python, and the bound on false rejections."""

import random
import re

import numpy as np
import pyarrow as pa

from etlsmith.llm.quality import chance_of_so_few, judged, proven_cutoff, text_counts


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), sum(a == b for a, b in zip(words, words[1:]))]


def test_counts_match_plain_python():
    pick = random.Random(1)
    texts = [pick.choice([" ", "\n", "  "]).join(pick.choice(["a", "bé", "%%", "c|", "\u0085x"]) for _ in range(pick.randrange(90))) for _ in range(300)]
    texts += [None, "", " \n \n", "x" * 5000, "a b c d e f g h\n" * 40, "a\r\na\r\nb"]
    assert np.stack(text_counts(pa.array(texts)), 1).tolist() == [plain_counts(t) for t in texts]


def test_bound_is_exact():
    assert abs(chance_of_so_few(1, 10, 0.2) - (0.8**10 + 10 * 0.2 * 0.8**9)) < 1e-12
    good, bad = np.zeros(101, int), np.zeros(101, int)
    good[0], bad[40] = 1000, 50
    assert 0 < proven_cutoff(good, bad, 0.02, 0.01) <= 40
    good[0] = 100
    assert proven_cutoff(good, bad, 0.02, 0.01) is None


def test_copies_prove_nothing(spark):
    # Made-up documents: a few good ones are rich in symbols, and one plain good document has a thousand copies.
    pick = random.Random(3)
    plain = lambda mark="": " ".join(f"w{pick.randrange(10**9)}{mark}" for _ in range(40))
    rows = [(i, plain("%%" if i < 8 else "")) for i in range(68)] + [(100 + i, plain("%%")) for i in range(50)]
    rows += [(1000 + i, rows[60][1]) for i in range(1000)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(not 100 <= i < 150)) for i, _ in rows], "doc_id long, quality int")
    assert all(r.kept for r in judged(docs, labels).where("doc_id < 8").collect())


def test_rejects_junk_and_keeps_good_text(spark):
    # Made-up documents: plain text, text full of symbols, and odd rows.
    pick = random.Random(2)
    plain = lambda: " ".join(f"w{pick.randrange(10**9)}" for _ in range(40))
    rows = [(i, plain() if i % 5 else plain().replace(" ", "%% "), "en" if i % 2 else None) for i in range(2000)]
    rows += [(5000, None, "en"), (5001, "", None), (5002, plain(), "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "7 as kept", "1 as id")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 2000)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in judged(docs, labels).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == bool(i % 5) for i in range(2000))
    assert (got[5000], got[5001], got[5002]) == (False, False, True)
    assert judged(docs.limit(0), labels.limit(0)).collect() == []
