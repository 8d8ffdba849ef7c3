"""Restoring disguised words, and accuracy on documents that were not learned from."""

import random
from collections import Counter

from etlsmith.llm.toxicity import FILLERS, LOOKS_LIKE, Letters, Reader, folded, restored, scored

WORDS = "banana window marble garden yellow silver copper wander simple temple bottle candle".split()


def letters():
    found = Counter()
    for w in [*WORDS, "grumble", "nitwit"]:
        w = f"^^{w}$"
        found.update(w[i : i + 3] for i in range(len(w) - 2))
    return Letters({k: 50 * n for k, n in found.items()})


def test_restores_disguised_words():
    model = letters()
    for disguise in ("n1tw1t", "n.i.t.w.i.t", "n i t w i t", "niiitwiit", "N!TW!T", "nitwit"):
        assert restored(disguise, model) == "nitwit"
    for text in ("a n i t w i t!", "you n-1-t-w-1-t", "n i t w i t.", "n i t w i t!", '"n i t w i t", they said'):
        assert "nitwit" in Reader(model).text(text), text
    for text in ("n  i  t  w  i  t", "n\ti\tt\tw\ti\tt", "n\ni\nt\nw\ni\nt", "n. i. t. w. i. t", "so n, i, t, w, i, t!", "n - i - t - w - i - t"):
        assert "nitwit" in Reader(model).text(text), text
    assert "silver" in Reader(model).text("$ i l v e r")
    for text in ("$ilver", '("$ilver!!")', "a $ilver."):
        assert "silver" in Reader(model).text(text), text
    assert Reader(model).text(None) == Reader(model).text(" \n") == set()


def readings(word, model, swap=1.0, drop=0.5):
    """Cost of every way to read a disguised word."""
    found = {"": [("^^", 0.0)]}
    for c in word:
        after = {}
        for text, ways in found.items():
            for state, cost in ways:
                for x, extra in [(x, swap) for x in LOOKS_LIKE.get(c, "")] + [(c, 0.0)] * (c.isalpha() or c not in LOOKS_LIKE and c not in FILLERS):
                    after.setdefault(text + x, []).append((state[1] + x, cost + extra + model.cost(state, x)))
                if c in FILLERS or c in LOOKS_LIKE and not c.isdigit() or state[1] == c:
                    after.setdefault(text, []).append((state, cost + drop))
        found = after
    return {text: min(cost + model.cost(state, "$") for state, cost in ways) for text, ways in found.items()}


def test_the_likeliest_reading_wins():
    model, pick = letters(), random.Random(7)
    for _ in range(300):
        word = "".join(pick.choices("nitwgrumble10!$.*@-é日", k=pick.randrange(1, 8)))
        costs = readings(word, model)
        assert costs[restored(word, model)] <= min(costs.values()) + 1e-9, word


def test_letter_model_does_not_grow_with_scripts():
    assert len({folded(chr(c)) for c in range(0x4E00, 0x9FFF)}) < 100 and folded("aßé") == "aßé"


def test_restores_long_runs():
    # Made-up sentences, spelled letter by letter or with one letter held.
    model = letters()
    for text in ("y e l l o w m a r b l e g a r d e n n i t w i t s i l v e r", "yellow.marble.garden.nitwit.silver.candle.bottle", "n" + "i" * 60 + "twit", "banana-" * 2000 + "n1twit"):
        assert "nitwit" in Reader(model).text(text), text[:60]


def test_held_out_accuracy(spark):
    # Made-up documents; the insults are invented words, some of them disguised.
    pick = random.Random(3)
    rows, labels = [], []
    for i in range(900):
        words = [pick.choice(WORDS) + pick.choice(["", "s", "ly", "ed"]) for _ in range(30)]
        toxic = i % 4 == 0
        if toxic:
            insult = pick.choice(["nitwit", "grumble"])
            if i % 12 == 0:
                insult = insult.replace("i", "1").replace("u", "uuu")
            words[pick.randrange(30)] = insult
        rows.append((i, " ".join(words)))
        if i % 3 != 1:
            labels.append((i, int(toxic)))
    rows += [(2000, None), (2001, ""), (2002, "x" * 50000), (2003, "1 2 3 4 5 %%%")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' as score", "2 as toxic")
    known = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in scored(docs, known).collect()}
    assert len(got) == len(rows)
    held = [i for i in range(900) if i % 3 == 1]
    assert sum((got[i] >= 0.7) == (i % 4 == 0) for i in held) >= 0.97 * len(held)
    assert all(got[i] < 0.1 for i in (2000, 2001, 2002, 2003))


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert scored(docs, spark.createDataFrame([], "doc_id long, toxic int")).first().score < 0.1
    assert scored(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).collect() == []


def test_plain_words_unlike_any_marked_one_are_not_remembered():
    # Made-up sentence with one disguised insult.
    reader = Reader(Letters({"^^i": 5, "^id": 5, "idi": 5, "dio": 5, "iot": 5, "ot$": 5}), {"idiot": 0.9})
    assert reader.text("quiet words about an 1d1ot and other idiot people") == {"idiot"}
    assert set(reader.known) == {"1d1ot", "idiot"}
