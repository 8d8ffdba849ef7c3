"""Language identification: n-gram counts against plain Python, and accuracy on texts not learned from.

All texts are made up: words drawn from the syllables of an invented language.
"""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from etlsmith.llm.language import SLOT_BITS, calmed, grams, identified, rarities, trained, weighted

SYLLABLES = {
    "aa": "ka lo mi tu re sa no pi".split(),
    "bb": "sch ung ber hei ke ter lich an".split(),
    "日": "日本 語の です から 学生 東京 ます 私は".split(),
}


def sentence(language, seed, words=12):
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 3))) for _ in range(words)).capitalize() + "."


def plain_counts(text):
    letters = " " + re.sub(r"[\W\d_]+", " ", text.lower()).strip() + " "
    return Counter(letters[i : i + n] for n in range(1, 5) for i in range(len(letters) - n + 1) if letters[i : i + n] != " ")


def test_grams_are_counted_within_whole_texts():
    texts = ["Hello, hello 42 World!", None, "", "a", "été ÉTÉ", "123 !?", "long " * 5000]
    found = grams(pa.array(texts))
    for i, text in enumerate(texts):
        counts = plain_counts(text or "") if re.search(r"[^\W\d_]", text or "") else {}
        assert sorted(found.count[found.owner == i]) == sorted(counts.values())


def test_line_breaks_marks_and_symbols_end_no_text_early():
    texts = ["one\ntwo\r\n\nthree", "\n", "\u0301\u0301", "e\u0301 4 \n", "-", "\nword"]
    found = grams(pa.array(texts))
    for i, same in enumerate(["one two three", "", "", "e\u0301", "", "word"]):
        alone = grams(pa.array([same]))
        assert found.slot[found.owner == i].tolist() == alone.slot.tolist()
        assert found.count[found.owner == i].tolist() == alone.count.tolist()


def test_very_many_short_texts_stay_apart():
    found = grams(pa.array(["a", "bb"] * 35_000))
    single = grams(pa.array(["a", "bb"]))
    assert np.array_equal(found.owner, (single.owner + 2 * np.arange(35_000)[:, None]).ravel())
    assert np.array_equal(found.slot, np.tile(single.slot, 35_000))


def test_counting_touches_few_bytes_a_character():
    """Time goes into passes over work arrays, so their size is held down."""
    texts = pa.array([sentence("aa", i, 400) for i in range(40)])
    grams(texts)
    tracemalloc.start()
    grams(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 110 * pc.sum(pc.utf8_length(texts)).as_py()


def test_weights_have_length_one():
    found = grams(pa.array(["one text", "another one", ""]))
    x = weighted(found, np.ones(1 << SLOT_BITS), 3)
    assert np.allclose(np.bincount(found.owner, x * x, 3), [1, 1, 0])


def test_rarities_count_each_document_once(spark):
    docs = spark.createDataFrame([("zz zz zz",), ("zz",), ("aa",), (None,)], "text string")
    slot = grams(pa.array(["z"])).slot[0]
    assert rarities(docs)[slot] == pytest.approx(np.log(5 / 3) + 1)


def test_rarities_count_hundreds_of_documents(spark):
    docs = spark.createDataFrame([("z",)] * 700 + [("a",)] * 3, "text string").coalesce(1)
    found = grams(pa.array(["z", "a"]))
    assert rarities(docs)[found.slot] == pytest.approx(np.log(704 / np.array([701, 4]))[found.owner] + 1)


def test_held_out_texts_are_recognised(spark):
    examples = [(sentence(k, i), k) for k in SYLLABLES for i in range(60)]
    odd = [(None, "aa"), ("", "bb"), ("123", "aa"), (sentence("aa", 0), None)] + [examples[0]] * 200
    model = trained(spark.createDataFrame(examples + odd, "text string, language string"))
    tests = [(i, sentence(k, 1000 + i), k) for i, k in enumerate(list(SYLLABLES) * 30)]
    rows = tests + [(900, None, "x"), (901, " 42 ?", "x"), (None, sentence("aa", 1), "x"), (0, tests[0][1], "x")]
    got = identified(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), model).collect()
    assert len(got) == len(rows)
    named = {r.doc_id: r for r in got}
    assert all(named[i].lang_pred == k and 0.5 < named[i].score <= 1 for i, _, k in tests)
    assert [named[i][1:] for i in (900, 901)] == [("und", 0.0)] * 2
    assert named[None].lang_pred == "aa"
    assert 0 < (model.weights != 0).mean() < 1 and len(model.slots) < 1 << SLOT_BITS


def test_without_labelled_texts_nothing_is_recognised(spark):
    assert trained(spark.createDataFrame([("text", None), (None, "aa")], "text string, language string")) is None
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert identified(docs, None).collect() == [(1, "und", 0.0)]


def test_temperature_matches_how_often_scores_are_right():
    scores = np.tile([4.0, 0.0], (100, 1))
    often = calmed(scores, np.array([0] * 70 + [1] * 30))
    assert 1 / (1 + np.exp(-4 / often)) == pytest.approx(0.7, abs=0.02)
    assert calmed(np.empty((0, 2)), np.empty(0, int)) == 1
