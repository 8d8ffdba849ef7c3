"""Fill-in-the-middle texts against a plain cut of Python strings.  All texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from etlsmith.llm.infill import CharacterIndex, infilled, restored

TEXTS = [
    "one two three", "", None, "é", "日本語 and ASCII, mixed 🎈🎈 ends", "a<P>b", "a<", "<S", ">P> <M", "   ",
    "plain ASCII " * 400, "🎈" * 999, "line\nbreak\r\n\ttab", "x", "ça va <M", "repeat", "repeat",
]


def expected(identity, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if identity is None else identity}".encode()).hexdigest()
    a, b, plain, spm = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return identity, len(units), "plain", None, None, text, text
    if spm % 100 < 20:
        return identity, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return identity, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_cuts_and_forms_equal_a_plain_cut(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS * 12)] + [(None, "no id"), (3, "another é text with id 3")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, form string, draw int")
    got = infilled(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((expected(*r) for r in rows), key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_rows(spark):
    assert infilled(spark.createDataFrame([], "doc_id string, text string")).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_character_index_translates_both_ways(text):
    index = CharacterIndex(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))
    text = text.encode("utf-8", "replace").decode()
    at = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.characters(at).tolist() == list(range(len(text) + 1))
    assert index.bytes(np.arange(len(text) + 1)).tolist() == at.tolist()
