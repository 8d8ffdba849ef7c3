"""Segmentation against the reference library, and the way back."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from etlsmith.llm.pieces import CHUNK, Segmenter, Vocabulary, chunk_keys, segmented, text_chunks

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no model")
TEXTS = ["Hello world", "the  quick   brown\nfox", " lead and trail ", "été à Zürich, ¿qué?", "日本語 😀 text", "a" * 3000, "x", "1234 %%% <0x41> <s>", "▁ under", "tab\tand\r\n"]


def ids(vocabulary, text, dropout=0.0, key=1):
    return [i for own in vocabulary.encode(CHUNK.findall(f" {text}"), dropout, key) for i in np.frombuffer(own, np.int32).tolist()]


def test_without_dropout_as_the_library():
    vocabulary, library = Vocabulary(MODEL), SentencePieceProcessor(model_file=MODEL)
    for text in TEXTS[:2] + TEXTS[3:7]:
        assert ids(vocabulary, text) == library.encode(text), text


def test_dropout_varies_and_decodes():
    vocabulary, pick = Vocabulary(MODEL), random.Random(1)
    texts = TEXTS + ["".join(chr(pick.choice([32, 97, 233, 0x2581, 0x1F600, 10])) for _ in range(50)) for _ in range(50)]
    for text in texts:
        for key in (1, 2):
            assert vocabulary.decode(ids(vocabulary, text, 0.3, key)) == text
    long = "international organisation of segmentation"
    assert len({tuple(ids(vocabulary, long, 0.3, key)) for key in range(20)}) > 5
    assert ids(vocabulary, long, 0.3, 7) == ids(vocabulary, long, 0.3, 7)


def test_each_occurrence_is_cut_anew():
    vocabulary = Vocabulary(MODEL)
    for word in ("organisation", "organisationssegmentationsverfahren"):
        made = vocabulary.encode([f" {word}"] * 4000, 0.1, 1)
        assert len(set(made)) > 30
        # The usual way is taken at least as often as all of its merges pass.
        usual, turns = vocabulary.merged([f" {word}"], [()])
        assert 0.9 ** turns[0] - 0.03 < made.count(usual[0]) / 4000 < 0.9
    assert vocabulary.encode([" organisation"], 1.0, 1) == vocabulary.merged([" organisation"], [tuple(range(50))])[0]


def test_equal_words_differ_between_texts(spark):
    # Made-up texts that share all words but one.
    docs = spark.createDataFrame([(i, f"international organisation of segmentation {i}") for i in range(60)], "doc_id long, text string")
    rows = segmented(docs, Vocabulary(MODEL), 0.3).collect()
    assert all(r.lossless for r in rows)
    assert len({tuple(r.pieces[:8]) for r in rows}) > 20


def test_frame(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*TEXTS, None, "", TEXTS[0]])], "doc_id long, text string, pieces int")
    got = sorted(segmented(docs, Vocabulary(MODEL)).collect())
    assert all(r.lossless for r in got)
    assert [len(r.pieces) > 0 for r in got] == [True] * len(TEXTS) + [False, False, True]
    assert got[0].pieces == got[-1].pieces
    assert segmented(docs.limit(0), Vocabulary(MODEL)).collect() == []


def test_chunks_are_cut_in_the_buffers():
    texts = [*TEXTS, None, "", " ", "  two  ", "\u00a0 x"]
    chunks, counts, held, offsets = text_chunks(pa.array(["left out", *texts])[1:])
    own = [CHUNK.findall(f" {t}") if t else [] for t in texts]
    assert chunks.to_pylist() == [c for cs in own for c in cs]
    assert counts.tolist() == list(map(len, own))
    assert [held[a:b].decode() for a, b in zip(offsets, offsets[1:])] == [f" {t}" if t else "" for t in texts]


def test_chunks_that_skip_the_same_are_merged_once():
    vocabulary, merged = Vocabulary(MODEL), []
    merge = vocabulary.merge
    vocabulary.merge = lambda letters, lengths, *skips: merged.append(len(lengths)) or merge(letters, lengths, *skips)
    segmenter, chunks = Segmenter(vocabulary, 0.1), [" organisation", " of", " segmentation"] * 500
    for key in range(2):
        found, counts = segmenter.encode(pa.array(chunks, pa.large_string()), chunk_keys(np.array([key]), [len(chunks)]))
        assert vocabulary.decode(found.tolist()) == "".join(chunks)[1:] and counts.sum() == len(found)
    assert merged[0] == 3 and sum(merged) < len(chunks) / 2
