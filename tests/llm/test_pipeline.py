"""All stages of the corpus pipeline, each against what plain Python says about made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from etlsmith.session import settled

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "banana window marble garden yellow silver copper wander simple temple bottle candle".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def document(draw, n=60):
    return " ".join(draw.choice(WORDS) + str(draw.randrange(1000)) * (draw.random() < 0.5) for _ in range(n))


@pytest.fixture
def tables(spark, tmp_path):
    draw = random.Random(9)
    texts = {i: document(draw) for i in range(300)}
    toxic = set(range(0, 300, 4))
    for i in toxic:
        texts[i] = texts[i].replace(" ", f" {draw.choice(['nitwit', 'n1tw1t', 'n  i  t  w  i  t'])} ", 1)
    passage = document(draw, 55)
    texts[401], texts[403] = (f"{document(draw)} {passage} {document(draw)}" for _ in range(2))
    texts[405] = texts[401] + " end"
    texts[407], texts[409], texts[411] = "too short", "", None
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in texts.items()]
    rows += [(401, texts[401], "en", "made up", 0)] * 2 + [(None, texts[403], "en", "made up", 0), (None, texts[1], None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), texts, toxic, passage


def test_every_stage_does_its_part(spark, tables):
    folder, texts, toxic, passage = tables
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = settled(stage(spark, docs, folder), "stage")
        seen[name] = docs
        if name != "best-fit packing":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    ids = lambda name: sorted((r.doc_id for r in seen[name].collect()), key=lambda i: (i is None, i))
    good = [i for i in texts if i not in (407, 409, 411)] + [401, 401]
    assert ids("quality rules") == sorted(good) + [None, None]
    clean = sorted(i for i in good if i not in toxic)
    assert ids("toxicity") == clean + [None, None]
    single = sorted(set(clean) - {405})
    assert ids("n-gram Jaccard join") == single
    cut = {r.doc_id: r for r in seen["substring dedup"].collect()}
    assert sorted(cut) == single
    for i in single:
        assert cut[i].text == (texts[i].replace(f"{passage} ", "") if i == 403 else texts[i]) and cut[i].n_chars == len(cut[i].text)
    packed = seen["best-fit packing"].select(F.explode("doc_ids").alias("id")).collect()
    assert sorted(r.id for r in packed) == single


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
