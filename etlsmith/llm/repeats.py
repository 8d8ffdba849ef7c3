"""Passages that documents repeat from earlier ones, found by seeds that are extended both ways.

Every window of ``length`` words has a seed: the 16-word sequence in it with the
smallest hash.  Equal windows have equal seeds, so only documents that share a
seed need comparing.

1. Neighbouring windows with one seed form a run.  Runs meet by seed.  A run
   whose whole stretch of words also stands in an earlier document goes.
2. Where documents share a seed but not the whole stretch, the match is extended
   from the seed to both sides, window by window, as far as an earlier document
   has the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from etlsmith.llm.stages import perhaps_among
from etlsmith.llm.words import mix, pieces, read_words, sequence_codes, smallest, windows
from etlsmith.operators.joins import look_up
from etlsmith.session import settled

SEED_WORDS = 16
RUN = "key long, code long, id long, at int, n int, gone boolean"


def _rows(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Runs of a batch.  Of equal stretches only the first document's go on to be compared with others."""
    key, code, owner, at, n = (np.concatenate(x) for x in zip(*found))
    _, same = np.unique(code, return_inverse=True)
    least = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, same, owner)
    gone = least[same] < owner
    key = np.where(gone, mix(owner.view(np.uint64) + at.astype(np.uint64)), key)
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(code.view(np.int64)), pa.array(owner), pa.array(at, pa.int32()), pa.array(n, pa.int32()), pa.array(gone)], ["key", "code", "id", "at", "n", "gone"])


_NONE = tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))


def _runs(length: int):
    gram = min(SEED_WORDS, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_NONE]
            for part in pieces(batch, "text"):
                words = read_words(part.column("text"))
                start, owner = windows(words, length)
                if not len(start):
                    continue
                grams = sequence_codes(words, np.arange(len(words.code) - gram + 1), gram)
                seed = smallest(grams, length - gram + 1)[start]
                first = np.flatnonzero(np.append(True, (seed[1:] != seed[:-1]) | (owner[1:] != owner[:-1])))
                n = np.diff(np.append(first, len(start)))
                begin, owner = start[first], owner[first]
                found.append((seed[first], sequence_codes(words, begin, n + length - 1), part.column("id").to_numpy()[owner], begin - words.first[owner], n))
            yield _rows(found)

    return run


def _extended(length: int):
    """Each window around the seeds of a document that other documents share in part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_NONE]
            for part in pieces(batch, "text"):
                words, ids = read_words(part.column("text")), part.column("id").to_numpy()
                for i, held in enumerate(part.column("runs")):
                    at, n = (held.values.field(x).to_numpy() for x in ("at", "n"))
                    at = np.concatenate([np.arange(a, a + k) for a, k in zip(at, n)])
                    at = at[at + length <= words.first[i + 1] - words.first[i]]
                    code = sequence_codes(words, words.first[i] + at, length)
                    found.append((code, code, np.full(len(at), ids[i]), at, np.ones(len(at), np.int64)))
            yield _rows(found)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, held in zip(batch.column("text"), batch.column("runs")):
            words = (text.as_py() or "").encode().split()
            gone = 0
            if held.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                at, end = (held.values.field(x).to_numpy() for x in ("at", "end"))
                np.add.at(edges, np.minimum(at, len(words)), 1)
                np.add.at(edges, np.minimum(end, len(words)), -1)
                keep = np.cumsum(edges[:-1]) == 0
                gone = len(words) - int(keep.sum())
                kept = list(compress(words, keep.tolist()))
            else:
                kept = words
            texts.append(b" ".join(kept).decode())
            counts.append(len(words))
            removed.append(gone)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["row", "text", "n_words", "n_removed"])


def _judged(runs: DataFrame) -> DataFrame:
    """Adds whether an earlier document has the whole stretch, and whether other stretches share the seed."""
    seed, stretch = Window.partitionBy("key"), Window.partitionBy("key", "code")
    return (
        runs.withColumn("mixed", (F.min("code").over(seed) < F.max("code").over(seed)) & (F.min("id").over(seed) < F.max("id").over(seed)))
        .withColumn("gone", F.col("gone") | (F.min("id").over(stretch) < F.col("id")))
    )


def remove_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The same rows with repeated passages cut from the text, plus ``n_words`` and ``n_removed``.

    A word goes when it lies in a stretch of at least ``length`` words that also
    stands in a document with a smaller id; the input decides, not what is left of
    it.  The words that stay are joined by single spaces.  Null text reads as empty.
    Rows without an id, and repeats within one document, are left alone.
    """
    others = [c for c in docs.columns if c not in (text_column, "n_words", "n_removed")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    texts = rows.where("id is not null").select("id", "text")
    runs = _judged(texts.mapInArrow(_runs(length), RUN)).where("gone or mixed")
    runs = settled(runs.select("id", "at", "n", "gone"), "runs")

    part = runs.where("not gone").groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    around = perhaps_among(texts, "id", runs.where("not gone")).join(part, "id")
    around = settled(around.mapInArrow(_extended(length), RUN).select("code", "id", "at", "n"), "windows")
    # A passage that many documents share has as many rows per window: they are summed up first, and looked up where they lie.
    first = around.groupBy("code").agg(F.min("id").alias("first"))
    single = look_up(around, first, "code").where("first < id").select("id", "at", "n")
    gone = runs.where("gone").select("id", "at", "n").union(single)
    gone = settled(gone.groupBy("id").agg(F.collect_list(F.struct("at", (F.col("at") + F.col("n") + length - 1).alias("end"))).alias("runs")), "repeats")

    schema = StructType([rows.schema["row"], StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    touched = perhaps_among(rows, "id", gone).join(gone, "id", "left").select("row", "text", "runs")
    whole = perhaps_among(rows, "id", gone, "left_anti").select("row", "text", F.lit(None).cast(touched.schema["runs"].dataType).alias("runs"))
    cut = whole.union(touched).mapInArrow(_cut, schema)
    columns = [F.col("text").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return cut.select(*columns, "n_words", "n_removed")
