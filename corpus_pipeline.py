"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and gets what its predecessor kept.
``run`` writes every stage's result as Parquet in the shared work folder and reads
it back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlsmith.llm.jaccard import jaccard_groups
from etlsmith.llm.packing import packed, token_counts
from etlsmith.llm.quality import judged
from etlsmith.llm.repeats import remove_repeats
from etlsmith.llm.stages import in_small_batches, perhaps_among
from etlsmith.llm.toxicity import scored
from etlsmith.session import read_table, settled


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judged(in_small_batches(docs), read_table(spark, tables_dir, "labels")).where("kept").select(docs.columns)


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not scored as toxic."""
    return scored(in_small_batches(docs), read_table(spark, tables_dir, "labels")).where("score < 0.7").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, repeated rows included.

    Documents without an id stand behind all others, and are told apart by their text.
    """
    unnamed = F.xxhash64("text").bitwiseOR(F.lit(1 << 62)).bitwiseAND(F.lit((1 << 63) - 1))
    named = in_small_batches(docs).withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    groups = settled(jaccard_groups(named, id_column="_id").groupBy("_id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows")), "groups")
    later, repeated = groups.where("first <> _id").select("_id"), groups.where("first = _id and rows > 1").select("_id")
    doubtful = settled(later.union(repeated), "doubtful")
    checked = perhaps_among(named, "_id", doubtful).join(later, "_id", "left_anti")
    once = checked.join(repeated, "_id", "left_semi").dropDuplicates(["_id"])
    kept = perhaps_among(named, "_id", doubtful, "left_anti").unionByName(checked.join(repeated, "_id", "left_anti")).unionByName(once)
    return kept.select(docs.columns)


def repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that earlier ones have."""
    cut = remove_repeats(in_small_batches(docs))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences that hold every document.  The vocabulary is in TOKENIZER_DIR."""
    return packed(in_small_batches(docs).select("doc_id", token_counts(os.environ["TOKENIZER_DIR"])(F.col("text")).alias("n_tokens")))


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxicity),
    ("n-gram Jaccard join", near_duplicates),
    ("substring dedup", repeats),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
