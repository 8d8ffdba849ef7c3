"""Corpus jobs over a folder of input tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlsmith.llm.archives import archived
from etlsmith.llm.infill import infilled, restored
from etlsmith.llm.jaccard import jaccard_groups
from etlsmith.llm.language import identified, trained
from etlsmith.llm.packing import packed, token_counts
from etlsmith.llm.pages import extracted
from etlsmith.llm.pieces import Vocabulary, segmented
from etlsmith.llm.quality import judged
from etlsmith.llm.repeats import remove_repeats
from etlsmith.llm.stages import in_small_batches
from etlsmith.llm.toxicity import scored
from etlsmith.llm.whitening import whitened
from etlsmith.session import read_table


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard_groups(in_small_batches(read_table(spark, tables_dir, "documents")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document repeats from earlier ones, and a digest of what is left."""
    cut = remove_repeats(in_small_batches(read_table(spark, tables_dir, "documents")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of each document and whether it passes the quality rules."""
    rows = judged(in_small_batches(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "labels"))
    return rows.select("doc_id", *(F.col("counts")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    rows = scored(in_small_batches(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "labels").where(~held_out))
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extracted(in_small_batches(read_table(spark, tables_dir, "pages"))).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the archives that the web pages are written to, read back."""
    return archived(in_small_batches(read_table(spark, tables_dir, "pages")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 1,024 to 8,192 tokens that hold all documents.  The vocabulary is in TOKENIZER_DIR."""
    docs = in_small_batches(read_table(spark, tables_dir, "documents"))
    return packed(docs.select("doc_id", token_counts(os.environ["TOKENIZER_DIR"])(F.col("text")).alias("n_tokens")))


def dropout_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of each document under merge dropout, as a count and a hash, and whether they decode to its text."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = segmented(in_small_batches(read_table(spark, tables_dir, "documents")), vocabulary)
    return rows.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"), "lossless")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of the documents."""
    docs = in_small_batches(read_table(spark, tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = trained(docs.where(~held_out).select("text", F.col("lang").alias("language")))
    return identified(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 uncorrelated components of variance one for each embedding."""
    return whitened(read_table(spark, tables_dir, "embeddings"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's fill-in-the-middle text and of the text restored from it."""
    rows = infilled(in_small_batches(read_table(spark, tables_dir, "documents")))
    return rows.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
