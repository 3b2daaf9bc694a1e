"""Corpus jobs over a folder of stored tables: each a function of ``(spark, data_dir)``.

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names,
which every executor must see.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    filter_audit, fingerprints, line_dedup, packing, quality, secrets, segmentation, simhash_dedup, source_divergence,
    token_counts, toxicity, vector_dedup, vector_search,
)
from marquee.sources.tables import read_table

WORD_TOKENIZER, PIECE_VOCABULARY = "word_bpe_49k.json", "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def edit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and say how alike they are."""
    return fingerprints.edit_sensitivity(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a classifier learned from the labels."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every document into vocabulary pieces in its three best ways."""
    return segmentation.segment(read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_VOCABULARY))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most three bits."""
    return simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest vectors of every fiftieth one, exactly."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents by equal and similar lines, and name the lines that repeat an earlier one."""
    return line_dedup.line_links(read_table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List what looks like a credential in every document, and how much of it looks live."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document with word shapes learned from the labels."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for every order of five document filters what each of them removes."""
    return filter_audit.filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def source_divergence_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the words of all sources of each language."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors whose cosine is 0.9 or more."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
