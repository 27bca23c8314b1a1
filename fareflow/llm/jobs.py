"""The corpus jobs: each reads its tables from a folder and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import (
    byte_network,
    hash_forest,
    language_filter,
    likelihood_rules,
    line_index,
    near_duplicates,
    overlap_join,
    secret_forest,
    sequence_packing,
    severity,
    word_encoding,
)
from fareflow.llm.common import id_remainder
from fareflow.sources.tables import read_table

#: How byte-level vocabularies of this family cut a text into pre-tokens.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def vector_neighbours(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by ``every``."""
    vectors = read_table(spark, folder, "embeddings")
    return hash_forest.nearest(vectors, vectors.where(F.col("vec_id") % every == 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; held_out marks the rest."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", id_remainder("doc_id", 3) == 1)
    model = language_filter.learn_languages(docs.where(~F.col("held_out")))
    found = language_filter.predict_languages(docs, model, keep=("held_out",))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels; held_out marks the rest."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(id_remainder("doc_id", 5) != 0)
    network = byte_network.train_quality(docs, labels)
    return byte_network.score_quality(docs, network).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, log-likelihood ratio and quality verdict of every document."""
    docs = read_table(spark, folder, "documents")
    ratios = likelihood_rules.target_ratios(docs, read_table(spark, folder, "labels"))
    return likelihood_rules.apply_rules(docs, ratios)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxic severity of every document."""
    docs = read_table(spark, folder, "documents")
    return severity.rate_severity(docs, severity.learn_severity(docs, read_table(spark, folder, "labels")))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document holds: line counts and a digest of the text left."""
    kept = line_index.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048; ``tokenizers`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return sequence_packing.pack_documents(read_table(spark, folder, "documents"), path)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document over links of 90% shared three-word shingles."""
    return overlap_join.overlapping_documents(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = word_encoding.encode_documents(read_table(spark, folder, "documents"), path, SPLIT_PATTERN)
    return word_encoding.encoding_digests(word_encoding.decode_documents(encoded, path))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed secrets in all documents, one row each, without their values."""
    docs = read_table(spark, folder, "documents")
    return secret_forest.scan_secrets(docs, secret_forest.train_on_corpus(docs))
