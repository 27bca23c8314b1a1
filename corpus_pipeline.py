"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table. It is written as Parquet and
read again as the next stage's input, so a stage that fails can be run again by itself.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import language_filter, line_index, near_duplicates, secret_forest, sequence_packing
from fareflow.llm.common import stored
from fareflow.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in one of the corpus's languages."""
    return language_filter.keep_known_languages(docs, language_filter.learn_languages(docs))


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document holds already."""
    return line_index.drop_repeated_lines(docs).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def masked_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mask."""
    return secret_forest.mask_secrets(docs, secret_forest.train_on_corpus(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return sequence_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", known_languages),
    ("lines", first_lines),
    ("near duplicates", one_of_each),
    ("secrets", masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "pipeline-stage")
    return STAGES[-1][1](spark, docs, folder)
