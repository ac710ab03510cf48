"""Preparation of a training corpus: from the document table to packed sequences.

Every stage takes what the last one kept, and its result is written as Parquet
in the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstream.llm import exact_dedup, near_duplicates, packing, personal_data, quality
from viewstream.llm.corpus import read_documents, saved


def keep_regular_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules."""
    return quality.without_outliers(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but one row of each text."""
    return exact_dedup.without_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars`` follows the new text."""
    hidden = personal_data.without_personal_data(docs)
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.packed_sequences(docs, packing.word_tokenizer())


STAGES = [
    ("quality rules", keep_regular_texts),
    ("exact de-duplication", keep_one_copy),
    ("near-duplicate join", keep_one_version),
    ("personal data", hide_personal_data),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
