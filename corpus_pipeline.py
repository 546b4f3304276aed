"""From raw documents to packed training sequences.

Each stage works on all rows that the one before it kept.  Every stage's
result is written as Parquet and read again, so a lost executor repeats at
most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.llm import exact_dedup, jaccard_join, language_id, packing, toxicity
from feedwright.llm.tokens import default_tokenizer
from feedwright.session import limit_batches, materialize

#: Bytes in a batch for Python where each text is looked at alone.  Spark would pack 10,000 texts
#: of any length, which executor and worker both hold outside the heap.
TEXT_BATCH = 4 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on ``labels``, does not find toxic."""
    limit_batches(spark, TEXT_BATCH)
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told from their text."""
    limit_batches(spark, TEXT_BATCH)
    return language_id.keep_identified(docs, language_id.fit_on_documents(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80 % similarity of five-word shingles."""
    # Shared shingles are thinned out within a batch, so many texts in one save shuffling.
    limit_batches(spark, None)
    return jaccard_join.keep_one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document's place in the training sequences."""
    limit_batches(spark, TEXT_BATCH)
    return packing.pack(packing.token_counts(docs, default_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
