"""The corpus operators with production settings, as functions of ``(spark, folder)``.

The folder holds ``documents.parquet`` (doc_id, text, lang, source), for
toxicity ``labels.parquet`` (doc_id, toxic), and for the operators on vectors
``embeddings.parquet`` (vec_id, embedding, label).  Every query covers all rows and
whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm import (centroid_clusters, embedding_dedup, exact_dedup, hard_negatives, jaccard_join, language_id,
                            license_scan, outliers, packing, piece_lattice, token_files, toxicity)
from feedwright.llm.sampling import held_out
from feedwright.llm.tokens import default_tokenizer
from feedwright.session import new_work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_dedup.label_duplicates(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; held-out ones were not learned from."""
    docs = _documents(spark, folder)
    found = language_id.identify(docs, language_id.fit_on_documents(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; held-out ones were not learned from."""
    docs = _documents(spark, folder)
    model = toxicity.fit_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % similarity of their four-word shingles."""
    return jaccard_join.near_duplicate_groups(_documents(spark, folder), width=4, percent=85) \
        .select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack(packing.token_counts(_documents(spark, folder), default_tokenizer()))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written as Parquet lists, and their index read back."""
    path = new_work_dir(spark, "token_files")
    token_files.write_token_files(_documents(spark, folder), path, default_tokenizer())
    return token_files.token_index(spark, path)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether the robust outlier test keeps it."""
    return outliers.judge_texts(_documents(spark, folder)).drop("distance")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = piece_lattice.decode(piece_lattice.encode(_documents(spark, folder), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          (F.crc32(F.col("text").cast("binary")) == F.col("text_crc32")).alias("round_trip"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and matching license sentences of every document."""
    return license_scan.scan_licenses(_documents(spark, folder)).drop("blocks")


def hard_negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, after every seventh label has moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in 40 clusters after five rounds."""
    return centroid_clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
