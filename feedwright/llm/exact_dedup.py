"""Exact duplicates by two-pass Bloom filtering.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space.  A first pass builds a filter of the text hashes
that possibly repeat; only rows in it are shuffled, and all others pass
straight through.  Both functions use DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.repeat_filter import mark, repeated_keys
from feedwright.session import materialize


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with white space normalised; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def label_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of equal texts.

    Columns: ``doc_id``, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256``.  The smallest id stays.  A null id loses
    against any other; of rows that repeat both id and text, one stays.  An
    empty table gives an empty result, and other columns are ignored.
    """
    hashed = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        text_digest(F.col(text_col)).alias("text_sha256")), "text_digests")
    marked = mark(hashed, "text_sha256", repeated_keys(hashed, "text_sha256"), "suspect")
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    single = marked.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    suspects = marked.where("suspect").drop("suspect")
    # Stored apart, so that the join below reads two plain shuffles and a text
    # with very many copies can be split over several tasks.
    groups = materialize(suspects.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")), "text_groups")
    repeated = suspects.join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    return single.select(columns).unionByName(repeated.select(columns))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    The same row stays as in :func:`label_duplicates`.  Only rows whose text
    possibly repeats are shuffled, and copies collapse before the shuffle.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       text_digest(F.col(text_col)).alias("digest"))
    seen = materialize(rows.select("digest"), "text_digests")
    marked = mark(rows, "digest", repeated_keys(seen, "digest"), "suspect")
    first = marked.where("suspect").groupBy("digest").agg(
        F.min_by("row", F.struct(F.col("id").isNull().alias("none"), "id")).alias("row"))
    return marked.where(~F.col("suspect")).select("row.*").unionByName(first.select("row.*"))
