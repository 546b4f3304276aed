"""Token ids stored as Parquet list columns, readable in parts.

Files hold documents in ascending id order.  The ids are dictionary-encoded
(two bytes each for a 50,000-word vocabulary), ids and counts of documents are
delta-encoded, and page indexes over the sorted ``doc_id`` let a reader fetch
a range of documents, or the counts alone, without touching the other pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.tokens import encode
from feedwright.llm.words import slices

#: Appended to every document.
END_ID = 0
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1_000


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of rows with ``doc_id`` and ``text``, in the same order."""
    end = np.array([END_ID], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, part in slices(batch.column("text")):
                found = encode(tokenizer, part.to_pylist())
                sizes = np.array([len(ids) + 1 for ids in found], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                ids = np.concatenate([x for ids in found for x in (ids, end)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, len(part)), pa.array(sizes), ids], ["doc_id", "n_tokens", "ids"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every row's whole text and write it below ``path``, which must not exist.

    A null text has only the end id.  Rows without an id come first, and rows
    with the same id follow each other in an order fixed by their text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    (tokenize(ordered, tokenizer).write
     .option("compression", "zstd")
     .option("parquet.writer.version", "v2")
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS)
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", "true")
     .parquet(path))


def read_tokens(spark: SparkSession, path: str, low: int | None = None, high: int | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of the documents with ids from ``low`` to ``high``.

    Selecting only ``doc_id`` and ``n_tokens`` leaves the token pages unread.
    """
    rows = spark.read.schema("doc_id long, n_tokens long, ids array<int>").parquet(path)
    if low is not None:
        rows = rows.where(F.col("doc_id") >= low)
    return rows if high is None else rows.where(F.col("doc_id") <= high)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document starts in the whole sequence of ids, with its count and checksum.

    Columns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), all taken from the stored ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            at, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("position"),
                 pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "part", "position", "n_tokens", "ids_crc32"])
    stored = read_tokens(spark, path).select(
        "doc_id", "ids", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("part"),
        F.col("_metadata.row_index").alias("position"))
    rows = stored.mapInArrow(run, "doc_id long, part long, position long, n_tokens long, ids_crc32 long")
    # One row per file is all that meets in one place; inside a file, counts add up in row order.
    files = read_tokens(spark, path).groupBy(
        F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("part")) \
        .agg(F.sum("n_tokens").alias("total"))
    before = files.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    inside = Window.partitionBy("part").orderBy("position")
    return rows.join(before, "part").select(
        "doc_id", (F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("start"),
        "n_tokens", "ids_crc32")
