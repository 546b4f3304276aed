"""Feed readers.

Every reader takes an explicit schema.  Type inference is avoided: it costs a
separate pass over the input and can lose data (``00123`` read as 123).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedwright.schemas import (ADDRESS_SCHEMA, CUSTOMER_SCHEMA, TRANSACTION_SCHEMA,
                                with_batch)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, uri: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet feed from any Hadoop file system URI, optionally with a fixed schema.

    With a schema, only its columns are read and their types are checked
    against the files.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(uri)


def read_delimited(spark: SparkSession, uri: str, schema: T.StructType, sep: str = "|",
                   header: bool = False) -> DataFrame:
    """A headerless delimited text feed read with an explicit schema.

    Empty fields read as null; a field holding only spaces keeps its text.
    Trailing fields beyond the schema are ignored.  Fields that do not parse
    as their type become null under ``PERMISSIVE`` mode; parse raw lines with
    :mod:`feedwright.sources.raw_lines` when bad lines must be quarantined.
    """
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", str(header).lower())
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(uri))


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds of one load."""
    customers: DataFrame
    addresses: DataFrame
    transactions: DataFrame


FEED_TABLES = {"customers": ("cust_feed", CUSTOMER_SCHEMA),
               "addresses": ("addr_feed", ADDRESS_SCHEMA),
               "transactions": ("tran_feed", TRANSACTION_SCHEMA)}


def read_feed(spark: SparkSession, folder: str, feed: str, with_load_batch: bool = False) -> DataFrame:
    """One feed table from a folder of Parquet tables, with its fixed schema.

    ``feed`` is ``customers``, ``addresses`` or ``transactions``.
    """
    table, schema = FEED_TABLES[feed]
    if with_load_batch:
        schema = with_batch(schema)
    return read_parquet(spark, f"{folder.rstrip('/')}/{table}.parquet", schema)


def load_feeds(spark: SparkSession, folder: str, with_load_batch: bool = False) -> Feeds:
    """All three feed tables of a folder."""
    return Feeds(*(read_feed(spark, folder, f, with_load_batch) for f in FEED_TABLES))
