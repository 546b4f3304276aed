"""The end-to-end batch job and its incremental forms.

``run_etl`` reads the three feeds, cleans and enriches them, writes the
enriched table once as Parquet, loads the keyed table from that written
output (the joins are not run again), reads the keyed table back and
computes the monthly spend report from it.

``IncrementalEnrichment`` processes delivery batches and records every
committed batch in a small commit log, so a restart resumes at the first
uncommitted batch and a batch that was partly written is written again in full
(dynamic partition overwrite) and counts once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions import strict_timestamp
from feedwright.operators.cleaning import require_keys
from feedwright.operators.joins import ENRICHED_CTES, enrich_transactions
from feedwright.operators.keyed import KeyedTable, assign_row_keys
from feedwright.operators.keyed import STATE_CTE
from feedwright.plans.report import REPORT_SELECT, RUNNING_CTE, monthly_spend_report
from feedwright.schemas import (ADDRESS_KEYS, CUSTOMER_KEYS, DEFAULT_MAPPING, ENRICHED_COLUMNS,
                                TRANSACTION_KEYS, TableMapping)
from feedwright.sources.feeds import Feeds
from feedwright.sources.raw_lines import PARSED_FEEDS_SQL
from feedwright.session import materialize
from feedwright.sources.sinks import path_exists, write_parquet_new

ENRICHED_SCHEMA = T.StructType([
    T.StructField("First_NM", T.StringType()), T.StructField("Last_NM", T.StringType()),
    T.StructField("Act_ID", T.LongType()), T.StructField("Income", T.LongType()),
    T.StructField("Addr_ID", T.StringType()), T.StructField("City", T.StringType()),
    T.StructField("Pst_CD", T.StringType()), T.StructField("Tran_Amt", T.DecimalType(18, 2)),
    T.StructField("Tran_DT", T.TimestampNTZType())])


def write_enriched(enriched: DataFrame, uri: str) -> DataFrame:
    """Write the enriched table to a new, unpartitioned Parquet folder and
    return the rows read back from it.  An existing target fails the job
    and is left unchanged."""
    write_parquet_new(enriched.select(*ENRICHED_COLUMNS), uri)
    return enriched.sparkSession.read.schema(ENRICHED_SCHEMA).parquet(uri)


def load_keyed(enriched: DataFrame, table: KeyedTable, version: int = 1) -> None:
    """Give every enriched row its row key and write the rows as one version.

    The key ends with the version, so rows of different loads never meet in
    one key; loading the same rows as the same version again changes nothing.
    """
    keyed = assign_row_keys(enriched)
    table.write_flat(keyed.withColumn("key", F.concat("key", F.lit(f"@{version}"))), version, once=True)


def keyed_report_input(state: DataFrame) -> DataFrame:
    """Flat keyed-table state (flat column names) in enriched layout.

    The stored date text becomes a timestamp when it is exactly
    ``yyyy-MM-dd HH:mm:ss`` naming a real time, else null; malformed text
    never fails the job.
    """
    return state.select("First_NM", "Last_NM", "Act_ID", "Income", "Addr_ID", "City", "Pst_CD",
                        "Tran_Amt", strict_timestamp("Tran_DT").alias("Tran_DT"))


@dataclass(frozen=True)
class EtlResult:
    enriched: DataFrame
    report: DataFrame
    table: KeyedTable


def run_etl(spark: SparkSession, feeds: Feeds, enriched_uri: str, keyed_root: str,
            version: int = 1, mapping: TableMapping = DEFAULT_MAPPING,
            income_band: tuple[int, int] | None = None) -> EtlResult:
    """Extract, enrich, load both sinks, read the keyed table back and report.

    The report covers the whole keyed table, earlier loads included.
    """
    written = write_enriched(enrich_transactions(feeds.customers, feeds.addresses, feeds.transactions),
                             enriched_uri)
    table = KeyedTable(spark, keyed_root, mapping)
    load_keyed(written, table, version)
    # The report reads the state twice (running sums and rows); resolve it once.
    state = table.read_current(use_qualifiers=False)
    if not table.stores_state():
        state = materialize(state, "etl_keyed_state")
    report = monthly_spend_report(keyed_report_input(state), income_band=income_band)
    return EtlResult(written, report, table)


# ---------------------------------------------------------------------------
# Batch-by-batch processing with a commit log
# ---------------------------------------------------------------------------

BATCH_COMMIT_SCHEMA = T.StructType([T.StructField("batch_no", T.IntegerType(), False),
                                    T.StructField("committed_at", T.TimestampType(), False)])


class BatchLog:
    """Committed delivery batches of one output, kept as small Parquet files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def committed(self) -> set[int]:
        if not path_exists(self.spark, self.folder):
            return set()
        rows = self.spark.read.schema(BATCH_COMMIT_SCHEMA).parquet(self.folder).select("batch_no") \
            .distinct().collect()
        return {r[0] for r in rows}

    def commit(self, batches: Iterable[int]) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [(int(b), now) for b in batches]
        self.spark.createDataFrame(rows, BATCH_COMMIT_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self.folder)


def _enrich_with_batches(customers: DataFrame, addresses: DataFrame, transactions: DataFrame) -> DataFrame:
    """Enriched rows plus the delivery batch of each of the three source rows
    (``c_batch``, ``a_batch``, ``load_batch`` of the transaction)."""
    c = require_keys(customers, CUSTOMER_KEYS).withColumnRenamed("load_batch", "c_batch")
    a = require_keys(addresses, ADDRESS_KEYS).withColumnRenamed("load_batch", "a_batch")
    t = require_keys(transactions, TRANSACTION_KEYS)
    ca = c.join(a, "Addr_ID")
    return t.join(ca, list(TRANSACTION_KEYS)).select(
        *ENRICHED_COLUMNS, "c_batch", "a_batch", "load_batch")


class IncrementalEnrichment:
    """Enrich each day's transactions against the customers and addresses
    delivered up to that day, one output partition per batch.

    Output: ``<folder>/data/load_batch=<b>``; commit log ``<folder>/commits``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.log = BatchLog(spark, f"{self.folder}/commits")

    @property
    def data_dir(self) -> str:
        return f"{self.folder}/data"

    def process(self, customers: DataFrame, addresses: DataFrame, transactions: DataFrame,
                batches: Sequence[int]) -> list[int]:
        """Process those of ``batches`` that are not committed yet; returns them.

        A backlog is one job: each transaction meets the records delivered up to
        its own batch, and goes to the partition of that batch.
        """
        todo = sorted(set(int(b) for b in batches) - self.log.committed())
        if not todo:
            return []
        rows = _enrich_with_batches(customers.where(F.col("load_batch") <= todo[-1]),
                                    addresses.where(F.col("load_batch") <= todo[-1]),
                                    transactions.where(F.col("load_batch").isin(todo)))
        rows = rows.where((F.col("c_batch") <= F.col("load_batch")) & (F.col("a_batch") <= F.col("load_batch")))
        (rows.select(*ENRICHED_COLUMNS, "load_batch").hint("rebalance", "load_batch").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").parquet(self.data_dir))
        self.log.commit(todo)
        return todo

    def read(self) -> DataFrame:
        """Rows of committed batches only."""
        committed = sorted(self.log.committed())
        schema = T.StructType(ENRICHED_SCHEMA.fields + [T.StructField("load_batch", T.IntegerType())])
        if not committed:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.data_dir).where(F.col("load_batch").isin(committed))


# Reference SQL (DuckDB) for the job outputs.
KEYED_TABLE_MONTHLY_REPORT_SQL = "WITH " + STATE_CTE.format(upto=2 ** 31 - 1) + """,
flat AS (SELECT First_NM, Last_NM, Income, Addr_ID, City, Pst_CD, Tran_Amt,
                CASE WHEN regexp_full_match(Tran_DT, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN TRY_CAST(Tran_DT AS TIMESTAMP) END AS Tran_DT
         FROM state),""" + RUNNING_CTE.format(source="flat") + REPORT_SELECT

INCREMENTAL_ETL_BY_BATCH_SQL = """
WITH c AS (SELECT * FROM cust_feed WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL),
a AS (SELECT * FROM addr_feed WHERE Addr_ID IS NOT NULL),
t AS (SELECT * FROM tran_feed WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL
      AND load_batch IN (SELECT batch_no FROM feed_batches))
SELECT c.First_NM, c.Last_NM, c.Act_ID, c.Income, c.Addr_ID, a.City, a.Pst_CD, t.Tran_Amt, t.Tran_DT,
       t.load_batch
FROM c JOIN a ON c.Addr_ID = a.Addr_ID
       JOIN t ON t.Act_ID = c.Act_ID AND t.Addr_ID = c.Addr_ID
WHERE c.load_batch <= t.load_batch AND a.load_batch <= t.load_batch"""

MONTHLY_REPORT_INCREMENTAL_REFRESH_SQL = """
WITH c AS (SELECT First_NM, Last_NM, Act_ID, Income, Addr_ID FROM cust_feed
           WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL
             AND load_batch <= (SELECT MAX(batch_no) FROM feed_batches)),
a AS (SELECT City, Pst_CD, Addr_ID FROM addr_feed WHERE Addr_ID IS NOT NULL
        AND load_batch <= (SELECT MAX(batch_no) FROM feed_batches)),
t AS (SELECT Act_ID, Addr_ID, Tran_Amt, Tran_DT FROM tran_feed
      WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL
        AND load_batch <= (SELECT MAX(batch_no) FROM feed_batches)),
enriched AS (
  SELECT c.First_NM, c.Last_NM, c.Act_ID, c.Income, c.Addr_ID, a.City, a.Pst_CD, t.Tran_Amt, t.Tran_DT
  FROM c JOIN a ON c.Addr_ID = a.Addr_ID JOIN t ON t.Act_ID = c.Act_ID AND t.Addr_ID = c.Addr_ID),
""" + RUNNING_CTE.format(source="enriched") + REPORT_SELECT

ETL_FROM_RAW_LINES_SQL = (PARSED_FEEDS_SQL + "," + ENRICHED_CTES + "," + RUNNING_CTE.format(source="enriched")
                          + REPORT_SELECT)
