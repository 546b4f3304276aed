"""What each delivery adds: rows that become complete, and transactions that wait.

An enriched row exists from the batch on that delivers the last of its three
source records.  That batch is its arrival.  Runs over single batches, over a
backlog of many or over everything at once therefore give the same rows with
the same arrivals, and a run only joins what is new to what it can meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.operators.cleaning import require_keys
from feedwright.operators.keyed import assign_row_keys, flatten, to_families
from feedwright.plans.job import BatchLog, keyed_report_input
from feedwright.plans.report import monthly_spend_report
from feedwright.schemas import (ADDRESS_KEYS, CUSTOMER_KEYS, DEFAULT_MAPPING, ENRICHED_COLUMNS, TRANSACTION_KEYS,
                                TRANSACTION_SCHEMA, with_batch)
from feedwright.sources.feeds import Feeds


def arriving_rows(feeds: Feeds, after: int | None, upto: int) -> DataFrame:
    """Enriched rows that arrive after batch ``after`` and up to ``upto``, with ``arrived``.

    All feeds have ``load_batch``.  Two joins cover the range without overlap: new transactions with every
    record so far, and earlier ones with customer-address rows that are new.
    """
    def so_far(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        return require_keys(rows, keys).where(F.col("load_batch") <= upto)
    c = so_far(feeds.customers, CUSTOMER_KEYS).withColumnRenamed("load_batch", "c_batch")
    a = so_far(feeds.addresses, ADDRESS_KEYS).withColumnRenamed("load_batch", "a_batch")
    t = so_far(feeds.transactions, TRANSACTION_KEYS)

    def joined(transactions: DataFrame, records: DataFrame) -> DataFrame:
        return transactions.join(records, list(TRANSACTION_KEYS)).select(
            *ENRICHED_COLUMNS, F.greatest("load_batch", "c_batch", "a_batch").alias("arrived"))
    if after is None:
        return joined(t, c.join(a, "Addr_ID"))
    new, old = F.col("load_batch") > after, F.col("load_batch") <= after
    new_records = c.where(F.col("c_batch") > after).join(a, "Addr_ID").unionByName(
        c.where(F.col("c_batch") <= after).join(a.where(F.col("a_batch") > after), "Addr_ID"))
    return joined(t.where(new), c.join(a, "Addr_ID")).unionByName(joined(t.where(old), new_records))


def in_batches(rows: DataFrame, column: str, batches: Sequence[int]) -> DataFrame:
    """``rows`` with ``column`` moved on to the first of ``batches`` that is not before it.

    Rows later than all batches are left out.  ``batches`` is the delivery calendar or a part of it.
    """
    spans = [(low, high) for low, high in zip([None, *sorted(batches)], sorted(batches))]
    calendar = rows.sparkSession.createDataFrame(spans, "low int, high int")
    # As many rows as there are batches on either side, so the rows themselves stay where they are.
    moved = rows.select(column).distinct().join(
        F.broadcast(calendar), (F.coalesce(F.col(column) > F.col("low"), F.lit(True))) & (F.col(column) <= F.col("high")))
    return rows.join(F.broadcast(moved.select(column, "high")), column).drop(column).withColumnRenamed("high", column)


class DailyLoads:
    """The keyed table as the job fills it day by day: one version for each delivery batch.

    Every enriched row keeps a row of its own under a key that holds its
    version.  ``<folder>/rows`` is plain Parquet with one partition for each version,
    and ``<folder>/commits`` lists the loaded batches.  A run that stops leaves
    partitions that no reader looks at and the next run writes again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.log = BatchLog(spark, f"{self.folder}/commits")

    def run(self, feeds: Feeds, batches: Sequence[int]) -> list[int]:
        """Load the ``batches`` that are not loaded yet; returns them.

        They must follow the loaded ones.  A backlog is one job, because each row
        belongs to the version of its arrival.
        """
        loaded = self.log.committed()
        todo = sorted(set(batches) - loaded)
        if not todo:
            return []
        last = max(loaded, default=None)
        if last is not None and todo[0] < last:
            raise ValueError(f"batch {todo[0]} comes before loaded batch {last}")
        rows = in_batches(arriving_rows(feeds, last, todo[-1]), "arrived", todo)
        keyed = assign_row_keys(rows, version="arrived")
        stored = to_families(keyed, extra=("arrived",)).withColumnRenamed("arrived", "load_version")
        # Row keys leave the rows in ranges of versions, so each task writes to few partitions.
        stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("load_version").parquet(f"{self.folder}/rows")
        self.log.commit(todo)
        return todo

    def read(self) -> DataFrame:
        """All loaded rows: ``key``, ``load_version`` and the flat columns."""
        schema = T.StructType([*DEFAULT_MAPPING.row_type.fields, T.StructField("load_version", T.IntegerType())])
        loaded = sorted(self.log.committed())
        if not loaded:
            return flatten(self.spark.createDataFrame([], schema), use_qualifiers=False, extra=("load_version",))
        rows = self.spark.read.schema(schema).parquet(f"{self.folder}/rows").where(F.col("load_version").isin(loaded))
        return flatten(rows, use_qualifiers=False, extra=("load_version",))

    def report(self) -> DataFrame:
        """The monthly spend report over the whole table."""
        return monthly_spend_report(keyed_report_input(self.read()))

    def totals(self) -> DataFrame:
        """For each loaded batch: rows and amount added, and the rows of the table after it."""
        added = self.read().groupBy("load_version").agg(
            F.count("*").alias("rows_added"), F.sum("Tran_Amt").alias("amount_added"))
        batches = self.spark.createDataFrame([(b,) for b in sorted(self.log.committed())], "batch_no int")
        rows = batches.join(added, F.col("batch_no") == F.col("load_version"), "left") \
            .withColumn("rows_added", F.coalesce("rows_added", F.lit(0)))
        # One row for each delivery batch.
        return rows.select("batch_no", "rows_added", "amount_added",
                           F.sum("rows_added").over(Window.orderBy("batch_no")).alias("table_rows"))


class HeldTransactions:
    """Transactions that came before their customer or address record.

    Each run writes ``<folder>/rows/upto=<b>``: the transactions that still wait after batch
    ``b``, and those that the run released.  A run only looks at what waited before
    and what is new.
    """

    _COLUMNS = ("Act_ID", "Addr_ID", "Tran_Amt", "Tran_DT", "load_batch")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.log = BatchLog(spark, f"{self.folder}/commits")

    def _stored(self, runs: Sequence[int]) -> DataFrame:
        """What the runs that ended with these batches wrote."""
        schema = T.StructType([*with_batch(TRANSACTION_SCHEMA).fields, T.StructField("waits_for", T.StringType()),
                               T.StructField("released_in_batch", T.IntegerType()), T.StructField("waits", T.BooleanType())])
        if not runs:
            return self.spark.createDataFrame([], schema)
        parts = self.spark.read.schema(schema).option("basePath", f"{self.folder}/rows")
        return parts.parquet(*[f"{self.folder}/rows/upto={b}" for b in sorted(runs)])

    def waiting(self) -> DataFrame:
        """Transactions that still wait after the last run."""
        return self._stored(sorted(self.log.committed())[-1:]).where("waits").drop("waits", "upto")

    def released(self) -> DataFrame:
        """Transactions released so far, each once."""
        return self._stored(self.log.committed()).where("not waits").drop("waits", "upto")

    def all(self) -> DataFrame:
        """Every transaction that ever waited, with what it lacked and when it was released."""
        return self.released().unionByName(self.waiting())

    def run(self, feeds: Feeds, upto: int) -> DataFrame:
        """Take in the batches up to ``upto`` and return the enriched rows of what they release.

        Repeating a finished run changes and returns nothing, and what a stopped run has
        written is not read.
        """
        last = max(self.log.committed(), default=None)
        if last is not None and upto <= last:
            return arriving_rows(feeds, upto, upto).drop("arrived")

        def first(rows: DataFrame, keys: tuple[str, ...], name: str) -> DataFrame:
            return require_keys(rows, keys).where(F.col("load_batch") <= upto).groupBy(*keys).agg(F.min("load_batch").alias(name))
        held = require_keys(feeds.transactions, TRANSACTION_KEYS).where(F.col("load_batch") <= upto).select(*self._COLUMNS)
        if last is not None:
            held = held.where(F.col("load_batch") > last).unionByName(self.waiting().select(*self._COLUMNS))
        known = held.join(first(feeds.customers, CUSTOMER_KEYS, "c_first"), list(CUSTOMER_KEYS), "left") \
            .join(first(feeds.addresses, ADDRESS_KEYS, "a_first"), list(ADDRESS_KEYS), "left")
        no_customer, no_address = (~F.coalesce(F.col(c) <= F.col("load_batch"), F.lit(False)) for c in ("c_first", "a_first"))
        lacks = F.when(no_customer & no_address, "both").when(no_customer, "customer").when(no_address, "address")
        both = F.col("c_first").isNotNull() & F.col("a_first").isNotNull()
        late = known.withColumn("waits_for", lacks).where("waits_for is not null") \
            .withColumn("released_in_batch", F.when(both, F.greatest("c_first", "a_first")))
        late.select(*self._COLUMNS, "waits_for", "released_in_batch", (~both).alias("waits")) \
            .write.mode("overwrite").partitionBy("waits").parquet(f"{self.folder}/rows/upto={upto}")
        self.log.commit([upto])
        released = self._stored([upto]).where("not waits").select(*self._COLUMNS)
        return arriving_rows(Feeds(feeds.customers, feeds.addresses, released), None, upto).drop("arrived")


def last_delivery(feeds: Feeds) -> int:
    """The highest delivery batch of any feed; 0 if all are empty."""
    return max(rows.agg(F.max("load_batch")).first()[0] or 0 for rows in (feeds.customers, feeds.addresses, feeds.transactions))


# Reference SQL (DuckDB).
_ARRIVED_CTE = """
WITH arrived AS (
  SELECT c.First_NM, c.Last_NM, c.Act_ID, c.Income, c.Addr_ID, a.City, a.Pst_CD, t.Tran_Amt, t.Tran_DT,
         GREATEST(c.load_batch, a.load_batch, t.load_batch) AS b
  FROM tran_feed t JOIN cust_feed c USING (Act_ID, Addr_ID) JOIN addr_feed a USING (Addr_ID))"""

DAILY_LOAD_TOTALS_SQL = _ARRIVED_CTE + """,
placed AS (SELECT (SELECT MIN(batch_no) FROM feed_batches WHERE batch_no >= b) AS batch_no, Tran_Amt FROM arrived),
added AS (SELECT batch_no, COUNT(*) AS n, SUM(Tran_Amt) AS amount FROM placed GROUP BY batch_no)
SELECT batch_no, COALESCE(n, 0) AS rows_added, amount AS amount_added,
       CAST(SUM(COALESCE(n, 0)) OVER (ORDER BY batch_no) AS BIGINT) AS table_rows
FROM feed_batches LEFT JOIN added USING (batch_no)"""

HELD_TRANSACTIONS_SQL = """
WITH t AS (SELECT *, (SELECT MIN(load_batch) FROM cust_feed c WHERE c.Act_ID = t.Act_ID AND c.Addr_ID = t.Addr_ID) AS c1,
                  (SELECT MIN(load_batch) FROM addr_feed a WHERE a.Addr_ID = t.Addr_ID) AS a1
           FROM tran_feed t WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL)
SELECT Act_ID, Addr_ID, Tran_Amt, Tran_DT, load_batch,
       CASE WHEN COALESCE(a1 <= load_batch, FALSE) THEN 'customer' WHEN COALESCE(c1 <= load_batch, FALSE) THEN 'address'
            ELSE 'both' END AS waits_for,
       CASE WHEN c1 IS NOT NULL AND a1 IS NOT NULL THEN GREATEST(c1, a1) END AS released_in_batch
FROM t WHERE NOT (COALESCE(c1 <= load_batch, FALSE) AND COALESCE(a1 <= load_batch, FALSE))"""
