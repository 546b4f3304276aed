"""Customer records over time: latest record, history, moves, households."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import null_safe_equal
from feedwright.operators.graph import connected_components

RECORD = ("First_NM", "Last_NM", "Income", "Addr_ID")
# Tie-break among different records delivered in one batch: greatest by
# (Addr_ID, Income, Last_NM, First_NM) with nulls lowest.
TIE_ORDER = ("Addr_ID", "Income", "Last_NM", "First_NM")


def _pick(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """One row per ``group``: the greatest by ``order`` (struct order, nulls lowest).

    ``max`` over a struct is a map-side-combined aggregate, so an account
    with many records costs one partial value per task.
    """
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, *[F.col(f"_best.{c}").alias(c) for c in order
                                                          if c not in group])


def customer_latest_record(customers: DataFrame) -> DataFrame:
    """The newest delivered record per account (highest ``load_batch``).

    Values are taken as delivered: a null in the newest record stays null.
    """
    c = customers.where(F.col("Act_ID").isNotNull())
    latest = _pick(c, ["Act_ID"], ["load_batch", *TIE_ORDER])
    return latest.select("Act_ID", "First_NM", "Last_NM", "Income", "Addr_ID", "load_batch")


def merge_customer_master(master: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert customer records into a master: new accounts are inserted and
    existing ones replaced by a newer record.

    Both inputs have the customer columns plus ``load_batch``; the result is
    the latest record per account over both.
    """
    rows = updates if master is None else master.unionByName(updates)
    return customer_latest_record(rows)


def customer_history_scd2(customers: DataFrame) -> DataFrame:
    """Customer history with validity ranges (slowly changing dimension type 2).

    One record per (account, batch); consecutive equal records are merged;
    ``valid_to_batch`` is the next record's batch, null for the current one.
    An account's window holds at most one row per delivery batch, so its size
    is bounded by the calendar.
    """
    c = customers.where(F.col("Act_ID").isNotNull())
    per_batch = _pick(c, ["Act_ID", "load_batch"], ["load_batch", *TIE_ORDER])
    w = Window.partitionBy("Act_ID").orderBy("load_batch")
    same_as_prev = null_safe_equal([F.col(x) for x in RECORD], [F.lag(x).over(w) for x in RECORD])
    is_first = F.lag("load_batch").over(w).isNull()
    changes = per_batch.withColumn("_keep", is_first | ~same_as_prev).where("_keep")
    nxt = F.lead("load_batch").over(w)
    return changes.select("Act_ID", "First_NM", "Last_NM", "Income", "Addr_ID",
                          F.col("load_batch").alias("valid_from_batch"),
                          nxt.alias("valid_to_batch"), nxt.isNull().alias("is_current"))


def customer_address_moves(history: DataFrame) -> DataFrame:
    """Each successive record of an account that moves it to another address."""
    w = Window.partitionBy("Act_ID").orderBy("valid_from_batch")
    prev = F.lag("Addr_ID").over(w)
    has_prev = F.lag("valid_from_batch").over(w).isNotNull()
    out = history.select("Act_ID", "valid_from_batch", "Addr_ID", prev.alias("from_addr"),
                         has_prev.alias("_has_prev"))
    moved = out.where(F.col("_has_prev") & ~F.col("from_addr").eqNullSafe(F.col("Addr_ID")))
    return moved.select("Act_ID", F.col("valid_from_batch").alias("moved_in_batch"), "from_addr",
                        F.col("Addr_ID").alias("to_addr"))


def household_clusters(customers: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Accounts grouped into households linked by shared addresses.

    Each address links its accounts to the smallest account at that address
    (one edge per account and address, never all pairs), and the connected
    components of that account graph are the households.  ``household_id``
    is the smallest account of the component.
    """
    c = customers.where(F.col("Act_ID").isNotNull())
    accounts = c.select("Act_ID").distinct()
    pairs = c.where(F.col("Addr_ID").isNotNull()).select("Act_ID", "Addr_ID").distinct()
    anchor = pairs.groupBy("Addr_ID").agg(F.min("Act_ID").alias("_anchor"))
    edges = (pairs.join(anchor, "Addr_ID", "inner")
             .where(F.col("Act_ID") != F.col("_anchor"))
             .select(F.col("Act_ID").alias("src"), F.col("_anchor").alias("dst")))
    labels = connected_components(edges, checkpoint_every=checkpoint_every)
    households = (accounts.join(labels, accounts["Act_ID"] == labels["node"], "left")
                  .select("Act_ID", F.coalesce(F.col("component"), F.col("Act_ID")).alias("household_id")))
    sizes = households.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    return households.join(sizes, "household_id", "inner").select("Act_ID", "household_id",
                                                                  "household_size")


def household_spend_totals(households: DataFrame, transactions: DataFrame) -> DataFrame:
    """Spend and transaction count per household (0 and null when none).

    Transactions are first summed per account (map-side combined), so a hot
    account contributes one row before the join to its household.
    """
    per_account = (transactions.where(F.col("Act_ID").isNotNull())
                   .groupBy("Act_ID").agg(F.count(F.lit(1)).alias("n"), F.sum("Tran_Amt").alias("s")))
    joined = households.join(per_account, "Act_ID", "left")
    return (joined.groupBy("household_id")
            .agg(F.first("household_size").alias("household_size"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tran"),
                 F.sum("s").cast("decimal(28,2)").alias("spend")))


# Reference SQL (DuckDB) for the customer-record jobs.  "Nulls lowest" in a
# descending tie-break means NULLS LAST.
CUSTOMER_LATEST_RECORD_SQL = """
SELECT Act_ID, First_NM, Last_NM, Income, Addr_ID, load_batch FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY Act_ID ORDER BY load_batch DESC,
      Addr_ID DESC NULLS LAST, Income DESC NULLS LAST, Last_NM DESC NULLS LAST,
      First_NM DESC NULLS LAST) AS r
  FROM cust_feed WHERE Act_ID IS NOT NULL) WHERE r = 1"""

CUSTOMER_HISTORY_SCD2_SQL = """
WITH per_batch AS (
  SELECT Act_ID, First_NM, Last_NM, Income, Addr_ID, load_batch FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Act_ID, load_batch ORDER BY
        Addr_ID DESC NULLS LAST, Income DESC NULLS LAST, Last_NM DESC NULLS LAST,
        First_NM DESC NULLS LAST) AS r
    FROM cust_feed WHERE Act_ID IS NOT NULL) WHERE r = 1),
flagged AS (
  SELECT *, LAG(load_batch) OVER w IS NULL
            OR First_NM IS DISTINCT FROM LAG(First_NM) OVER w
            OR Last_NM IS DISTINCT FROM LAG(Last_NM) OVER w
            OR Income IS DISTINCT FROM LAG(Income) OVER w
            OR Addr_ID IS DISTINCT FROM LAG(Addr_ID) OVER w AS keep
  FROM per_batch WINDOW w AS (PARTITION BY Act_ID ORDER BY load_batch)),
kept AS (SELECT * FROM flagged WHERE keep)
SELECT Act_ID, First_NM, Last_NM, Income, Addr_ID, load_batch AS valid_from_batch,
       LEAD(load_batch) OVER (PARTITION BY Act_ID ORDER BY load_batch) AS valid_to_batch,
       LEAD(load_batch) OVER (PARTITION BY Act_ID ORDER BY load_batch) IS NULL AS is_current
FROM kept"""

CUSTOMER_ADDRESS_MOVES_SQL = """
WITH h AS (""" + CUSTOMER_HISTORY_SCD2_SQL + """),
p AS (SELECT Act_ID, valid_from_batch, Addr_ID,
             LAG(Addr_ID) OVER (PARTITION BY Act_ID ORDER BY valid_from_batch) AS from_addr,
             LAG(valid_from_batch) OVER (PARTITION BY Act_ID ORDER BY valid_from_batch) AS prev_batch
      FROM h)
SELECT Act_ID, valid_from_batch AS moved_in_batch, from_addr, Addr_ID AS to_addr
FROM p WHERE prev_batch IS NOT NULL AND from_addr IS DISTINCT FROM Addr_ID"""


class CustomerMaster:
    """A customer master table kept as Parquet snapshots with a pointer log.

    :meth:`merge` upserts a batch of delivered records: new accounts are
    inserted, existing accounts take the newer record.  Each merge writes
    the next snapshot in full and then appends its number to the log;
    readers follow the latest logged snapshot, so a merge that stops
    halfway is never seen.
    """

    def __init__(self, spark, folder: str):
        from feedwright.plans.job import BatchLog
        self.spark, self.folder = spark, folder.rstrip("/")
        self.log = BatchLog(spark, f"{self.folder}/published")

    def current(self) -> DataFrame | None:
        published = self.log.committed()
        if not published:
            return None
        return self.spark.read.parquet(f"{self.folder}/snapshot={max(published)}")

    def merge(self, updates: DataFrame) -> int:
        published = self.log.committed()
        n = max(published) + 1 if published else 1
        merged = merge_customer_master(self.current(), updates.select(
            "First_NM", "Last_NM", "Act_ID", "Income", "Addr_ID", "load_batch"))
        merged.write.mode("overwrite").parquet(f"{self.folder}/snapshot={n}")
        self.log.commit([n])
        return n
