"""Where every delivered transaction went, and whether the written table agrees.

The number of enriched rows of a transaction is the number of matching customer
records times that of matching address records.  Both are counted by key, so
the totals need none of the joined rows and are an independent check of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedwright.operators.cleaning import require_keys
from feedwright.schemas import ADDRESS_KEYS, CUSTOMER_KEYS, ENRICHED_COLUMNS
from feedwright.sources.sinks import write_parquet_new


class TotalsDiffer(RuntimeError):
    """The written table does not hold what the feeds should give."""


def transaction_outcomes(customers: DataFrame, addresses: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transactions, amounts, enriched rows and enriched amounts by ``load_batch`` and ``outcome``.

    The outcome is the first that applies: ``null_key``, ``unknown_account``, ``other_address`` (the
    account is known, but not at that address), ``unknown_address``, ``once`` or ``multiplied``.
    Transactions are summed by key before any join, so a hot account is a few rows.
    """
    keyed = transactions.groupBy("load_batch", "Act_ID", "Addr_ID").agg(
        F.count("*").alias("n"), F.sum("Tran_Amt").alias("sum"))
    c = require_keys(customers, CUSTOMER_KEYS)
    records = c.groupBy(*CUSTOMER_KEYS).agg(F.count("*").alias("records"))
    accounts = c.select("Act_ID").distinct().withColumn("known", F.lit(True))
    listings = require_keys(addresses, ADDRESS_KEYS).groupBy(*ADDRESS_KEYS).agg(F.count("*").alias("listings"))
    matched = keyed.join(records, list(CUSTOMER_KEYS), "left").join(accounts, "Act_ID", "left").join(listings, "Addr_ID", "left")
    times = F.coalesce(F.col("records") * F.col("listings"), F.lit(0))
    outcome = F.when(F.col("Act_ID").isNull() | F.col("Addr_ID").isNull(), "null_key") \
        .when(F.col("known").isNull(), "unknown_account").when(F.col("records").isNull(), "other_address") \
        .when(F.col("listings").isNull(), "unknown_address").when(times == 1, "once").otherwise("multiplied")
    money = lambda column: F.sum(column).cast("decimal(28,2)")
    return matched.withColumns({"outcome": outcome, "times": times}).groupBy("load_batch", "outcome").agg(
        F.sum("n").alias("n_tran"), money("sum").alias("amount"), F.sum(F.col("n") * F.col("times")).alias("n_enriched"),
        money(F.when(F.col("times") > 0, F.col("sum") * F.col("times"))).alias("enriched_amount"))


def write_reconciled(enriched: DataFrame, uri: str, outcomes: DataFrame) -> None:
    """Write the enriched table to a new folder; fail if its rows or amount differ from ``outcomes``.

    Both are counted while the rows are written.  The folder stays for inspection when the job fails.
    """
    seen = Observation("written")
    write_parquet_new(enriched.select(*ENRICHED_COLUMNS).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("Tran_Amt"), F.lit(0)).alias("amount")), uri)
    due = outcomes.agg(F.coalesce(F.sum("n_enriched"), F.lit(0)).alias("rows"),
                       F.coalesce(F.sum("enriched_amount"), F.lit(0)).alias("amount")).first()
    written = seen.get
    if (written["rows"], written["amount"]) != (due["rows"], due["amount"]):
        raise TotalsDiffer(f"{uri} holds {written['rows']} rows and {written['amount']}, not {due['rows']} and {due['amount']}")


# Reference SQL (DuckDB): every transaction with its matches counted on its own.
TRANSACTION_OUTCOMES_SQL = """
WITH people AS (SELECT Act_ID, Addr_ID, COUNT(*) AS n FROM cust_feed WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL GROUP BY ALL),
places AS (SELECT Addr_ID, COUNT(*) AS n FROM addr_feed WHERE Addr_ID IS NOT NULL GROUP BY ALL),
t AS (SELECT load_batch, Tran_Amt, COALESCE(people.n * places.n, 0) AS n,
             CASE WHEN t.Act_ID IS NULL OR t.Addr_ID IS NULL THEN 'null_key'
                  WHEN t.Act_ID NOT IN (SELECT Act_ID FROM people) THEN 'unknown_account'
                  WHEN people.n IS NULL THEN 'other_address' WHEN places.n IS NULL THEN 'unknown_address'
                  WHEN people.n * places.n = 1 THEN 'once' ELSE 'multiplied' END AS outcome
      FROM tran_feed t LEFT JOIN people ON t.Act_ID = people.Act_ID AND t.Addr_ID = people.Addr_ID
                       LEFT JOIN places ON t.Addr_ID = places.Addr_ID)
SELECT load_batch, outcome, COUNT(*) AS n_tran, SUM(Tran_Amt) AS amount, CAST(SUM(n) AS BIGINT) AS n_enriched,
       SUM(Tran_Amt * n) FILTER (WHERE n > 0) AS enriched_amount
FROM t GROUP BY load_batch, outcome"""
