"""Enrichment with the records in force when a transaction happened.

The plain enrichment repeats a transaction for every customer and address
record that matches it, which also repeats its amount.  Here each transaction
takes one record of each feed, so totals over the result are true.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.cleaning import require_keys
from feedwright.schemas import ADDRESS_KEYS, CUSTOMER_KEYS, ENRICHED_COLUMNS, TRANSACTION_KEYS


def record_versions(records: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...], name: str) -> DataFrame:
    """For each key an array ``name`` of its records in delivery order, one for each batch.

    Of different records in one batch the greatest by ``columns`` counts.  An
    array is no longer than the delivery calendar.
    """
    newest = records.groupBy(*keys, "load_batch").agg(F.max(F.struct(*columns)).alias("record"))
    return newest.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("load_batch", "record"))).alias(name))


def in_force(versions: Column, batch: Column) -> Column:
    """The last record delivered up to ``batch``; the first one if there is none or no ``batch``."""
    known = F.filter(versions, lambda v: v["load_batch"] <= batch)
    return F.when(F.size(known) > 0, F.element_at(known, -1)).otherwise(F.element_at(versions, 1))["record"]


def last_batch_by_day(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """``day`` and ``batch``, the highest batch whose business date is on or before it.

    ``days`` has one row for each ``day``, and both tables are as short as the
    calendar they span, so the range join is too.
    """
    dated = calendar.select("batch_no", "business_date")
    return days.join(F.broadcast(dated), F.col("business_date") <= F.col("day")).groupBy("day") \
        .agg(F.max("batch_no").alias("batch"))


def enrich_as_of(customers: DataFrame, addresses: DataFrame, transactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every transaction once, with its customer and address record in force on its day.

    Feeds have ``load_batch``.  A transaction whose keys match no customer or no address
    is absent.  One without a readable date, or older than every matching
    record, takes the first record delivered.  Record versions are joined to each
    other first, so the transactions move once, and a hot account only meets one row.
    """
    c = record_versions(require_keys(customers, CUSTOMER_KEYS), CUSTOMER_KEYS, ("Income", "Last_NM", "First_NM"), "people")
    a = record_versions(require_keys(addresses, ADDRESS_KEYS), ADDRESS_KEYS, ("City", "Pst_CD"), "places")
    t = require_keys(transactions, TRANSACTION_KEYS).withColumn("day", F.to_date("Tran_DT"))
    batches = last_batch_by_day(t.select("day").where("day is not null").distinct(), calendar)
    rows = t.join(c.join(a, "Addr_ID"), list(TRANSACTION_KEYS)).join(batches, "day", "left")
    return rows.withColumn("person", in_force(F.col("people"), F.col("batch"))) \
        .withColumn("place", in_force(F.col("places"), F.col("batch"))) \
        .select("*", "person.*", "place.*").select(*ENRICHED_COLUMNS)


# Reference SQL (DuckDB): all matching records of a transaction, ranked.
ENRICH_AS_OF_SQL = """
WITH t AS (SELECT row_number() OVER () AS n, *,
                  (SELECT MAX(batch_no) FROM feed_batches WHERE business_date <= CAST(Tran_DT AS DATE)) AS d
           FROM tran_feed WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL),
people AS (SELECT t.n, c.First_NM, c.Last_NM, c.Income, row_number() OVER (PARTITION BY t.n ORDER BY
                  COALESCE(c.load_batch <= d, FALSE) DESC, CASE WHEN c.load_batch <= d THEN -c.load_batch ELSE c.load_batch END,
                  c.Income DESC NULLS LAST, c.Last_NM DESC NULLS LAST, c.First_NM DESC NULLS LAST) AS r
           FROM t JOIN cust_feed c USING (Act_ID, Addr_ID)),
places AS (SELECT t.n, a.City, a.Pst_CD, row_number() OVER (PARTITION BY t.n ORDER BY
                  COALESCE(a.load_batch <= d, FALSE) DESC, CASE WHEN a.load_batch <= d THEN -a.load_batch ELSE a.load_batch END,
                  a.City DESC NULLS LAST, a.Pst_CD DESC NULLS LAST) AS r
           FROM t JOIN addr_feed a USING (Addr_ID))
SELECT First_NM, Last_NM, Act_ID, Income, Addr_ID, City, Pst_CD, Tran_Amt, Tran_DT
FROM t JOIN people USING (n) JOIN places USING (n) WHERE people.r = 1 AND places.r = 1"""
