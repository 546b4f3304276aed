"""Feed checks: what the enrichment drops, repeats or multiplies, and why.

Each check pre-aggregates to distinct keys (map-side combined) before any
join, then joins the rows back only against the small set of offending
keys.  A hot account or a large group of copies therefore never lands whole
on one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.operators.cleaning import key_filter
from feedwright.schemas import ADDRESS_KEYS, CUSTOMER_KEYS, TRANSACTION_KEYS

TRANSACTION_ROW = ("Act_ID", "Addr_ID", "Tran_Amt", "Tran_DT", "load_batch")


def feed_key_validation(customers: DataFrame, addresses: DataFrame,
                        transactions: DataFrame) -> DataFrame:
    """Rows read, dropped for a null key, and kept, for each of the three feeds."""
    def counts(df: DataFrame, feed: str, keys) -> DataFrame:
        kept = key_filter(keys)
        return df.agg(F.count(F.lit(1)).alias("rows_read"),
                      F.count(F.when(~kept, 1)).alias("rows_dropped")) \
            .select(F.lit(feed).alias("feed"), "rows_read", "rows_dropped",
                    (F.col("rows_read") - F.col("rows_dropped")).alias("rows_kept"))
    return (counts(customers, "customer", CUSTOMER_KEYS)
            .unionByName(counts(addresses, "address", ADDRESS_KEYS))
            .unionByName(counts(transactions, "transaction", TRANSACTION_KEYS)))


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Groups of exactly repeated transaction rows with their number of copies."""
    return (transactions.groupBy(*TRANSACTION_ROW).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def address_conflicts(addresses: DataFrame) -> DataFrame:
    """Address ids listed more than once, with their (City, Pst_CD) variant count."""
    variants = (addresses.where(F.col("Addr_ID").isNotNull())
                .groupBy("Addr_ID", "City", "Pst_CD").agg(F.count(F.lit(1)).alias("n")))
    return (variants.groupBy("Addr_ID")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_rows") >= 2))


def _accounts(df: DataFrame) -> DataFrame:
    return df.where(F.col("Act_ID").isNotNull()).select("Act_ID").distinct()


def orphan_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions whose account no customer record has (repeats kept)."""
    t = transactions.where(F.col("Act_ID").isNotNull())
    orphans = _accounts(t).join(_accounts(customers), "Act_ID", "left_anti")
    return t.join(orphans, "Act_ID", "left_semi").select(*TRANSACTION_ROW)


def dormant_accounts(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customer accounts with no transaction at all."""
    return _accounts(customers).join(_accounts(transactions), "Act_ID", "left_anti")


def address_mismatch_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions of a known account booked to an address none of its
    customer records carries (exact text).  The enrichment drops these."""
    t = transactions.where(key_filter(TRANSACTION_KEYS))
    c = customers.where(key_filter(CUSTOMER_KEYS))
    pairs = t.select("Act_ID", "Addr_ID").distinct()
    mismatched = (pairs.join(c.select("Act_ID").distinct(), "Act_ID", "left_semi")
                  .join(c.select("Act_ID", "Addr_ID").distinct(), ["Act_ID", "Addr_ID"], "left_anti"))
    return t.join(mismatched, ["Act_ID", "Addr_ID"], "left_semi").select(*TRANSACTION_ROW)


# White space at either end, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def loose_id(c) -> F.Column:
    """An id with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(c, _EDGE_SPACE, ""))


def address_id_near_misses(transactions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Transaction address ids that match no address exactly but do after
    trimming white space and ignoring case, with the smallest match."""
    t_ids = (transactions.where(F.col("Addr_ID").isNotNull())
             .groupBy("Addr_ID").agg(F.count(F.lit(1)).alias("n_rows")))
    a_ids = addresses.where(F.col("Addr_ID").isNotNull()).select("Addr_ID").distinct()
    unmatched = t_ids.join(a_ids, "Addr_ID", "left_anti").withColumn("_loose", loose_id(F.col("Addr_ID")))
    loose = a_ids.groupBy(loose_id(F.col("Addr_ID")).alias("_loose")).agg(
        F.min("Addr_ID").alias("matched_id"))
    return unmatched.join(loose, "_loose", "inner").select("Addr_ID", "matched_id", "n_rows")


def late_arrivals(transactions: DataFrame, batches: DataFrame, max_days: int = 1) -> DataFrame:
    """Transactions that arrived more than ``max_days`` after the day they happened.

    The batch calendar has one row per business day, a size bounded by the
    calendar rather than by the data, so it is broadcast.
    """
    cal = batches.select(F.col("batch_no").alias("load_batch"), "business_date")
    t = transactions.where(F.col("Tran_DT").isNotNull())
    joined = t.join(F.broadcast(cal), "load_batch", "inner")
    days = F.datediff(F.col("business_date"), F.to_date("Tran_DT")).cast("int")
    return (joined.withColumn("days_late", days).where(F.col("days_late") > max_days)
            .select(*TRANSACTION_ROW, "business_date", "days_late"))


def feed_batch_completeness(batches: DataFrame, customers: DataFrame, addresses: DataFrame,
                            transactions: DataFrame) -> DataFrame:
    """Rows delivered per feed for every batch of the calendar (0 when none)."""
    def per_batch(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("load_batch").alias("batch_no")).agg(F.count(F.lit(1)).alias(name))
    out = batches.select("batch_no", "business_date")
    for df, name in ((customers, "cust_rows"), (addresses, "addr_rows"), (transactions, "tran_rows")):
        out = out.join(per_batch(df, name), "batch_no", "left")
    return out.select("batch_no", "business_date",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                        for n in ("cust_rows", "addr_rows", "tran_rows")])


def name_normal_form(value: str | None) -> str | None:
    """NFKD, combining marks removed, outer white space removed, lower case."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if unicodedata.category(ch)[0] != "M").strip().lower()


def normal_form_column(c: Column) -> Column:
    """:func:`name_normal_form` as a vectorised (Arrow-batched) pandas UDF.

    The UDF body is self-contained so that executors can run it without this
    package being installed on them.
    """
    def normal_forms(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(v):
            if v is None:
                return None
            d = ud.normalize("NFKD", v)
            return "".join(ch for ch in d if ud.category(ch)[0] != "M").strip().lower()
        return values.map(one)
    return F.pandas_udf(normal_forms, T.StringType())(c)


def first_name_variants(customers: DataFrame) -> DataFrame:
    """First names that differ only by accents, case or surrounding spaces.

    Spark has no Unicode normalisation function, so the normal form is a
    vectorised pandas UDF; it runs once per distinct raw name, after an
    aggregate has collapsed the rows.
    """
    raw = (customers.where(F.col("First_NM").isNotNull())
           .groupBy("First_NM").agg(F.count(F.lit(1)).alias("n")))
    with_form = raw.withColumn("normal_form", normal_form_column(F.col("First_NM")))
    return (with_form.groupBy("normal_form")
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_rows"),
                 F.sort_array(F.collect_list("First_NM")).alias("variants"))
            .where(F.col("n_variants") >= 2))


# Reference SQL (DuckDB) for the checks.
FEED_KEY_VALIDATION_SQL = """
SELECT 'customer' AS feed, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE Act_ID IS NULL OR Addr_ID IS NULL) AS rows_dropped,
       COUNT(*) FILTER (WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL) AS rows_kept FROM cust_feed
UNION ALL
SELECT 'address', COUNT(*), COUNT(*) FILTER (WHERE Addr_ID IS NULL),
       COUNT(*) FILTER (WHERE Addr_ID IS NOT NULL) FROM addr_feed
UNION ALL
SELECT 'transaction', COUNT(*), COUNT(*) FILTER (WHERE Act_ID IS NULL OR Addr_ID IS NULL),
       COUNT(*) FILTER (WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL) FROM tran_feed"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT Act_ID, Addr_ID, Tran_Amt, Tran_DT, load_batch, COUNT(*) AS copies
FROM tran_feed GROUP BY Act_ID, Addr_ID, Tran_Amt, Tran_DT, load_batch HAVING COUNT(*) >= 2"""

ADDRESS_CONFLICTS_SQL = """
SELECT Addr_ID, SUM(n) AS n_rows, COUNT(*) AS n_variants
FROM (SELECT Addr_ID, City, Pst_CD, COUNT(*) AS n FROM addr_feed WHERE Addr_ID IS NOT NULL
      GROUP BY Addr_ID, City, Pst_CD)
GROUP BY Addr_ID HAVING SUM(n) >= 2"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT Act_ID, Addr_ID, Tran_Amt, Tran_DT, load_batch FROM tran_feed t
WHERE Act_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cust_feed c WHERE c.Act_ID = t.Act_ID)"""

DORMANT_ACCOUNTS_SQL = """
SELECT DISTINCT Act_ID FROM cust_feed c
WHERE Act_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tran_feed t WHERE t.Act_ID = c.Act_ID)"""

ADDRESS_MISMATCH_TRANSACTIONS_SQL = """
WITH c AS (SELECT Act_ID, Addr_ID FROM cust_feed WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL)
SELECT Act_ID, Addr_ID, Tran_Amt, Tran_DT, load_batch FROM tran_feed t
WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL
  AND EXISTS (SELECT 1 FROM c WHERE c.Act_ID = t.Act_ID)
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.Act_ID = t.Act_ID AND c.Addr_ID = t.Addr_ID)"""

ADDRESS_ID_NEAR_MISSES_SQL = """
WITH a AS (SELECT DISTINCT Addr_ID FROM addr_feed WHERE Addr_ID IS NOT NULL),
t AS (SELECT Addr_ID, COUNT(*) AS n_rows FROM tran_feed WHERE Addr_ID IS NOT NULL GROUP BY Addr_ID),
loose AS (SELECT upper(regexp_replace(Addr_ID, '^\\s+|\\s+$', '', 'g')) AS k, MIN(Addr_ID) AS matched_id
          FROM a GROUP BY 1)
SELECT t.Addr_ID, loose.matched_id, t.n_rows
FROM t JOIN loose ON upper(regexp_replace(t.Addr_ID, '^\\s+|\\s+$', '', 'g')) = loose.k
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.Addr_ID = t.Addr_ID)"""

LATE_ARRIVALS_SQL = """
SELECT t.Act_ID, t.Addr_ID, t.Tran_Amt, t.Tran_DT, t.load_batch, b.business_date,
       CAST(b.business_date - CAST(t.Tran_DT AS DATE) AS INTEGER) AS days_late
FROM tran_feed t JOIN feed_batches b ON t.load_batch = b.batch_no
WHERE t.Tran_DT IS NOT NULL AND b.business_date - CAST(t.Tran_DT AS DATE) > 1"""

FEED_BATCH_COMPLETENESS_SQL = """
SELECT b.batch_no, b.business_date,
       (SELECT COUNT(*) FROM cust_feed x WHERE x.load_batch = b.batch_no) AS cust_rows,
       (SELECT COUNT(*) FROM addr_feed x WHERE x.load_batch = b.batch_no) AS addr_rows,
       (SELECT COUNT(*) FROM tran_feed x WHERE x.load_batch = b.batch_no) AS tran_rows
FROM feed_batches b"""

REQUIRE_KEYS_SQL = """
SELECT Act_ID, Addr_ID, Tran_Amt, Tran_DT, load_batch FROM tran_feed
WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL"""

SCAN_PARQUET_SQL = "SELECT Act_ID, Addr_ID, Tran_Amt, Tran_DT, load_batch FROM tran_feed"
