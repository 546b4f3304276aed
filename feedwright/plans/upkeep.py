"""Upkeep of stored data: refreshing customer cells and erasing accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.keyed import COMMIT, STATE_CTE, VERSION, KeyedTable
from feedwright.plans.customers import CUSTOMER_LATEST_RECORD_SQL
from feedwright.session import materialize
from feedwright.sources.sinks import folders_like

CUSTOMER_CELLS = ("First_NM", "Last_NM", "Income")


def refresh_customers(table: KeyedTable, records: DataFrame) -> DataFrame:
    """Write the customer cells that differ from ``records`` as one new version.

    ``records`` has one row for each ``Act_ID``.  A null there writes nothing.  Returns the state
    after the refresh with ``refreshed``, true for keys with a new value.  Without a difference no version is
    written, and the state before stays readable with ``read_current(as_of=...)``.
    """
    new = records.select(F.col("Act_ID").alias("_account"), *[F.col(c).alias(f"new_{c}") for c in CUSTOMER_CELLS])
    state = table.read_current()
    differing = [F.when(~F.col(f"new_{c}").eqNullSafe(F.col(c)), F.col(f"new_{c}")).alias(c) for c in CUSTOMER_CELLS]
    changes = state.join(new, F.col("ACC_ID") == F.col("_account")).select("key", *differing) \
        .where(F.coalesce(*[F.col(c).cast("string") for c in CUSTOMER_CELLS]).isNotNull())
    changes = materialize(changes, "customer_changes")
    if not changes.isEmpty():
        version = max(table.committed_versions()) + 1
        unwritten = [F.lit(None).cast(table.mapping.family_type(f)).alias(f) for f in ("Address", "Tran")]
        table.write_versions(changes.select("key", F.lit(version).alias(VERSION), F.struct(*CUSTOMER_CELLS).alias("Customer"),
                                            *unwritten), on_null_key="fail", versions=[version])
    after = table.read_current()
    return after.join(changes.select("key", F.lit(True).alias("refreshed")), "key", "left") \
        .select("key", F.coalesce("refreshed", F.lit(False)).alias("refreshed"), *[c for c in after.columns if c != "key"])


def _rewrite(path: str, rows: DataFrame, kept: DataFrame) -> None:
    """Replace a folder by the rows that are kept, if that is not all of them.

    The kept rows are stored first.  If the write after that is stopped, they are the copy to restore.
    """
    stored = materialize(kept, "kept_rows")
    if stored.count() == rows.count():
        return
    try:
        stored.write.mode("overwrite").parquet(path)
    except Exception as error:
        raise RuntimeError(f"{path} is incomplete; its rows are in {stored.inputFiles()[:1]}") from error


def erase_accounts(table: KeyedTable, enriched_uri: str, is_erased, keys: DataFrame | None = None) -> DataFrame:
    """Remove accounts from every stored version, reject and snapshot of the keyed table, and from the enriched folder.

    ``is_erased`` maps an account column to a condition.  A key goes with all its versions if any
    row of it ever named such an account.  Folders without such rows are left alone, and erasing again
    changes nothing.  Returns the stored list of erased keys.  After a stop, pass that as ``keys``, as some
    keys may no longer be recognisable by their account.
    """
    spark, key = table.spark, table.mapping.key
    erased = lambda account: F.coalesce(is_erased(F.col(account)), F.lit(False))
    folders = [(path, "Tran.ACC_ID") for name in ("data", "rejects") for path in folders_like(spark, f"{table.path}/{name}/{COMMIT}=*")]
    folders += [(path, "Tran.ACC_ID") for path in folders_like(spark, f"{table.snapshot_dir}/{COMMIT}=*/rows")]
    if keys is None:
        named = [spark.read.parquet(path).where(erased(account)).select(key) for path, account in folders]
        named = named or [spark.createDataFrame([], f"{key} string")]
        for more in named[1:]:
            named[0] = named[0].unionByName(more)
        keys = materialize(named[0].where(F.col(key).isNotNull()).distinct(), "erased_keys")
    folders += [(path, "ACC_ID") for path in folders_like(spark, f"{table.snapshot_dir}/{COMMIT}=*/state")]
    for path, account in folders:
        rows = spark.read.parquet(path)
        _rewrite(path, rows, rows.where(~erased(account)).join(keys, key, "left_anti"))
    rows = spark.read.parquet(enriched_uri)
    _rewrite(enriched_uri, rows, rows.where(~erased("Act_ID")))
    return keys


def between(low: int, high: int):
    """Accounts from ``low`` to ``high`` inclusive, for :func:`erase_accounts`."""
    def condition(account: Column) -> Column:
        return account.between(low, high)
    return condition


# Reference SQL (DuckDB).
KEYED_CUSTOMER_REFRESH_SQL = "WITH " + STATE_CTE.format(upto=2 ** 31 - 1) + f""",
latest AS ({CUSTOMER_LATEST_RECORD_SQL})
SELECT key, COALESCE(l.First_NM <> s.First_NM OR (l.First_NM IS NOT NULL AND s.First_NM IS NULL), FALSE)
         OR COALESCE(l.Last_NM <> s.Last_NM OR (l.Last_NM IS NOT NULL AND s.Last_NM IS NULL), FALSE)
         OR COALESCE(l.Income <> s.Income OR (l.Income IS NOT NULL AND s.Income IS NULL), FALSE) AS refreshed,
       COALESCE(l.First_NM, s.First_NM) AS First_NM, COALESCE(l.Last_NM, s.Last_NM) AS Last_NM,
       COALESCE(l.Income, s.Income) AS Income, s.Addr_ID, City, Pst_CD, ACC_ID, Tran_Amt, Tran_DT
FROM state s LEFT JOIN latest l ON s.ACC_ID = l.Act_ID"""

KEYED_ACCOUNT_ERASURE_SQL = "WITH " + STATE_CTE.format(upto=2 ** 31 - 1) + """
SELECT * FROM state WHERE key NOT IN (
  SELECT key FROM tran_tbl_loads WHERE key IS NOT NULL AND Tran.ACC_ID BETWEEN 4100000000200 AND 4100000000299)"""
