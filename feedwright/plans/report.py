"""Spend reports over the enriched table.

The flagship report answers: at which enriched rows does a city's running
spend within a calendar month, taken in first-name order, reach exactly
1000?  ``Month`` ignores the year, so every January of every year pools into
one partition per city.  Rows with equal first names (across customers)
share one running value.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import month_of_year, null_safe_equal
from feedwright.operators.cleaning import require_keys
from feedwright.operators.joins import ENRICHED_CTE_SQL, enrich_transactions, join_customer_address
from feedwright.operators.windows import group_running_sums, sum_type, top_k_per_group
from feedwright.schemas import REPORT_COLUMNS, TRANSACTION_KEYS
from feedwright.session import materialize

REPORT_TARGET = Decimal("1000.00")
INCOME_BAND = (100, 150)
PREVIEW_ORDER = ("City", "Tran_DT", "First_NM", "Last_NM", "Addr_ID", "Pst_CD", "Income", "Tran_Amt")


def select_report_columns(enriched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The eight report columns plus ``Month`` (month number of ``Tran_DT``) and the ``extra`` ones."""
    return enriched.select("First_NM", "Last_NM", "Income", "Addr_ID", "City", "Pst_CD",
                           "Tran_Amt", "Tran_DT", month_of_year("Tran_DT").alias("Month"), *extra)


def filter_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low <= column <= high`` compared as numbers; nulls dropped."""
    return df.where(F.col(column).between(F.lit(low), F.lit(high)))


def income_band_slice(enriched: DataFrame, band: tuple[int, int] = INCOME_BAND) -> DataFrame:
    """Enriched rows of customers whose income lies in ``band`` (inclusive)."""
    return filter_between(enriched, "Income", *band)


def running_spend(enriched: DataFrame, keep: Column | str | None = None) -> DataFrame:
    """Every enriched row with ``Month`` and ``Monthly_Spent``.

    ``Monthly_Spent`` is the running sum of ``Tran_Amt`` in the row's
    (``City``, ``Month``) partition in ``First_NM`` order (nulls first, equal
    names sharing one value).  The sums are taken per name first (a
    map-side-combined aggregate) and joined back to the rows; ``keep``
    optionally restricts the result to rows whose running value satisfies a
    predicate, applied to the per-name sums before the join back.
    """
    rows = select_report_columns(enriched)
    sums = group_running_sums(rows, ["City", "Month"], "First_NM", "Tran_Amt", "Monthly_Spent")
    if keep is not None:
        sums = sums.where(keep)
    return _join_back(rows, sums)


def monthly_spend_report(enriched: DataFrame, income_band: tuple[int, int] | None = None,
                         keep: Column | str | None = None) -> DataFrame:
    """Report rows whose running monthly city spend equals 1000.00 exactly.

    ``income_band`` applies the income filter before the running sum, so only
    banded rows count toward the totals.  ``keep`` replaces the default
    ``Monthly_Spent = 1000.00`` filter with another SQL predicate.  When the
    enriched table is not already stored, prefer
    :func:`monthly_spend_report_from_feeds`, which runs the enrichment once.
    """
    src = income_band_slice(enriched, income_band) if income_band else enriched
    predicate = keep if keep is not None else (F.col("Monthly_Spent") == F.lit(REPORT_TARGET))
    return running_spend(src, predicate).select(*REPORT_COLUMNS)


def name_running_sums(customers: DataFrame, addresses: DataFrame, transactions: DataFrame,
                      income_band: tuple[int, int] | None = None) -> DataFrame:
    """Per (City, Month, First_NM): ``Monthly_Spent``, the running spend of the
    city-month up to and including that first name, computed from the feeds
    without materialising the enriched rows.

    Transactions are first summed per (Act_ID, Addr_ID, Month) - a
    map-side-combined aggregate in which a clearing account with a large
    share of all rows becomes at most twelve rows per address - and only
    those sums are joined to the customer-address rows.  The result equals
    the per-name sums of the enriched table: every enriched row pairs one
    transaction with one customer-address row.
    """
    ca = join_customer_address(customers, addresses).select("First_NM", "Act_ID", "Addr_ID", "City",
                                                            "Income")
    if income_band:
        ca = filter_between(ca, "Income", *income_band)
    t = require_keys(transactions, TRANSACTION_KEYS)
    t_sums = t.groupBy("Act_ID", "Addr_ID", month_of_year("Tran_DT").alias("Month")) \
        .agg(F.sum("Tran_Amt").alias("_s"))
    per_name_rows = t_sums.join(ca, ["Act_ID", "Addr_ID"], "inner")
    return group_running_sums(per_name_rows, ["City", "Month"], "First_NM", "_s", "Monthly_Spent") \
        .withColumn("Monthly_Spent", F.col("Monthly_Spent").cast(sum_type(transactions, "Tran_Amt")))


def _join_back(rows: DataFrame, sums: DataFrame) -> DataFrame:
    """Rows with the running sum of their (City, Month, First_NM).

    The per-name table is written once, so Spark knows its size when it plans the
    join: below the session's broadcast threshold the rows stay where they are.
    """
    keyed = materialize(sums.select(F.col("City").alias("_k0"), F.col("Month").alias("_k1"),
                                    F.col("First_NM").alias("_k2"), "Monthly_Spent"), "report_names")
    cond = null_safe_equal([rows["City"], rows["Month"], rows["First_NM"]],
                           [keyed["_k0"], keyed["_k1"], keyed["_k2"]])
    return rows.join(keyed, cond, "inner").drop("_k0", "_k1", "_k2")


def monthly_spend_report_from_feeds(customers: DataFrame, addresses: DataFrame,
                                    transactions: DataFrame,
                                    income_band: tuple[int, int] | None = None,
                                    keep: Column | str | None = None) -> DataFrame:
    """:func:`monthly_spend_report` over the enrichment of the three feeds.

    The running sums come from :func:`name_running_sums`; only the names
    whose sum passes ``keep`` (default: exactly 1000.00) are joined back to
    the enriched rows, so the enrichment itself runs once and the join back
    is against a small table (broadcast after adaptive execution has
    measured it).
    """
    predicate = keep if keep is not None else (F.col("Monthly_Spent") == F.lit(REPORT_TARGET))
    sums = name_running_sums(customers, addresses, transactions, income_band).where(predicate)
    rows = select_report_columns(enrich_transactions(customers, addresses, transactions))
    if income_band:
        rows = filter_between(rows, "Income", *income_band)
    return _join_back(rows, sums).select(*REPORT_COLUMNS)


def running_spend_from_feeds(customers: DataFrame, addresses: DataFrame,
                             transactions: DataFrame) -> DataFrame:
    """Every enriched row with ``Month`` and ``Monthly_Spent``, from the feeds."""
    sums = name_running_sums(customers, addresses, transactions)
    rows = select_report_columns(enrich_transactions(customers, addresses, transactions))
    return _join_back(rows, sums)


def threshold_crossing_from_feeds(customers: DataFrame, addresses: DataFrame, transactions: DataFrame,
                                  threshold: Decimal = REPORT_TARGET) -> DataFrame:
    """:func:`threshold_crossing` from the feeds: needs only the per-name sums."""
    return _first_reaching(name_running_sums(customers, addresses, transactions), threshold)


def _first_reaching(per_name: DataFrame, threshold: Decimal) -> DataFrame:
    reached = per_name.where(F.col("Monthly_Spent") >= F.lit(threshold))
    first = reached.groupBy("City", "Month").agg(
        F.min(F.struct(F.col("First_NM").isNotNull().alias("has_name"), "First_NM",
                       "Monthly_Spent")).alias("m"))
    return first.select("City", "Month", F.col("m.First_NM").alias("First_NM"),
                        F.col("m.First_NM").isNull().alias("first_name_null"),
                        F.col("m.Monthly_Spent").alias("Monthly_Spent"))


def threshold_crossing(enriched: DataFrame, threshold: Decimal = REPORT_TARGET) -> DataFrame:
    """Per (City, Month): the first first-name whose running spend reaches
    ``threshold`` or more, with ``first_name_null`` when that name is null.

    Works on the per-name running sums (one row per partition and name), so
    the rows are never joined back and the minimum is a map-side-combined
    aggregate.
    """
    per_name = group_running_sums(select_report_columns(enriched), ["City", "Month"], "First_NM",
                                  "Tran_Amt", "Monthly_Spent")
    return _first_reaching(per_name, threshold)


def report_preview(report: DataFrame, n: int = 20, order: Sequence[str] = PREVIEW_ORDER) -> DataFrame:
    """The first ``n`` report or enriched rows in a fixed total order, with ``rank`` 1..n.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge of at
    most ``n`` rows per partition, never a global sort of the report.
    """
    cols = [F.col(c).asc_nulls_first() for c in order] + \
           [F.col(c).asc_nulls_first() for c in report.columns if c not in order]
    top = report.orderBy(*cols).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*cols)).cast("int"))
    return ranked.select("rank", *report.columns)


def city_month_spend_totals(enriched: DataFrame) -> DataFrame:
    """Spend, row count and distinct accounts per city and calendar month."""
    return (enriched
            .groupBy("City", F.year("Tran_DT").alias("year"), F.month("Tran_DT").alias("month"))
            .agg(F.sum("Tran_Amt").alias("total"), F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("Act_ID").alias("n_accounts")))


def city_month_rollup(enriched: DataFrame) -> DataFrame:
    """Spend by city and month of year, per-city subtotals and a grand total.

    ``level`` is 0 for (City, Month) rows, 1 for city subtotals and 2 for the
    grand total; null City or Month values in level 0 are real groups.
    """
    rolled = (enriched.select("City", month_of_year("Tran_DT").alias("Month"), "Tran_Amt")
              .rollup("City", "Month")
              .agg(F.grouping_id().alias("gid"), F.sum("Tran_Amt").alias("total"),
                   F.count(F.lit(1)).alias("n_rows")))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "City", "Month", "total", "n_rows")


def top_spenders_per_city(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the highest total enriched spend per city.

    Ties are broken by ``Act_ID`` ascending; accounts whose total is null are
    left out.  Totals are pre-aggregated per (City, Act_ID) before ranking.
    """
    totals = (enriched.groupBy("City", "Act_ID").agg(F.sum("Tran_Amt").alias("total"))
              .where(F.col("total").isNotNull()))
    ranked = top_k_per_group(totals, ["City"], [F.col("total").desc(), F.col("Act_ID").asc()], k,
                             spread_by=["Act_ID"])
    return ranked.select("City", F.col("rank").cast("int").alias("rank"), "Act_ID", "total")


# Reference SQL (DuckDB) for the report jobs, built on the enriched table.
RUNNING_CTE = """
running AS (
  SELECT First_NM, Last_NM, Income, Addr_ID, City, Pst_CD, Tran_Amt, Tran_DT,
         month(Tran_DT) AS Month,
         SUM(Tran_Amt) OVER (PARTITION BY City, month(Tran_DT) ORDER BY First_NM ASC NULLS FIRST
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Monthly_Spent
  FROM {source})
"""
REPORT_SELECT = """
SELECT First_NM, Last_NM, Income, Addr_ID, City, Pst_CD, Tran_Amt, Tran_DT, Monthly_Spent
FROM running WHERE Monthly_Spent = 1000"""
_RUNNING_SQL = ENRICHED_CTE_SQL + "," + RUNNING_CTE

RUNNING_SPEND_SQL = _RUNNING_SQL.format(source="enriched") + "SELECT * FROM running"

MONTHLY_SPEND_REPORT_SQL = _RUNNING_SQL.format(source="enriched") + REPORT_SELECT

MONTHLY_SPEND_REPORT_BANDED_SQL = _RUNNING_SQL.format(
    source="(SELECT * FROM enriched WHERE Income BETWEEN 100 AND 150)") + REPORT_SELECT

THRESHOLD_CROSSING_SQL = _RUNNING_SQL.format(source="enriched") + """,
names AS (SELECT DISTINCT City, Month, First_NM, Monthly_Spent FROM running
          WHERE Monthly_Spent >= 1000),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY City, Month ORDER BY First_NM ASC NULLS FIRST) AS r
           FROM names)
SELECT City, Month, First_NM, First_NM IS NULL AS first_name_null, Monthly_Spent
FROM ranked WHERE r = 1"""

INCOME_BAND_SLICE_SQL = ENRICHED_CTE_SQL + "SELECT * FROM enriched WHERE Income BETWEEN 100 AND 150"

REPORT_PREVIEW_SQL = _RUNNING_SQL.format(source="enriched") + """,
report AS (SELECT First_NM, Last_NM, Income, Addr_ID, City, Pst_CD, Tran_Amt, Tran_DT, Monthly_Spent
           FROM running WHERE Monthly_Spent = 1000)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY City NULLS FIRST, Tran_DT NULLS FIRST, First_NM NULLS FIRST,
         Last_NM NULLS FIRST, Addr_ID NULLS FIRST, Pst_CD NULLS FIRST, Income NULLS FIRST,
         Tran_Amt NULLS FIRST, Monthly_Spent NULLS FIRST) AS INTEGER) AS rank, *
FROM report
ORDER BY rank LIMIT 20"""

ENRICHED_PREVIEW_SQL = ENRICHED_CTE_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY City NULLS FIRST, Tran_DT NULLS FIRST, First_NM NULLS FIRST,
         Last_NM NULLS FIRST, Addr_ID NULLS FIRST, Pst_CD NULLS FIRST, Income NULLS FIRST,
         Tran_Amt NULLS FIRST, Act_ID NULLS FIRST) AS INTEGER) AS rank, *
FROM enriched
ORDER BY rank LIMIT 20"""

CITY_MONTH_SPEND_TOTALS_SQL = ENRICHED_CTE_SQL + """
SELECT City, year(Tran_DT) AS year, month(Tran_DT) AS month, SUM(Tran_Amt) AS total,
       COUNT(*) AS n_rows, COUNT(DISTINCT Act_ID) AS n_accounts
FROM enriched GROUP BY City, year(Tran_DT), month(Tran_DT)"""

CITY_MONTH_ROLLUP_SQL = ENRICHED_CTE_SQL + """
SELECT CASE GROUPING(City, Month) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS level,
       City, Month, SUM(Tran_Amt) AS total, COUNT(*) AS n_rows
FROM (SELECT City, month(Tran_DT) AS Month, Tran_Amt FROM enriched)
GROUP BY ROLLUP (City, Month)"""

TOP_SPENDERS_PER_CITY_SQL = ENRICHED_CTE_SQL + """,
totals AS (SELECT City, Act_ID, SUM(Tran_Amt) AS total FROM enriched GROUP BY City, Act_ID),
ranked AS (SELECT City, Act_ID, total,
                  ROW_NUMBER() OVER (PARTITION BY City ORDER BY total DESC, Act_ID ASC) AS rank
           FROM totals WHERE total IS NOT NULL)
SELECT City, CAST(rank AS INTEGER) AS rank, Act_ID, total FROM ranked WHERE rank <= 10"""

SELECT_REPORT_COLUMNS_SQL = ENRICHED_CTE_SQL + """
SELECT First_NM, Last_NM, Income, Addr_ID, City, Pst_CD, Tran_Amt, Tran_DT, month(Tran_DT) AS Month
FROM enriched"""
