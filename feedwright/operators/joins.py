"""Enrichment joins.

Transactions are the largest feed and one account (a clearing account) can
carry a large share of them at one address.  The joins are plain shuffle joins
at every size: adaptive execution measures the shuffled partitions and splits
one that a hot key has made too large over several tasks (see
:mod:`feedwright.session`), so no pass over the transactions is needed to find
hot keys first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedwright.operators.cleaning import require_keys
from feedwright.schemas import (ADDRESS_KEYS, CUSTOMER_KEYS, ENRICHED_COLUMNS,
                                TRANSACTION_KEYS)


def join_customer_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customers with their addresses (inner join on exact ``Addr_ID`` text).

    Null keys are dropped first.  A repeated ``Addr_ID`` in the address feed
    repeats the customer; nothing is deduplicated.  Returns the seven customer
    and address columns.
    """
    c = require_keys(customers, CUSTOMER_KEYS)
    a = require_keys(addresses, ADDRESS_KEYS)
    c = c.select("First_NM", "Last_NM", "Act_ID", "Income", "Addr_ID")
    a = a.select("City", "Pst_CD", "Addr_ID")
    return c.join(a, "Addr_ID").select("First_NM", "Last_NM", "Act_ID", "Income", "Addr_ID", "City", "Pst_CD")


def enrich_transactions(customers: DataFrame, addresses: DataFrame, transactions: DataFrame) -> DataFrame:
    """The nine-column enriched table.

    customer ⋈ address on ``Addr_ID``, then ⋈ transaction on
    (``Act_ID``, ``Addr_ID``), all exact matches after null keys are dropped.
    Repeated rows and repeated keys multiply.  The smaller customer-address
    side is joined first and the transactions last.
    """
    ca = join_customer_address(customers, addresses)
    t = require_keys(transactions, TRANSACTION_KEYS).select("Act_ID", "Addr_ID", "Tran_Amt", "Tran_DT")
    return t.join(ca, list(TRANSACTION_KEYS)).select(*ENRICHED_COLUMNS)


# Reference SQL (DuckDB, tables registered as views under their names): the
# enriched table as a common table expression that other statements extend.
ENRICHED_CTES = """
c AS (SELECT First_NM, Last_NM, Act_ID, Income, Addr_ID FROM cust_feed
      WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL),
a AS (SELECT City, Pst_CD, Addr_ID FROM addr_feed WHERE Addr_ID IS NOT NULL),
t AS (SELECT Act_ID, Addr_ID, Tran_Amt, Tran_DT FROM tran_feed
      WHERE Act_ID IS NOT NULL AND Addr_ID IS NOT NULL),
enriched AS (
  SELECT c.First_NM, c.Last_NM, c.Act_ID, c.Income, c.Addr_ID, a.City, a.Pst_CD,
         t.Tran_Amt, t.Tran_DT
  FROM c JOIN a ON c.Addr_ID = a.Addr_ID
         JOIN t ON t.Act_ID = c.Act_ID AND t.Addr_ID = c.Addr_ID)
"""
ENRICHED_CTE_SQL = "WITH " + ENRICHED_CTES

ENRICH_TRANSACTIONS_SQL = ENRICHED_CTE_SQL + "SELECT * FROM enriched"

JOIN_CUSTOMER_ADDRESS_SQL = ENRICHED_CTE_SQL + """
SELECT c.First_NM, c.Last_NM, c.Act_ID, c.Income, c.Addr_ID, a.City, a.Pst_CD
FROM c JOIN a ON c.Addr_ID = a.Addr_ID"""

ENRICH_WITH_DISTINCT_FEEDS_SQL = """
WITH c AS (SELECT DISTINCT First_NM, Last_NM, Act_ID, Income, Addr_ID FROM cust_feed),
a AS (SELECT DISTINCT City, Pst_CD, Addr_ID FROM addr_feed),
t AS (SELECT DISTINCT Act_ID, Addr_ID, Tran_Amt, Tran_DT FROM tran_feed)
SELECT c.First_NM, c.Last_NM, c.Act_ID, c.Income, c.Addr_ID, a.City, a.Pst_CD, t.Tran_Amt, t.Tran_DT
FROM c JOIN a ON c.Addr_ID = a.Addr_ID
       JOIN t ON t.Act_ID = c.Act_ID AND t.Addr_ID = c.Addr_ID
WHERE c.Act_ID IS NOT NULL AND c.Addr_ID IS NOT NULL AND a.Addr_ID IS NOT NULL
  AND t.Act_ID IS NOT NULL AND t.Addr_ID IS NOT NULL"""
