"""Exact cases: small edge-case feeds with hand-worked expected results."""

from __future__ import annotations

import tempfile
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.operators.cleaning import require_keys
from feedwright.operators.joins import enrich_transactions, join_customer_address
from feedwright.plans.report import INCOME_BAND, monthly_spend_report
from feedwright.schemas import (ADDRESS_KEYS, ADDRESS_SCHEMA, CUSTOMER_KEYS, CUSTOMER_SCHEMA,
                                TRANSACTION_KEYS, TRANSACTION_SCHEMA)
from feedwright.sources.feeds import read_delimited

CUSTOMERS = """Ann|Ash|1|100|A1
Ann|Birch|2|150|A1
Bob|Cedar|3|151|A1
Cy|Dale|4|99|A2
Di|Elm|5|120|A2
|Fir|6|120|A3
Eve|Gum|7|120|A4
Fay|Holly||120|A1
Gus|Ivy|9|120|
Hal|Juniper|10|120|A9"""

ADDRESSES = """Alton|00501|A1
West Bay|B2B|A2
Corby|C3A|A3
Corby|C3B|A3
Derby|D4D|A4
Nowhere|Z9Z|"""

TRANSACTIONS = """1|A1|400.00|2020-01-05 10:00:00
2|A1|600.00|2021-01-06 10:00:00
3|A1|50.00|2020-01-07 10:00:00
4|A2|700.00|2020-02-01 10:00:00
5|A2|300.00|2020-02-02 10:00:00
6|A3|500.00|2020-03-01 10:00:00
7|A4|333.33|2020-04-01 10:00:00
7|A4|333.33|2020-04-02 10:00:00
7|A4|333.34|2020-04-03 10:00:00
1|A2|10.00|2020-01-08 10:00:00
|A1|10.00|2020-01-09 10:00:00
1||10.00|2020-01-10 10:00:00"""


def _land(text: str, newline: str) -> str:
    folder = Path(tempfile.mkdtemp(prefix="feedwright-feed-"))
    (folder / "part.csv").write_bytes(newline.join(text.split("\n")).encode("utf-8"))
    return str(folder)


@pytest.fixture(scope="module", params=["\n", "\r\n"], ids=["lf", "crlf"])
def feeds(spark, request):
    nl = request.param
    return (read_delimited(spark, _land(CUSTOMERS, nl), CUSTOMER_SCHEMA),
            read_delimited(spark, _land(ADDRESSES, nl), ADDRESS_SCHEMA),
            read_delimited(spark, _land(TRANSACTIONS, nl), TRANSACTION_SCHEMA))


def test_null_key_filters(feeds):
    c, a, t = feeds
    assert require_keys(c, CUSTOMER_KEYS).count() == 8
    assert require_keys(a, ADDRESS_KEYS).count() == 5
    assert require_keys(t, TRANSACTION_KEYS).count() == 10


def test_joins(feeds):
    c, a, t = feeds
    assert join_customer_address(c, a).count() == 8
    assert enrich_transactions(c, a, t).count() == 10


def _report_by_name(report):
    return sorted((r["Last_NM"], r["Monthly_Spent"]) for r in report.collect())


def test_report(feeds):
    c, a, t = feeds
    report = monthly_spend_report(enrich_transactions(c, a, t))
    assert _report_by_name(report) == sorted(
        [("Ash", Decimal("1000.00")), ("Birch", Decimal("1000.00")), ("Elm", Decimal("1000.00")),
         ("Fir", Decimal("1000.00")), ("Fir", Decimal("1000.00")),
         ("Gum", Decimal("1000.00")), ("Gum", Decimal("1000.00")), ("Gum", Decimal("1000.00"))])
    assert report.schema["Monthly_Spent"].dataType == T.DecimalType(28, 2)


def test_report_banded(feeds):
    c, a, t = feeds
    report = monthly_spend_report(enrich_transactions(c, a, t), income_band=INCOME_BAND)
    assert sorted(r["Last_NM"] for r in report.collect()) == ["Ash", "Birch", "Fir", "Fir", "Gum", "Gum", "Gum"]


def test_report_with_float_amounts(feeds):
    c, a, t = feeds
    floats = t.withColumn("Tran_Amt", F.col("Tran_Amt").cast("float"))
    report = monthly_spend_report(enrich_transactions(c, a, floats))
    assert sorted(r["Last_NM"] for r in report.collect()) == ["Ash", "Birch", "Elm", "Fir", "Fir"]


def test_blank_key_is_a_value(spark):
    c = spark.createDataFrame([("A", "B", 1, 100, " ")], CUSTOMER_SCHEMA)
    a = spark.createDataFrame([("X", "P", " ")], ADDRESS_SCHEMA)
    assert join_customer_address(c, a).count() == 1
