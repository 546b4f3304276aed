"""Sources: text and Parquet inputs agree; partitioning does not change results."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedwright.operators.cleaning import name_columns
from feedwright.operators.joins import enrich_transactions
from feedwright.plans.report import monthly_spend_report, monthly_spend_report_from_feeds
from feedwright.schemas import TRANSACTION_SCHEMA, with_batch
from feedwright.sources.feeds import load_feeds, read_delimited, read_feed, read_parquet

from .conftest import data_dir


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_delimited_and_parquet_feeds_agree(spark, odd):
    parquet = read_feed(spark, odd, "transactions", with_load_batch=True)
    folder = tempfile.mkdtemp(prefix="feedwright-text-")
    (parquet.write.mode("overwrite").option("sep", "|")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(folder))
    text = read_delimited(spark, folder, with_batch(TRANSACTION_SCHEMA))
    assert _rows(text) == _rows(parquet)


def test_parquet_round_trip_keeps_types(spark, odd):
    parquet = read_feed(spark, odd, "transactions", with_load_batch=True)
    folder = tempfile.mkdtemp(prefix="feedwright-pq-")
    parquet.write.mode("overwrite").parquet(folder)
    again = read_parquet(spark, folder, with_batch(TRANSACTION_SCHEMA))
    assert again.schema == parquet.schema and _rows(again) == _rows(parquet)


@pytest.mark.parametrize("parts", [1, 13])
def test_partition_count_does_not_change_the_report(spark, odd, parts):
    f = load_feeds(spark, odd)
    base = monthly_spend_report_from_feeds(f.customers, f.addresses, f.transactions)
    shuffled = [df.repartition(parts) for df in (f.customers, f.addresses, f.transactions)]
    assert _rows(monthly_spend_report_from_feeds(*shuffled)) == _rows(base)
    assert _rows(monthly_spend_report(enrich_transactions(*shuffled))) == _rows(base)


def test_name_columns_by_position_and_too_few(spark):
    df = spark.createDataFrame([(1, "A1", 2, "extra")], "_c0 long, _c1 string, _c2 int, _c3 string")
    assert name_columns(df, ["Act_ID", "Addr_ID", "n"]).columns == ["Act_ID", "Addr_ID", "n"]
    with pytest.raises(ValueError):
        name_columns(df.select("_c0"), ["Act_ID", "Addr_ID"])


def test_only_true_nulls_are_dropped(spark):
    # Made up for the test: an empty field, a single space and a real value.
    folder = tempfile.mkdtemp(prefix="feedwright-blank-")
    with open(f"{folder}/feed.csv", "w") as fh:
        fh.write("1||1.00|2024-01-01 10:00:00\n2| |2.00|2024-01-01 10:00:00\n3|A|3.00|2024-01-01 10:00:00\n")
    df = read_delimited(spark, folder, TRANSACTION_SCHEMA)
    assert sorted((r["Act_ID"], r["Addr_ID"]) for r in df.collect()) == [(1, None), (2, " "), (3, "A")]
    assert df.where(F.col("Addr_ID").isNotNull()).count() == 2


def test_strict_fields_reject_a_last_line_end(spark):
    from feedwright.functions import strict_long, strict_money, strict_timestamp
    rows = spark.createDataFrame([("5", "1.50", "2024-01-01 10:00:00"), ("5\n", "1.50\r", "2024-01-01 10:00:00\r")],
                                 "a string, b string, c string")
    found = rows.select(strict_long("a"), strict_money("b"), strict_timestamp("c")).collect()
    assert None not in tuple(found[0]) and set(found[1]) == {None}
