"""Refreshing, erasing and reconciling stored tables, and exact medians.  All rows are made up."""

from __future__ import annotations

import random
import statistics
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedwright import queries
from feedwright.operators.joins import enrich_transactions
from feedwright.operators.keyed import KeyedTable
from feedwright.operators.medians import medians
from feedwright.plans import reconciliation, upkeep
from feedwright.schemas import DEFAULT_MAPPING
from feedwright.sources.feeds import load_feeds, read_table

from .conftest import data_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def table(spark):
    """Two commits; account 7 left key ``a`` later on and wrote ``c`` without a key as well."""
    cells = lambda account, city="X": (None, (None, city, None), (account, None, None))
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="feedwright-upkeep-"))
    for rows in ([("a", 1, *cells(7)), ("b", 1, ("Ann", None, 5), None, (8, None, None)), (None, 1, *cells(7))],
                 [("a", 2, *cells(9)), ("c", 2, *cells(9, "Y")), (None, 2, *cells(8))]):
        table.write_versions(spark.createDataFrame(rows, table.stored_type))
    return table


def test_refresh_writes_changed_cells_only(spark, table):
    records = spark.createDataFrame([(8, "Ann", "Ash", None), (9, None, None, None), (1, "Cy", "Cole", 1)],
                                    "Act_ID long, First_NM string, Last_NM string, Income long")
    before = _rows(table.read_current())
    after = {r.key: r for r in upkeep.refresh_customers(table, records).collect()}
    assert {k: r.refreshed for k, r in after.items()} == {"a": False, "b": True, "c": False}
    assert (after["b"].First_NM, after["b"].Last_NM, after["b"].Income) == ("Ann", "Ash", 5)
    written = spark.read.schema(DEFAULT_MAPPING.row_type).parquet(f"{table.data_dir}/commit=3").collect()
    assert [(r.key, tuple(r.Customer)) for r in written] == [("b", (None, "Ash", None))]
    assert _rows(table.read_current(as_of=2)) == before
    assert not upkeep.refresh_customers(table, records).where("refreshed").count() and table.committed_versions() == [1, 2, 3]


@pytest.mark.parametrize("compacted", [False, True])
def test_erased_accounts_leave_no_trace(spark, table, compacted):
    if compacted:
        table.compact()
    uri = tempfile.mkdtemp(prefix="feedwright-upkeep-") + "/enriched"
    spark.createDataFrame([(7, "x"), (8, "y"), (None, "z")], "Act_ID long, City string").write.parquet(uri)
    keep = table.read_current().where("key != 'a'").collect()
    keys = upkeep.erase_accounts(table, uri, upkeep.between(7, 7))
    assert [r.key for r in keys.collect()] == ["a"]
    assert sorted(table.read_current().collect()) == sorted(keep) and table.read_current(as_of=1).count() == 1
    assert {r.City for r in spark.read.parquet(uri).collect()} == {"y", "z"}
    assert [r.Tran.ACC_ID for r in table.rejects().collect()] == [8]
    stored = spark.read.option("recursiveFileLookup", "true").schema("key string, Tran struct<ACC_ID: long>").parquet(
        table.data_dir, table.rejects_dir, *([table.snapshot_dir] if compacted else []))
    assert stored.where("key = 'a' or Tran.ACC_ID = 7").count() == 0
    assert upkeep.erase_accounts(table, uri, upkeep.between(7, 7)).count() == 0


def test_a_table_that_does_not_add_up_fails_the_job(spark):
    folder = data_dir("odd")
    f = load_feeds(spark, folder, with_load_batch=True)
    outcomes = reconciliation.transaction_outcomes(f.customers, f.addresses, f.transactions)
    assert outcomes.agg(F.sum("n_tran")).first()[0] == read_table(spark, folder, "tran_feed").count()
    missing = enrich_transactions(f.customers, f.addresses.where("City != 'x' or City is null").limit(50), f.transactions)
    with pytest.raises(reconciliation.TotalsDiffer):
        reconciliation.write_reconciled(missing, tempfile.mkdtemp(prefix="feedwright-upkeep-") + "/enriched", outcomes)


def test_medians_of_uneven_groups(spark):
    rnd = random.Random(3)
    rows = [(None if rnd.random() < 0.02 else int(rnd.random() ** 3 * 40), Decimal(round(rnd.gauss(0, 300), 2)).quantize(Decimal("0.01"))
             if rnd.random() > 0.02 else None) for _ in range(5000)]
    groups = defaultdict(list)
    for group, value in rows:
        if group is not None and value is not None:
            groups[group].append(value)
    found = medians(spark.createDataFrame(rows, "g long, v decimal(18,2)"), "g", "v").collect()
    assert {r.g: r["median"] for r in found} == {g: statistics.median(values) for g, values in groups.items()}


def test_each_transaction_is_enriched_once(spark):
    """As many as match at all, and never more than in the feed."""
    folder = data_dir("odd")
    columns = ["Act_ID", "Addr_ID", "Tran_Amt", "Tran_DT"]
    once, many = queries.enrich_transactions_as_of(spark, folder), queries.enrich_transactions(spark, folder)
    feed, found = _rows(read_table(spark, folder, "tran_feed").select(*columns)), _rows(once.select(*columns))
    assert set(found) == set(_rows(many.select(*columns))) and all(feed[row] == n for row, n in found.items())
