"""Jobs that follow deliveries batch by batch, against whole recomputation after every batch.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedwright import queries
from feedwright.operators.joins import enrich_transactions
from feedwright.plans import drift
from feedwright.plans.arrivals import DailyLoads, HeldTransactions, arriving_rows
from feedwright.plans.report import monthly_spend_report
from feedwright.schemas import ADDRESS_SCHEMA, CUSTOMER_SCHEMA, ENRICHED_COLUMNS, TRANSACTION_SCHEMA, with_batch
from feedwright.sources.feeds import Feeds

from .conftest import data_dir

BATCHES = list(range(1, 9))


@pytest.fixture(scope="module")
def feeds(spark):
    """Few names and cities and round amounts, so that running sums often reach 1000."""
    rnd = random.Random(9)
    batch = lambda: rnd.choice(BATCHES)
    customers = [(rnd.choice(["Ann", "Bob", None, "Cy"]), "Ash", i % 12 or None, 100 + i, f"A{i % 5}", batch()) for i in range(30)]
    addresses = [(rnd.choice(["Leeds", "York", None]), "P1", f"A{i % 5}" if i != 3 else None, batch()) for i in range(8)]
    transactions = [(rnd.randrange(12), f"A{rnd.randrange(6)}", Decimal(rnd.choice([-100, 100, 200, 250, 500])) if i % 9 else None,
                     dt.datetime(2024, rnd.randrange(1, 4), 5) if i % 11 else None, batch()) for i in range(160)]
    transactions += transactions[:10]
    tables = zip((customers, addresses, transactions), (CUSTOMER_SCHEMA, ADDRESS_SCHEMA, TRANSACTION_SCHEMA))
    return Feeds(*(spark.createDataFrame(rows, with_batch(schema)).cache() for rows, schema in tables))


def _upto(feeds, batch):
    return [x.where(F.col("load_batch") <= batch).drop("load_batch") for x in (feeds.customers, feeds.addresses, feeds.transactions)]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_arriving_rows_add_up(feeds):
    for after, upto in ((None, 3), (3, 4), (4, 8), (2, 7)):
        before = _rows(enrich_transactions(*_upto(feeds, after or 0)))
        assert _rows(arriving_rows(feeds, after, upto).drop("arrived")) == _rows(enrich_transactions(*_upto(feeds, upto))) - before


def test_daily_loads_equal_one_full_load(spark, feeds):
    daily, backlog = (DailyLoads(spark, tempfile.mkdtemp(prefix="feedwright-daily-")) for _ in range(2))
    for batch in BATCHES[:3]:
        assert daily.run(feeds, [batch]) == [batch]
        assert _rows(daily.read().select(*ENRICHED_COLUMNS[:-1])) == _rows(enrich_transactions(*_upto(feeds, batch)).drop("Tran_DT"))
    # Rows of a run that stopped before it was recorded are neither read nor kept.
    daily.read().drop("key").limit(5).write.parquet(f"{daily.folder}/rows/load_version=4")
    assert daily.run(feeds, BATCHES) == BATCHES[3:] and daily.run(feeds, BATCHES) == []
    assert backlog.run(feeds, BATCHES) == BATCHES
    assert _rows(daily.read()) == _rows(backlog.read()) and _rows(daily.totals()) == _rows(backlog.totals())
    assert daily.read().select("key").distinct().count() == daily.read().count()
    assert _rows(daily.report()) == _rows(monthly_spend_report(enrich_transactions(*_upto(feeds, 8))))
    with pytest.raises(ValueError, match="comes before"):
        daily.run(feeds, [0])


def test_held_transactions_are_released_once(spark, feeds):
    steps, once = (HeldTransactions(spark, tempfile.mkdtemp(prefix="feedwright-held-")) for _ in range(2))
    released = Counter()
    for batch in (2, 3, 3, 6, 8):
        released += _rows(steps.run(feeds, batch))
    once.run(feeds, 8)
    assert _rows(steps.all()) == _rows(once.all()) and steps.released().count() > 10 and steps.waiting().count() > 5
    whole = [x.where("load_batch <= 8") for x in (feeds.customers, feeds.addresses)]
    complete = _rows(enrich_transactions(*whole, steps.released()))
    assert released <= complete and {r[2:5] for r in released} == {r[2:5] for r in complete}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_of_a_whole_feed_ends_at_its_report(spark, folder):
    moves = queries.report_drift_by_batch(spark, data_dir(folder)).collect()
    total = Counter()
    for m in sorted(moves, key=lambda m: (m.batch_no, m.change)):
        total[tuple(m)[2:-1]] += m.copies if m.change == "added" else -m.copies
    assert +total == _rows(queries.monthly_spend_report(spark, data_dir(folder))) and len(moves) > 2 * len(+total)


def test_drift_adds_up_to_every_report(feeds):
    moves = drift.report_drift(feeds, BATCHES).collect()
    assert {m.change for m in moves} == {"added", "removed"}
    for batch in BATCHES:
        total = Counter()
        for m in moves:
            if m.batch_no <= batch:
                total[tuple(m)[2:-1]] += m.copies if m.change == "added" else -m.copies
        assert +total == _rows(monthly_spend_report(enrich_transactions(*_upto(feeds, batch)))) and min(total.values(), default=0) >= 0


def test_stored_report_is_right_after_every_batch(spark, feeds, monkeypatch):
    stored = drift.StoredReport(spark, tempfile.mkdtemp(prefix="feedwright-report-"))
    assert stored.refresh(feeds, BATCHES[:3]) == BATCHES[:3]
    with monkeypatch.context() as stop:
        stop.setattr(stored.log, "commit", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stored.refresh(feeds, BATCHES[:4])
    assert stored.refresh(feeds, BATCHES[:5]) == BATCHES[3:5]
    assert stored.refresh(feeds, BATCHES[:6]) == BATCHES[5:6] and stored.refresh(feeds, BATCHES) == BATCHES[6:]
    for batch in BATCHES:
        assert _rows(stored.read(as_of=batch)) == _rows(monthly_spend_report(enrich_transactions(*_upto(feeds, batch))))
    assert _rows(stored.changes()) == _rows(drift.report_drift(feeds, BATCHES))


def test_stored_report_writes_out_all_copies(spark, monkeypatch):
    tables = zip(([("Ann", "Ash", 1, 120, "A1", 1)], [("Leeds", "L1", "A1", 1)],
                  [(1, "A1", Decimal("200.00"), dt.datetime(2024, 1, 5), 1)] * 5),
                 (CUSTOMER_SCHEMA, ADDRESS_SCHEMA, TRANSACTION_SCHEMA))
    stored = drift.StoredReport(spark, tempfile.mkdtemp(prefix="feedwright-report-"))
    stored.refresh(Feeds(*(spark.createDataFrame(rows, with_batch(schema)) for rows, schema in tables)), [1])
    monkeypatch.setattr(drift, "_COPIES", 2)
    assert list(_rows(stored.read()).values()) == [5]


def test_target_spans_over_many_batches_look_closely_only_where_the_target_is_near(spark):
    picked = random.Random(5)
    rows = [(city, month, name, picked.randrange(1, 120), Decimal(picked.choice([1, 2, 3, -1, -2])))
            for city, month in (("Town", 1), (None, None)) for name in (None, "Ann", "Bob", "Cy") for _ in range(60)]
    sums = spark.createDataFrame(rows, "City string, Month int, First_NM string, batch int, amount decimal(28,2)") \
        .groupBy("City", "Month", "First_NM", "batch").agg(F.sum("amount").alias("amount"))
    expected = set()
    for place in (("Town", 1), (None, None)):
        for name in (None, "Ann", "Bob", "Cy"):
            own = [(b, a) for c, m, n, b, a in rows if (c, m) == place and (n or "") <= (name or "")]
            since = None
            for batch in sorted({b for c, m, _, b, _ in rows if (c, m) == place}):
                hit = sum(a for b, a in own if b <= batch) == 20 and any(b <= batch for b, _ in own)
                if hit and since is None:
                    since = batch
                elif not hit and since is not None:
                    expected.add((*place, name, since, batch))
                    since = None
            if since is not None:
                expected.add((*place, name, since, None))
    assert expected and {tuple(r) for r in drift.target_spans(sums, Decimal(20)).collect()} == expected
    far = sums.withColumn("block", F.floor(F.col("batch") / 32))
    assert drift._blocks_near(far, Decimal(100_000)).count() == 0


def test_target_spans_shuffle_only_the_sums(spark):
    """300 names in 400 batches: a row for every pair of them would be 120,000."""
    names, batches = spark.range(300).selectExpr("concat('N', id) as First_NM", "id as n"), spark.range(400).selectExpr("cast(id as int) as batch")
    sums = names.join(batches, F.expr("batch = n % 400")).selectExpr(
        "'Town' as City", "1 as Month", "First_NM", "batch", "cast(1 as decimal(28,2)) as amount")
    spans = drift.target_spans(sums, Decimal(300))
    assert [tuple(r) for r in spans.collect()] == [("Town", 1, "N99", 299, None)]
    plan = spans._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Window" not in plan


def test_target_spans_of_huge_amounts_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(drift, "_GRID", 2)  # one name at a time
    rows = [("Ann", 1, Decimal("9999999999999999.99")), ("Bob", 1, None), ("Bob", 2, Decimal("-9999999999999899.99")), (None, 1, None)]
    sums = spark.createDataFrame(rows, "First_NM string, batch int, amount decimal(28,2)").selectExpr("'Town' as City", "1 as Month", "*")
    assert [tuple(r) for r in drift.target_spans(sums, Decimal(100)).collect()] == [("Town", 1, "Bob", 2, None)]
    assert drift.target_spans(sums, Decimal(0)).count() == 0
