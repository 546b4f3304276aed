"""Batch-by-batch jobs and streams: stops, restarts and replays on small rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedwright.operators.joins import enrich_transactions
from feedwright.operators.keyed import KeyedTable
from feedwright.plans.drift import StoredReport
from feedwright.plans.job import IncrementalEnrichment
from feedwright.plans.report import monthly_spend_report
from feedwright.schemas import (ADDRESS_SCHEMA, CUSTOMER_SCHEMA, TRANSACTION_SCHEMA, with_batch)
from feedwright.sources.feeds import Feeds

D = Decimal
T0 = dt.datetime(2024, 1, 10, 12, 0, 0)

CUSTOMERS = [("Ann", "Ash", 1, 120, "A1", 1), ("Bob", "Birch", 2, 130, "A1", 2),
             ("Ann", "Ash", 1, 120, "A1", 1),              # exact repeat
             ("Cy", "Cole", 3, 140, "A2", 3), (None, "Dee", 4, 110, "A2", 1),
             ("Eve", "Elm", 5, 120, "A3", 2), ("Abe", "Ash", 6, 120, "A3", 3)]
ADDRESSES = [("Leeds", "L1", "A1", 1), ("York", "Y1", "A2", 2), ("york", "Y2", "A2", 3),
             ("Hull", "H1", "A3", 1)]
TRANSACTIONS = [(1, "A1", D("400.00"), T0, 1), (2, "A1", D("600.00"), T0 + dt.timedelta(days=1), 2),
                (1, "A1", D("400.00"), T0, 1),             # exact repeat
                (3, "A2", D("1000.00"), T0 + dt.timedelta(days=2), 3),
                (4, "A2", D("250.00"), T0 - dt.timedelta(days=20), 3),
                (4, "A2 ", D("5.00"), T0, 2), (1, "A1", None, None, 3),
                # Hull's January reaches 1000 at batch 2 and leaves the report at batch 3.
                (5, "A3", D("1000.00"), T0, 2), (6, "A3", D("50.00"), T0, 3)]


@pytest.fixture(scope="module")
def feeds(spark):
    return (spark.createDataFrame(CUSTOMERS, with_batch(CUSTOMER_SCHEMA)),
            spark.createDataFrame(ADDRESSES, with_batch(ADDRESS_SCHEMA)),
            spark.createDataFrame(TRANSACTIONS, with_batch(TRANSACTION_SCHEMA)))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _expected_incremental(spark, c, a, t):
    out = Counter()
    for b in (1, 2, 3):
        e = enrich_transactions(c.where(F.col("load_batch") <= b).drop("load_batch"),
                                a.where(F.col("load_batch") <= b).drop("load_batch"),
                                t.where(F.col("load_batch") == b).drop("load_batch"))
        out += Counter(tuple(r) + (b,) for r in e.collect())
    return out


def test_incremental_enrichment_resumes_after_stop(spark, feeds):
    c, a, t = feeds
    inc = IncrementalEnrichment(spark, tempfile.mkdtemp(prefix="feedwright-inc-"))
    assert inc.process(c, a, t, [1]) == [1]
    # Rows of a run that stopped before it was recorded.
    inc.read().drop("load_batch").write.parquet(f"{inc.data_dir}/load_batch=2")
    assert _rows(inc.read().select("load_batch").distinct()) == {(1,): 1}
    assert inc.process(c, a, t, [1, 2, 3]) == [2, 3]
    assert inc.process(c, a, t, [1, 2, 3]) == []
    assert _rows(inc.read()) == _expected_incremental(spark, c, a, t)


def test_stored_report_matches_report_after_each_batch(spark, feeds):
    c, a, t = feeds
    steps, backlog = (StoredReport(spark, tempfile.mkdtemp(prefix="feedwright-rep-")) for _ in range(2))
    assert backlog.refresh(Feeds(c, a, t), [1, 2, 3]) == [1, 2, 3]
    assert not steps.read().count()
    sizes = []
    for b in (1, 2, 3):
        assert steps.refresh(Feeds(c, a, t), [b]) == [b]
        want = monthly_spend_report(enrich_transactions(
            *(x.where(F.col("load_batch") <= b).drop("load_batch") for x in (c, a, t))))
        assert _rows(steps.read()) == _rows(backlog.read(as_of=b)) == _rows(want), b
        sizes.append(sum(_rows(want).values()))
    assert sizes == [0, 1, 2]
    assert steps.refresh(Feeds(c, a, t), [1, 2, 3]) == []
    assert _rows(steps.read()) == _rows(want) and steps.read().schema == want.schema


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).repartition(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))
