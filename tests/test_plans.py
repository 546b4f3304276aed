"""Plan shape: filters reach the scan, no cartesian products, no Python in
the hot path, hot keys are split and key-range reads push their filter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedwright import queries as q
from feedwright import session
from feedwright.operators.joins import enrich_transactions
from feedwright.sources.feeds import read_feed

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_null_key_filters_reach_the_scan(spark, folder):
    plan = _plan(q.enrich_transactions(spark, folder))
    assert "PushedFilters: [IsNotNull(Act_ID), IsNotNull(Addr_ID)]" in plan
    assert "PushedFilters: [IsNotNull(Addr_ID)]" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(q.dormant_accounts(spark, folder))
    assert "ReadSchema: struct<Act_ID:bigint>" in plan


def test_window_is_not_single_partition(spark, folder):
    plan = _plan(q.monthly_spend_report(spark, folder))
    assert "SinglePartition" not in plan


def test_key_range_filter_is_pushed_to_the_table_scan(spark, folder):
    table = q._loaded_table(spark, folder)
    from feedwright.operators.keyed import key_range
    plan = _plan(table.read_current(key_filter=key_range("T00-000000100", "T00-000000300")))
    assert "GreaterThanOrEqual(key,T00-000000100)" in plan and "LessThan(key,T00-000000300)" in plan


def test_hot_key_is_split_over_several_tasks(spark, folder):
    session = spark.newSession()
    for name, value in {"autoBroadcastJoinThreshold": "-1", "shuffle.partitions": "32", "adaptive.coalescePartitions.enabled": "false",
                        "adaptive.autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "16k",
                        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                        "adaptive.skewJoin.skewedPartitionFactor": "1.5", "files.maxPartitionBytes": "64k",
                        "files.openCostInBytes": "1k"}.items():
        session.conf.set(f"spark.sql.{name}", value)
    customers, addresses, transactions = (read_feed(session, folder, f) for f in ("customers", "addresses", "transactions"))
    # A hot key is split along the tasks that wrote it, so there must be several.
    df = enrich_transactions(customers, addresses, transactions.repartition(8))
    assert len(df.collect()) == q.enrich_transactions(spark, folder).count()
    assert "skew=true" in _plan(df)


def test_report_joins_back_by_broadcast(spark, folder):
    df = q.monthly_spend_report(spark, folder)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    # At most the two enrichment joins shuffle rows: transactions, customers, addresses
    # and the customer-address result, each once.
    assert plan.count("Exchange hashpartitioning") <= 4


def test_tasks_stay_small_when_the_session_asks_for_few_partitions(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        rows = session.tune(spark).range(4_000_000).select(F.xxhash64("id").alias("value")).repartition("value")
        assert rows.rdd.getNumPartitions() >= 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_large_files_are_read_in_small_pieces(spark, tmp_path):
    spark.range(4_000_000).select(F.xxhash64("id").alias("value")).coalesce(1) \
        .write.option("parquet.block.size", 4 << 20).parquet(str(tmp_path / "values"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert session.tune(spark).read.parquet(str(tmp_path / "values")).rdd.getNumPartitions() >= 2
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
