"""The keyed table: newest written cell wins, replays, conflicts, stops, compaction."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedwright.operators.keyed import (KeyedTable, assign_row_keys, batch_conflicts, change_feed,
                                        flat_rejects, key_range, to_families)
from feedwright.plans.job import ENRICHED_SCHEMA, load_keyed
from feedwright.schemas import DEFAULT_MAPPING, ENRICHED_COLUMNS

SCHEMA = ("key string, load_version int, "
          "Customer struct<First_NM:string,Last_NM:string,Income:bigint>, "
          "Address struct<Addr_ID:string,City:string,Pst_CD:string>, "
          "Tran struct<ACC_ID:bigint,Tran_Amt:decimal(18,2),Tran_DT:string>")


def _row(key, version, first, city, amount, last=None):
    amt = None if amount is None else Decimal(amount)
    return (key, version, (first, last, None), (None, city, None), (None, amt, None))


BATCH_1 = [_row("k1", 1, "Ann", "Alton", "1.00"), _row("k2", 1, "Bob", "Corby", "2.00")]
BATCH_2 = [_row("k1", 2, None, "Derby", "5.00"), _row("k3", 2, "Cy", None, None)]
EXPECTED = [("k1", "Ann", "Derby", Decimal("5.00")), ("k2", "Bob", "Corby", Decimal("2.00")),
            ("k3", "Cy", None, None)]


def _table(spark) -> KeyedTable:
    return KeyedTable(spark, tempfile.mkdtemp(prefix="feedwright-keyed-"))


def _state(table, **kw):
    return sorted((r["key"], r["First_NM"], r["City"], r["Tran_Amt"])
                  for r in table.read_current(**kw).collect())


def test_newest_written_cell_wins(spark):
    table = _table(spark)
    table.write_versions(spark.createDataFrame(BATCH_1, SCHEMA))
    table.write_versions(spark.createDataFrame(BATCH_2, SCHEMA))
    assert _state(table) == EXPECTED


@pytest.mark.parametrize("replayed", [BATCH_1, BATCH_2])
def test_replaying_a_batch_changes_nothing(spark, replayed):
    table = _table(spark)
    table.write_versions(spark.createDataFrame(BATCH_1, SCHEMA))
    table.write_versions(spark.createDataFrame(BATCH_2, SCHEMA))
    table.write_versions(spark.createDataFrame(replayed, SCHEMA))
    assert _state(table) == EXPECTED


def test_order_of_application_does_not_matter(spark):
    table = _table(spark)
    table.write_versions(spark.createDataFrame(BATCH_2, SCHEMA))
    table.write_versions(spark.createDataFrame(BATCH_1, SCHEMA))
    assert _state(table) == EXPECTED


def test_as_of_reads_only_older_versions(spark):
    table = _table(spark)
    table.write_versions(spark.createDataFrame(BATCH_1 + BATCH_2, SCHEMA))
    assert _state(table, as_of=1) == [("k1", "Ann", "Alton", Decimal("1.00")),
                                      ("k2", "Bob", "Corby", Decimal("2.00"))]


def test_conflicting_rows_reject_only_their_version(spark):
    table = _table(spark)
    rows = BATCH_1 + BATCH_2 + [_row("k2", 2, "Bea", "York", "9.00"), _row("k2", 2, "Bo", "York", "9.00")]
    table.write_versions(spark.createDataFrame(rows, SCHEMA))
    assert dict((k, (f, c, a)) for k, f, c, a in _state(table))["k2"] == ("Bob", "Corby", Decimal("2.00"))
    conflicts = batch_conflicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["key"], r["load_version"], r["n_rows"], r["n_variants"]) for r in conflicts] == [("k2", 2, 2, 2)]
    assert table.rejects().where(F.col("reason") == "conflict").count() == 2


def test_conflict_split_over_two_commits_is_rejected(spark):
    table = _table(spark)
    table.write_versions(spark.createDataFrame(BATCH_1, SCHEMA))
    table.write_versions(spark.createDataFrame([_row("k1", 3, "Zed", None, None)], SCHEMA))
    table.write_versions(spark.createDataFrame([_row("k1", 3, "Zoe", None, None)], SCHEMA))
    assert dict((k, f) for k, f, _, _ in _state(table))["k1"] == "Ann"
    assert sorted(r["Customer"]["First_NM"] for r in table.rejects().collect()) == ["Zed", "Zoe"]


def test_rejects_of_an_unpublished_commit_stay_hidden(spark):
    table = _table(spark)
    table.write_versions(spark.createDataFrame(BATCH_1, SCHEMA))
    staged = [_row(None, 2, "X", None, None), _row("k2", 2, "Bea", None, None),
              _row("k2", 2, "Bo", None, None)]
    table.stage(spark.createDataFrame(staged, SCHEMA), table.next_commit())
    assert table.rejects().count() == 0
    table.publish(table.next_commit(), [2])
    got = sorted(((r["key"], r["load_version"], r["reason"]) for r in flat_rejects(table.rejects()).collect()),
                 key=str)
    assert got == sorted([(None, 2, "null_key"), ("k2", 2, "conflict"), ("k2", 2, "conflict")], key=str)


def test_null_key_is_rejected_or_fails(spark):
    table = _table(spark)
    table.write_versions(spark.createDataFrame(BATCH_1 + [_row(None, 1, "X", None, None)], SCHEMA))
    assert table.read_current().count() == 2
    assert table.rejects().where(F.col("reason") == "null_key").count() == 1
    flat = spark.createDataFrame([(None, "A", "B", 1, 10, "A1", "C", "P", Decimal("1.00"), None)],
                                 "key string, First_NM string, Last_NM string, Act_ID bigint, "
                                 "Income bigint, Addr_ID string, City string, Pst_CD string, "
                                 "Tran_Amt decimal(18,2), Tran_DT timestamp_ntz")
    other = _table(spark)
    with pytest.raises(Exception):
        other.write_flat(flat, 1)
    assert other.committed_versions() == []


def test_staged_commit_is_invisible_until_published(spark):
    table = _table(spark)
    table.write_versions(spark.createDataFrame(BATCH_1, SCHEMA))
    table.stage(spark.createDataFrame(BATCH_2, SCHEMA), table.next_commit())
    assert _state(table) == [("k1", "Ann", "Alton", Decimal("1.00")), ("k2", "Bob", "Corby", Decimal("2.00"))]


def test_restart_after_stop_equals_one_clean_run(spark):
    rows = spark.createDataFrame(BATCH_1 + BATCH_2 + [_row("k4", 3, "Di", "Elm", "7.00")], SCHEMA)
    stopped = _table(spark)
    stopped.load_versions(rows.where("load_version <= 1"))
    stopped.stage(rows.where("load_version = 2"), stopped.next_commit())
    stopped.load_versions(rows)
    clean = _table(spark)
    clean.load_versions(rows)
    assert _state(stopped) == _state(clean)
    assert stopped.committed_versions() == [1, 2, 3]


def test_compaction_keeps_state_and_later_versions_override(spark):
    table = _table(spark)
    table.write_versions(spark.createDataFrame(BATCH_1 + BATCH_2, SCHEMA))
    before = _state(table)
    table.compact()
    assert _state(table) == before
    table.write_versions(spark.createDataFrame([_row("k2", 5, None, "Leeds", None)], SCHEMA))
    assert dict((k, (f, c, a)) for k, f, c, a in _state(table))["k2"] == ("Bob", "Leeds", Decimal("2.00"))


def test_range_scan_and_change_feed(spark):
    table = _table(spark)
    table.write_versions(spark.createDataFrame(BATCH_1 + BATCH_2, SCHEMA))
    assert [r["key"] for r in table.read_current(key_filter=key_range("k1", "k3")).collect()] in (
        ["k1", "k2"], ["k2", "k1"])
    changes = sorted((r["key"], r["change_type"]) for r in change_feed(table.read_two_states(1)).collect())
    assert changes == [("k1", "update"), ("k3", "insert")]


def test_row_keys_are_unique_deterministic_and_round_trip(spark):
    ts = "2024-01-01 10:00:00"
    rows = [("A", "B", 1, 100, "A1", "C", "P", Decimal("1.00"), ts)] * 3 + \
           [("A", "Z", 1, 100, "A1", "C", "P", Decimal("2.00"), ts),
            (None, None, None, None, None, None, None, None, None),
            (None, None, None, None, None, None, None, None, None),
            # made up: parts that would collide if joined without lengths
            ("A", "B", 1, 1, "A1|", "C", "P", None, None), ("A", "B", 1, 1, "A1", "|C", "P", None, None)]
    df = spark.createDataFrame(rows, "First_NM string, Last_NM string, Act_ID bigint, Income bigint, "
                                     "Addr_ID string, City string, Pst_CD string, Tran_Amt decimal(18,2), "
                                     "Tran_DT string").withColumn("Tran_DT", F.col("Tran_DT").cast("timestamp_ntz"))
    keyed = assign_row_keys(df, chunk_rows=2)
    got = [tuple(r) for r in keyed.collect()]
    keys = [r[0] for r in got]
    assert len(keys) == len(set(keys)) == len(rows) and None not in keys
    assert sorted(map(str, (r[1:] for r in got))) == sorted(map(str, (tuple(r) for r in df.collect())))
    assert sorted(got, key=str) == sorted((tuple(r) for r in assign_row_keys(df).collect()), key=str)
    fams = to_families(keyed, DEFAULT_MAPPING)
    assert fams.columns == ["key", "Customer", "Address", "Tran"]
    assert list(ENRICHED_COLUMNS) == keyed.columns[1:]


def test_a_version_skipped_before_is_loaded_later(spark):
    rows = spark.createDataFrame(BATCH_1 + BATCH_2 + [_row("k4", 3, "Di", "Elm", "7.00")], SCHEMA)
    table = _table(spark)
    table.load_versions(rows.where("load_version <> 2"))
    assert table.load_versions(rows) == [2]
    clean = _table(spark)
    clean.load_versions(rows)
    assert _state(table) == _state(clean)


@pytest.mark.parametrize("seed", range(4))
def test_compaction_at_any_point_changes_no_result(spark, seed):
    """Random batches in random order, with replays, late versions and conflicts."""
    rnd = random.Random(seed)
    batches = [[_row(f"k{rnd.randint(1, 4)}", version, rnd.choice([None, "Ann", "Bob"]), rnd.choice([None, "York", "Hull"]),
                     rnd.choice([None, "1.00", "2.00"])) for _ in range(3)] for version in (1, 2, 3, 4)]
    order = rnd.sample(batches, 4) + [rnd.choice(batches), rnd.choice(batches)]
    compacted, plain, at = _table(spark), _table(spark), rnd.sample(range(6), 2)
    for n, rows in enumerate(order):
        for table in (compacted, plain):
            table.write_versions(spark.createDataFrame(rows, SCHEMA))
        if n in at:
            compacted.compact()
    assert _state(compacted) == _state(plain)
    assert _state(compacted, as_of=2) == _state(plain, as_of=2)
    assert _state(compacted, key_filter=key_range("k2", "k4")) == _state(plain, key_filter=key_range("k2", "k4"))
    assert sorted(map(str, compacted.rejects().collect())) == sorted(map(str, plain.rejects().collect()))


def test_loads_of_several_days_keep_all_rows(spark):
    when = "timestamp_ntz'2024-01-01 10:00:00'"
    day = spark.range(1).select(*[F.expr({"Tran_DT": when, "Act_ID": "7"}.get(f.name, "null")).cast(f.dataType).alias(f.name)
                                  for f in ENRICHED_SCHEMA])
    table = _table(spark)
    for version, amount in ((1, "5.00"), (2, "6.00"), (1, "5.00")):
        load_keyed(day.withColumn("Tran_Amt", F.lit(Decimal(amount)).cast("decimal(18,2)")), table, version)
    assert sorted(r["Tran_Amt"] for r in table.read_current().collect()) == [Decimal("5.00"), Decimal("6.00")]


def test_files_split_the_key_range(spark):
    table = _table(spark)
    rows = [_row(f"k{n:05d}", 1, "Ann", "York" * 50, "1.00") for n in range(4000)]
    table.write_versions(spark.createDataFrame(rows, SCHEMA).repartition(4))
    spans = sorted(tuple(r) for r in spark.read.parquet(table.data_dir).groupBy(F.input_file_name())
                   .agg(F.min("key").alias("low"), F.max("key").alias("high")).select("low", "high").collect())
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_row_keys_take_one_shuffle_and_a_single_load_is_read_as_it_stands(spark):
    rows = [("Ann", "Lee", 1, 10, "A", "Town", "P", Decimal("5.00"), None)] * 5 + \
           [("Bob", "Ray", i % 3, None, "B", None, "Q", Decimal(i), datetime(2024, 1, 2)) for i in range(9)]
    df = spark.createDataFrame(rows, ENRICHED_SCHEMA)
    assert _shuffles(assign_row_keys(df)) == 1
    table = _table(spark)
    load_keyed(df, table, 1)
    first = table.read_current(use_qualifiers=False)
    assert _shuffles(first) == 0
    assert first.count() == first.select("key").distinct().count() == len(rows)
    # The same load again, a later one and an overwritten cell are resolved as usual.
    load_keyed(df, table, 1)
    assert sorted(map(str, table.read_current(use_qualifiers=False).collect())) == sorted(map(str, first.collect()))
    load_keyed(df.limit(2), table, 2)
    assert table.read_current().count() == len(rows) + 2
    assert table.read_current(as_of=1).count() == len(rows)


def test_stored_tables_are_packed_with_zstandard(spark, tmp_path):
    """Row keys are long and alike, so the packing decides how much disk a keyed table takes."""
    import pyarrow.parquet as pq
    from feedwright.session import tune
    tune(spark).range(100).selectExpr("concat('key', id) as key").write.parquet(str(tmp_path / "rows"))
    files = list((tmp_path / "rows").glob("*.parquet"))
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.ParquetFile(f).metadata.num_rows} == {"ZSTD"}
