"""Operators against brute-force Python on small generated inputs.

Inputs include nulls, exact repeats, tied order values and one hot group
holding most rows, the cases the skew-safe operators reshape.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.functions import city_bucket
from feedwright.operators.graph import connected_components
from feedwright.operators.windows import running_balance, running_sum_by_ties, top_k_per_group

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

accounts = st.sampled_from([1, 1, 1, 1, 2, 3])            # account 1 is hot
stamps = st.one_of(st.none(), st.sampled_from([dt.datetime(2024, 1, d, h) for d in (1, 2) for h in (0, 5)]))
amounts = st.one_of(st.none(), st.sampled_from([Decimal("-5.00"), Decimal("1.25"), Decimal("10.00")]))
batches = st.one_of(st.none(), st.integers(1, 3))
addrs = st.one_of(st.none(), st.sampled_from(["A", "a", "A "]))
txn = st.tuples(accounts, addrs, amounts, stamps, batches)


def _nulls_first(v):
    return (v is not None, v)


@SETTINGS
@given(st.lists(txn, min_size=1, max_size=30))
def test_running_balance_matches_brute_force(spark, rows):
    _check_running_balance(spark, rows)


@SETTINGS
@given(st.lists(txn, min_size=1, max_size=30))
def test_running_balance_of_large_groups_matches_brute_force(spark, rows):
    _check_running_balance(spark, rows, rows_in_one_task=2)


def _check_running_balance(spark, rows, **options):
    df = spark.createDataFrame(rows, "Act_ID bigint, Addr_ID string, Tran_Amt decimal(18,2), "
                                     "Tran_DT timestamp_ntz, load_batch int")
    got = running_balance(df, "Act_ID", "Tran_DT", ["load_batch", "Tran_Amt", "Addr_ID"],
                          F.coalesce(F.col("Tran_Amt"), F.lit(0).cast("decimal(18,2)")), "balance", **options)
    want = []
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    for acct, rs in groups.items():
        rs.sort(key=lambda r: (_nulls_first(r[3]), _nulls_first(r[4]), _nulls_first(r[2]), _nulls_first(r[1])))
        total = Decimal("0")
        for r in rs:
            total += r[2] or Decimal("0")
            want.append((r[0], r[1], r[2], r[3], r[4], total))
    got_rows = [(r["Act_ID"], r["Addr_ID"], r["Tran_Amt"], r["Tran_DT"], r["load_batch"], r["balance"])
                for r in got.collect()]
    assert Counter(got_rows) == Counter(want)


names = st.one_of(st.none(), st.sampled_from(["Ann", "Bob", "ann", "Émile"]))
cities = st.one_of(st.none(), st.sampled_from(["X", "Y"]))


@SETTINGS
@given(st.lists(st.tuples(cities, st.one_of(st.none(), st.integers(1, 2)), names, amounts),
                min_size=1, max_size=30))
def test_running_sum_by_ties_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "City string, Month int, First_NM string, Tran_Amt decimal(18,2)")
    got = running_sum_by_ties(df, ["City", "Month"], "First_NM", "Tran_Amt", "s")
    want = []
    for r in rows:
        frame = [x[3] for x in rows if x[0] == r[0] and x[1] == r[1]
                 and _nulls_first(x[2].encode() if x[2] is not None else None)
                 <= _nulls_first(r[2].encode() if r[2] is not None else None)]
        vals = [v for v in frame if v is not None]
        want.append((*r, sum(vals) if vals else None))
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["X", "Y"]), st.integers(1, 40), st.integers(-5, 5)),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])))
def test_top_k_per_group_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "City string, Act_ID bigint, total bigint")
    got = top_k_per_group(df, ["City"], [F.col("total").desc(), F.col("Act_ID").asc()], 3,
                          spread_by=["Act_ID"], buckets=4)
    want = []
    for city in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == city), key=lambda r: (-r[2], r[1]))[:3]
        want += [(city, r[1], r[2], i + 1) for i, r in enumerate(ranked)]
    assert sorted((r["City"], r["Act_ID"], r["total"], r["rank"]) for r in got.collect()) == sorted(want)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 30)), min_size=1, max_size=40))
def test_connected_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = {n: c for n, c in _union_find(edges).items()
            if any(n in (a, b) and a != b for a, b in edges)}
    assert got == want


def test_long_chain_converges(spark):
    edges = [(i, i + 1) for i in range(1, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(
        edges, "src bigint, dst bigint")).collect()}
    assert set(got.values()) == {1} and len(got) == 200


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=6)), min_size=1, max_size=20),
       st.sampled_from([1, 3, 16]))
def test_city_bucket_is_in_range_and_a_function_of_the_city(spark, cities, buckets):
    df = spark.createDataFrame([(c,) for c in cities], "City string")
    got = [(r["City"], r["b"]) for r in df.select("City", city_bucket("City", buckets).alias("b")).collect()]
    assert all(b is not None and 0 <= b < buckets for _, b in got)
    by_city = defaultdict(set)
    for c, b in got:
        by_city[c].add(b)
    assert all(len(bs) == 1 for bs in by_city.values())
