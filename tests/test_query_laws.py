"""Jobs whose result is not fixed by SQL: error bounds, brute force and laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedwright import queries as q
from feedwright.operators import joins
from feedwright.plans import quality

from .conftest import data_dir
from .oracle import rows_of_sql


def _table(folder: str, name: str):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_first_name_variants_brute_force(spark, folder):
    names = [r["First_NM"] for r in _table(folder, "cust_feed") if r["First_NM"] is not None]
    forms = defaultdict(Counter)
    for n in names:
        forms[quality.name_normal_form(n)][n] += 1
    want = {f: (len(c), sum(c.values()), sorted(c)) for f, c in forms.items() if len(c) >= 2}
    got = {r["normal_form"]: (r["n_variants"], r["n_rows"], list(r["variants"]))
           for r in q.first_name_variants(spark, folder).collect()}
    assert got == want


def _households(folder):
    rows = [r for r in _table(folder, "cust_feed") if r["Act_ID"] is not None]
    parent = {r["Act_ID"]: r["Act_ID"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_addr = defaultdict(set)
    for r in rows:
        if r["Addr_ID"] is not None:
            by_addr[r["Addr_ID"]].add(r["Act_ID"])
    for accts in by_addr.values():
        first = min(accts)
        for a in accts:
            ra, rb = find(a), find(first)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    label = {a: find(a) for a in parent}
    size = Counter(label.values())
    return {a: (h, size[h]) for a, h in label.items()}


def test_household_clusters_brute_force(spark, folder):
    want = _households(folder)
    got = {r["Act_ID"]: (r["household_id"], r["household_size"])
           for r in q.household_clusters(spark, folder).collect()}
    assert got == want


def test_household_spend_totals_brute_force(spark, folder):
    homes = _households(folder)
    n, spend = Counter(), defaultdict(list)
    for r in _table(folder, "tran_feed"):
        if r["Act_ID"] in homes:
            h = homes[r["Act_ID"]][0]
            n[h] += 1
            if r["Tran_Amt"] is not None:
                spend[h].append(r["Tran_Amt"])
    want = {h: (s, n[h], sum(spend[h]) if spend[h] else None) for h, s in set(homes.values())}
    got = {r["household_id"]: (r["household_size"], r["n_tran"], r["spend"])
           for r in q.household_spend_totals(spark, folder).collect()}
    assert got == want


def _enriched_rows(folder):
    return Counter(tuple(r) for r in rows_of_sql(folder, joins.ENRICH_TRANSACTIONS_SQL)[1])


def test_row_key_assign_laws(spark, folder):
    rows = q.row_key_assign(spark, folder).collect()
    keys = [r["key"] for r in rows]
    assert None not in keys and len(keys) == len(set(keys))
    assert Counter(tuple(r)[1:] for r in rows) == _enriched_rows(folder)
    again = q.row_key_assign(spark, folder).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_keyed_table_load_round_trip(spark, folder):
    got = q.keyed_table_load(spark, folder)
    assert got.columns == ["key", "First_NM", "Last_NM", "Income", "Addr_ID", "City", "Pst_CD",
                           "Act_ID", "Tran_Amt", "Tran_DT"]
    rows = got.collect()
    assert len({r["key"] for r in rows}) == len(rows)
    flat = Counter((r["First_NM"], r["Last_NM"], r["Act_ID"], r["Income"], r["Addr_ID"], r["City"],
                    r["Pst_CD"], r["Tran_Amt"], r["Tran_DT"]) for r in rows)
    want = Counter(tuple(v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "strftime") else v for v in r)
                   for r in _enriched_rows(folder).elements())
    assert flat == want


def test_map_families_layout(spark, folder):
    fams = q.map_families(spark, folder)
    assert fams.schema.simpleString() == (
        "struct<key:string,Customer:struct<First_NM:string,Last_NM:string,Income:bigint>,"
        "Address:struct<Addr_ID:string,City:string,Pst_CD:string>,"
        "Tran:struct<ACC_ID:bigint,Tran_Amt:decimal(18,2),Tran_DT:string>>")
    assert fams.where(F.col("Customer").isNull() | F.col("Address").isNull() | F.col("Tran").isNull()).count() == 0
    assert fams.count() == sum(_enriched_rows(folder).values())


def test_write_enriched_parquet_fails_on_existing_target(spark, folder):
    from feedwright.plans.job import write_enriched
    from feedwright.session import new_work_dir
    target = new_work_dir(spark, "existing")
    enriched = q.enriched(spark, folder)
    first = write_enriched(enriched, target).count()
    with pytest.raises(Exception):
        write_enriched(enriched, target)
    assert spark.read.parquet(target).count() == first


def test_decimal_amounts_survive(spark, folder):
    amounts = {r["Tran_Amt"] for r in q.write_enriched_parquet(spark, folder).collect()}
    assert all(a is None or isinstance(a, Decimal) for a in amounts)
