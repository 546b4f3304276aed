"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01")) if v == v.to_integral_value() or v.as_tuple().exponent >= -2 else v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def rows_of_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(folder).execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(v) for v in r) for r in cur.fetchall()]


def rows_of_df(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str) -> int:
    """The Spark frame and the SQL give the same columns and the same multiset of rows."""
    names, got = rows_of_df(df)
    sql_names, want = rows_of_sql(folder, sql)
    assert [n.lower() for n in names] == [n.lower() for n in sql_names], (names, sql_names)
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert g == w, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
    return len(got)
