"""Column naming, key filtering and exact-repeat removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name positional columns (``_c0``, ``_c1``, ...) and drop extra trailing ones.

    Raises ``ValueError`` when the frame has fewer columns than names.
    """
    if len(df.columns) < len(names):
        raise ValueError(f"expected at least {len(names)} columns, got {len(df.columns)}")
    return df.select([F.col(c).alias(n) for c, n in zip(df.columns, names)])


def key_filter(keys: Sequence[str]):
    """Predicate that holds when every key column is non-null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key column is null.

    Only true nulls drop a row: an empty or blank string is a value.  The
    ``IsNotNull`` filters reach the Parquet scan as pushed filters.
    """
    return df.where(key_filter(keys))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact-repeat removal over ``columns`` (null equals null).

    Spark plans this as a hash aggregate with a map-side partial step, so a
    group of copies holding a large share of the rows is collapsed before the
    shuffle instead of landing whole on one task.
    """
    return df.select(*columns).dropDuplicates(list(columns))
