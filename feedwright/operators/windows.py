"""Running sums and top-k that stay balanced when one group is huge.

A window partition cannot be split by Spark: every row of one
``partitionBy`` key is sorted and scanned by a single task.  The operators
here reshape the work so that no task has to hold a whole hot group:

* :func:`running_sum_by_ties` (RANGE frame, equal order values share a value)
  first sums each (partition, order value) group with a map-side-combined
  aggregate, runs the window over those sums, and joins the result back.
* :func:`running_balance` (ROWS frame in a total order) uses a plain window for
  groups that one task can sort.  It splits each larger group by a
  coarse and a fine prefix of the order (day, then timestamp), computes
  offsets over the small per-prefix totals, and adds them to a window that
  only spans rows sharing one fine prefix.
* :func:`top_k_per_group` ranks within hash sub-groups first, then ranks the
  at most ``k * buckets`` survivors per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions import null_safe_equal

UNBOUNDED = Window.unboundedPreceding
#: Rows of a group that one task sorts in :func:`running_balance`.
ROWS_IN_ONE_TASK = 100_000


def sum_type(df: DataFrame, value: str) -> T.DataType:
    """Type of ``SUM(value)``: decimals widen by ten digits (capped at 38),
    whole numbers become bigint and fractions double."""
    t = df.schema[value].dataType
    if isinstance(t, T.DecimalType):
        return T.DecimalType(min(38, t.precision + 10), t.scale)
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    return T.DoubleType()


def group_running_sums(df: DataFrame, partition_by: Sequence[str], order_by: str, value: str,
                       out: str) -> DataFrame:
    """One row per (partition, ``order_by`` value) with the running sum ``out``
    of ``value`` up to and including that order value (nulls first).

    The result has the type ``SUM(value)`` would have over the rows (for
    decimal(18,2) amounts, decimal(28,2)); float amounts stay floating point.
    The per-value sums are a map-side-combined aggregate; the window then
    runs over at most one row per distinct order value of each partition.
    """
    keys = list(partition_by) + [order_by]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_group_sum"))
    w = Window.partitionBy(*partition_by).orderBy(F.col(order_by).asc_nulls_first()) \
        .rowsBetween(UNBOUNDED, Window.currentRow)
    return sums.withColumn(out, F.sum("_group_sum").over(w).cast(sum_type(df, value))).drop("_group_sum")


def running_sum_by_ties(df: DataFrame, partition_by: Sequence[str], order_by: str, value: str,
                        out: str, keep: Column | str | None = None) -> DataFrame:
    """Adds ``out`` = sum of ``value`` over the row's partition up to and
    including every row whose ``order_by`` value is equal or earlier.

    Order is ascending, nulls first, strings by code point; rows with equal
    ``order_by`` share one value (SQL ``RANGE UNBOUNDED PRECEDING``).  Null
    values are skipped; a frame of only nulls gives null.

    ``keep`` is an optional predicate on ``out`` and the partition columns;
    it is applied to the per-value sums before they are joined back, so only
    the matching groups travel to the final join.
    """
    keys = list(partition_by) + [order_by]
    sums = group_running_sums(df, partition_by, order_by, value, out)
    if keep is not None:
        sums = sums.where(keep)
    renamed = sums.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], out)
    cond = null_safe_equal([df[k] for k in keys], [renamed[f"_k{i}"] for i in range(len(keys))])
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"_k{i}" for i in range(len(keys))])


def running_balance(df: DataFrame, group: str, time_col: str, tie_breakers: Sequence[str],
                    value: Column, out: str, result_type: str = "decimal(28,2)",
                    rows_in_one_task: int = ROWS_IN_ONE_TASK) -> DataFrame:
    """Adds ``out`` = running sum of ``value`` per ``group`` in the total order
    (``time_col``, ``*tie_breakers``), each ascending with nulls first,
    up to and including the row (SQL ``ROWS UNBOUNDED PRECEDING``).

    Rows equal in every order column are interchangeable, so the output
    multiset is fixed.  Groups of up to ``rows_in_one_task`` rows are shuffled once, for
    one window.  The few larger ones are spread over many tasks (see :func:`_spread_balance`).
    """
    # At most one row for every ``rows_in_one_task`` rows of the table.
    large = df.groupBy(F.col(group).alias("_large")).agg(F.count(F.lit(1)).alias("_rows")) \
        .where(F.col("_rows") > rows_in_one_task).select("_large")
    is_large = F.col(group).eqNullSafe(F.col("_large"))
    in_order = Window.partitionBy(group).orderBy(*[F.col(c).asc_nulls_first() for c in (time_col, *tie_breakers)]) \
        .rowsBetween(UNBOUNDED, Window.currentRow)
    plain = df.join(F.broadcast(large), is_large, "left_anti") \
        .withColumn(out, F.sum(value).over(in_order).cast(result_type))
    return plain.unionByName(_spread_balance(df.join(F.broadcast(large), is_large, "left_semi"), group, time_col,
                                             tie_breakers, value, out, result_type))


def _spread_balance(df: DataFrame, group: str, time_col: str, tie_breakers: Sequence[str], value: Column, out: str,
                    result_type: str) -> DataFrame:
    """:func:`running_balance` for groups too large for one task.  Work is split three ways:

    1. totals per (group, day, timestamp, first tie breaker) and above - aggregates;
    2. offsets of each day in its group, each timestamp in its day and each
       first tie breaker in its timestamp - windows over those small totals;
    3. a row-level window per (group, timestamp, first tie breaker) plus that
       offset, joined on the same keys the window is partitioned by.

    Rows without a time share one timestamp, so the first tie breaker should
    have many values, as a delivery batch does.
    """
    v = "_v"
    day = "_day"
    first = tie_breakers[0]
    base = df.withColumn(v, value).withColumn(day, F.to_date(F.col(time_col)))
    per_first = base.groupBy(group, day, time_col, first).agg(F.sum(v).alias("_first_total"))
    per_ts = per_first.groupBy(group, day, time_col).agg(F.sum("_first_total").alias("_ts_total"))
    per_day = per_ts.groupBy(group, day).agg(F.sum("_ts_total").alias("_day_total"))
    day_w = Window.partitionBy(group).orderBy(F.col(day).asc_nulls_first()).rowsBetween(UNBOUNDED, -1)
    per_day = per_day.withColumn("_day_offset", F.coalesce(F.sum("_day_total").over(day_w), F.lit(0)))
    ts_w = Window.partitionBy(group, day).orderBy(F.col(time_col).asc_nulls_first()) \
        .rowsBetween(UNBOUNDED, -1)
    per_ts = per_ts.withColumn("_ts_prior", F.coalesce(F.sum("_ts_total").over(ts_w), F.lit(0)))
    stamps = per_ts.join(per_day, null_safe_equal([per_ts[group], per_ts[day]],
                                                   [per_day[group], per_day[day]]), "inner") \
        .select(per_ts[group].alias("_sg"), per_ts[time_col].alias("_st"),
                (F.col("_day_offset") + F.col("_ts_prior")).alias("_ts_offset"))
    first_w = Window.partitionBy(group, time_col).orderBy(F.col(first).asc_nulls_first()) \
        .rowsBetween(UNBOUNDED, -1)
    per_first = per_first.withColumn("_first_prior", F.coalesce(F.sum("_first_total").over(first_w), F.lit(0)))
    offsets = per_first.join(stamps, null_safe_equal([per_first[group], per_first[time_col]],
                                                     [stamps["_sg"], stamps["_st"]]), "inner") \
        .select(per_first[group].alias("_g"), per_first[time_col].alias("_t"), per_first[first].alias("_f"),
                (F.col("_ts_offset") + F.col("_first_prior")).alias("_offset"))
    row_w = Window.partitionBy(group, time_col, first).orderBy(
        *[F.col(c).asc_nulls_first() for c in tie_breakers]).rowsBetween(UNBOUNDED, Window.currentRow)
    rows = base.withColumn("_local", F.sum(v).over(row_w))
    joined = rows.join(offsets, null_safe_equal([rows[group], rows[time_col], rows[first]],
                                                [offsets["_g"], offsets["_t"], offsets["_f"]]), "inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast(result_type)) \
        .drop(v, day, "_g", "_t", "_f", "_offset", "_local")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    spread_by: Sequence[str], buckets: int = 64, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), ranked 1..k.

    Rows are first ranked inside ``buckets`` hash sub-groups of each group
    (hashing ``spread_by``), keeping the top ``k`` of each; the final ranking
    then sees at most ``k * buckets`` rows per group.  Exact, because a row in
    the group's top ``k`` is also in its sub-group's top ``k``.
    """
    sub = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = (df.withColumn("_bucket", sub)
                 .withColumn("_r", F.row_number().over(first))
                 .where(F.col("_r") <= k).drop("_r", "_bucket"))
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k)
