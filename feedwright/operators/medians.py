"""Exact medians of groups of any size.

Equal values are counted first.  Counts by coarse value range then say in which
range the middle of each group lies, and only the values of that range are
ordered.  No task orders a whole group, so one that holds a large share of all
rows is as cheap as its ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of a value range.  Money in cents has at most 100 times as many values in one.
RANGE = 64


def medians(values: DataFrame, group: str, value: str, name: str = "median", weight: str | None = None) -> DataFrame:
    """``group`` and ``name``: the middle value of each group, or the mean of the two middle ones.

    ``value`` is a decimal.  Rows where it or the group is null do not count.  ``weight`` is a
    column that says how often a row counts.
    """
    times = F.count("*") if weight is None else F.sum(weight)
    counted = values.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group, value).agg(times.alias("_n")) \
        .withColumn("_range", F.floor(F.col(value) / RANGE))
    before = (Window.unboundedPreceding, -1)
    ranges = counted.groupBy(group, "_range").agg(F.sum("_n").alias("_in_range"))
    own = Window.partitionBy(group)
    placed = ranges.withColumn("_before", F.coalesce(F.sum("_in_range").over(own.orderBy("_range").rowsBetween(*before)), F.lit(0))) \
        .withColumn("_all", F.sum("_in_range").over(own))
    # The middle rows, counted from 0; the same one twice if their number is odd.
    middle = placed.withColumn("_at", F.explode(F.array(F.expr("(_all - 1) div 2"), F.expr("_all div 2")))) \
        .where((F.col("_at") >= F.col("_before")) & (F.col("_at") < F.col("_before") + F.col("_in_range"))) \
        .groupBy(group, "_range", "_before").agg(F.collect_list("_at").alias("_places"))
    inside = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(*before)
    ordered = counted.join(middle, [group, "_range"]) \
        .withColumn("_start", F.col("_before") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    hits = F.size(F.filter("_places", lambda at: (at >= F.col("_start")) & (at < F.col("_start") + F.col("_n"))))
    return ordered.withColumn("_hits", hits).where("_hits > 0").groupBy(group) \
        .agg((F.sum(F.col(value) * F.col("_hits")) / 2).alias(name))
