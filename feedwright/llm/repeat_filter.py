"""A Bloom filter of the keys that occur more than once, as a small DataFrame.

The first pass counts how many rows fall on each filter cell and keeps the
cells hit at least twice.  In the second pass a row whose cells are not all
kept is certainly unique; any other row possibly repeats.  Nothing that
repeats is ever missed.

The filter has ``words`` rows of 64 cells at most, whatever the input, so it
can always be broadcast.  On inputs far larger than the filter more rows
count as possibly repeated; results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the filter: 2**20 words of 64 cells, about 16 MB when broadcast.
FILTER_WORDS = 1 << 20


def _cells(key: Column, words: int) -> dict[str, Column]:
    second = F.xxhash64(key, F.lit(1))
    return {"_word": F.pmod(F.xxhash64(key), F.lit(words)).cast("int"),
            "_cell1": F.pmod(second, F.lit(64)).cast("int"),
            "_cell2": F.pmod(F.shiftright(second, 8), F.lit(64)).cast("int")}


def _pack(cells: DataFrame) -> DataFrame:
    return cells.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _cell)")).alias("_bits"))


def repeated_keys(rows: DataFrame, key: str, words: int = FILTER_WORDS) -> DataFrame:
    """The filter of the values of ``key`` that occur in two rows or more."""
    cells = rows.select(*[c.alias(n) for n, c in _cells(F.col(key), words).items()]) \
        .select("_word", F.explode(F.array_distinct(F.array("_cell1", "_cell2"))).alias("_cell"))
    return _pack(cells.groupBy("_word", "_cell").count().where("count > 1"))


def listed_keys(rows: DataFrame, key: str, words: int = FILTER_WORDS) -> DataFrame:
    """The filter of all values of ``key``."""
    cells = rows.select(*[c.alias(n) for n, c in _cells(F.col(key), words).items()]) \
        .select("_word", F.explode(F.array("_cell1", "_cell2")).alias("_cell"))
    return _pack(cells)


def mark(rows: DataFrame, key: str, filter_rows: DataFrame, name: str, words: int = FILTER_WORDS) -> DataFrame:
    """``rows`` with boolean column ``name``: false means the key is certainly not in the filter."""
    inside = (F.expr("bit_get(_bits, _cell1)") == 1) & (F.expr("bit_get(_bits, _cell2)") == 1)
    return (rows.withColumns(_cells(F.col(key), words)).join(F.broadcast(filter_rows), "_word", "left")
            .withColumn(name, F.coalesce(inside, F.lit(False)))
            .drop("_word", "_bits", "_cell1", "_cell2"))
