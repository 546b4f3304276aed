"""The monthly spend report kept current, and how it changes with every delivery.

A row is in the report while the running spend of its city, month and first
name is exactly the target.  That sum only moves when a batch brings rows for
the same city and month.  So the report of every batch follows from sums by
city, month, first name and batch, without computing any report as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions import null_safe_equal
from feedwright.plans.arrivals import arriving_rows, in_batches
from feedwright.plans.job import ENRICHED_SCHEMA, BatchLog
from feedwright.plans.report import REPORT_TARGET, select_report_columns
from feedwright.schemas import REPORT_COLUMNS
from feedwright.session import materialize
from feedwright.sources.feeds import Feeds

_PLACE = ("City", "Month")
_NAME = (*_PLACE, "First_NM")
#: Running sums that are held at once while looking for the target.
_GRID = 1 << 20
#: Equal report rows that one step of :meth:`StoredReport.read` writes out.
_COPIES = 100_000


def _by_name(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_NAME, F.col("arrived").alias("batch")).agg(F.sum("Tran_Amt").alias("amount"))


def _blocks_near(cells: DataFrame, target: Decimal) -> DataFrame:
    """Blocks of batches, from ``since`` up to before ``until``, in which a name's running spend stands at ``target``.

    Each city and month is one group of at most one cell for each name and batch.  Its running sums
    are taken over a grid of names and batches, some names at a time.  They are cents modulo 2**64, so
    no amount overflows.
    """
    goal, grid_size, number = int(target * 100), _GRID, cells.schema["batch"].dataType.simpleString()

    def blocks(place: pa.Table) -> pa.Table:
        names = place["First_NM"].combine_chunks().dictionary_encode("encode")
        order = pc.array_sort_indices(names.dictionary, null_placement="at_start").to_numpy()
        row = np.argsort(order)[names.indices.to_numpy()]
        batches, column = np.unique(place["batch"].to_numpy(), return_inverse=True)
        amounts = pc.fill_null(place["amount"].combine_chunks(), Decimal("0.00"))
        cents = np.frombuffer(amounts.buffers()[1], "<i8")[::2][amounts.offset:][:len(amounts)]
        # A sum of nothing but nulls is null.  Only a target of 0 can tell it from a sum.
        values = [cents] if goal else [cents, pc.is_valid(place["amount"]).to_numpy().astype(np.int64)]
        by_row = np.argsort(row, kind="stable")
        step = max(1, grid_size // len(batches))
        before, found = np.zeros((len(values), len(batches)), np.int64), []
        for low in range(0, len(order), step):
            own = by_row[slice(*np.searchsorted(row, [low, low + step], sorter=by_row))]
            grid = np.zeros((len(values), min(step, len(order) - low), len(batches)), np.int64)
            for part, value in zip(grid, values):
                np.add.at(part, (row[own] - low, column[own]), value[own])
            grid[:, 0] += before
            np.cumsum(grid, axis=1, out=grid)
            before = grid[:, -1].copy()
            np.cumsum(grid, axis=2, out=grid)
            hit = (grid[0] == goal) & (grid[-1] > 0 if len(values) > 1 else True)
            turns = np.diff(hit.astype(np.int8), axis=1, prepend=0, append=0)
            (name, since), (_, until) = np.nonzero(turns == 1), np.nonzero(turns == -1)
            found.append(np.stack([order[name + low].astype(np.int64), since, until]))
        name, since, until = np.concatenate(found, axis=1)
        kind, same = place.schema.field("batch").type, np.zeros(len(name), np.int64)
        return pa.table({
            "City": place["City"].take(same), "Month": place["Month"].take(same), "First_NM": names.dictionary.take(name),
            "since": pa.array(batches[since], kind), "until": pa.array(np.append(batches, 0)[until], kind, mask=until == len(batches))})
    return cells.groupBy(*_PLACE).applyInArrow(blocks, f"City string, Month int, First_NM string, since {number}, until {number}")


def target_spans(sums: DataFrame, target: Decimal = REPORT_TARGET) -> DataFrame:
    """When the running spend of a name stands at ``target``: ``since`` a batch and before batch ``until``.

    ``sums`` has ``amount`` by city, month, first name and ``batch``.  ``until`` is null for a sum that
    stays.  Nothing but these sums is shuffled.
    """
    return _blocks_near(sums.select(*_NAME, "batch", F.col("amount").cast("decimal(38,2)").alias("amount")), target)


def _changes(rows: DataFrame, spans: DataFrame, target: Decimal) -> DataFrame:
    """Report rows that come or go with a batch, from enriched rows and the spans of their names.

    The spans are written first, so Spark knows their size when it plans the join: if
    few names ever stand at the target, the rows stay where they are.
    """
    spans = materialize(spans, "target_spans").toDF("_city", "_month", "_name", "since", "until")
    shown = rows.join(spans, null_safe_equal([F.col(c) for c in _NAME], [F.col(c) for c in ("_city", "_month", "_name")])
                      & (F.coalesce(F.col("arrived") < F.col("until"), F.lit(True))))
    events = F.array(F.struct(F.greatest("since", "arrived").alias("batch_no"), F.lit(1).alias("n")),
                     F.struct(F.col("until").alias("batch_no"), F.lit(-1).alias("n")))
    columns = [c for c in REPORT_COLUMNS if c != "Monthly_Spent"]
    moves = shown.select(*columns, F.explode(events).alias("event")).select(*columns, "event.*").where("batch_no is not null") \
        .groupBy("batch_no", *columns).agg(F.sum("n").alias("n")).where("n != 0")
    return moves.withColumn("Monthly_Spent", F.lit(target).cast("decimal(28,2)")).select(
        "batch_no", F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), *REPORT_COLUMNS, F.abs("n").alias("copies"))


def report_drift(feeds: Feeds, batches: Sequence[int], target: Decimal = REPORT_TARGET) -> DataFrame:
    """Report rows that each batch adds or removes, against the report of the batch before.

    Feeds have ``load_batch``, and ``batches`` is the delivery calendar.  Returns ``batch_no``,
    ``change`` (``added`` or ``removed``), the report's columns and ``copies``.  Equal report rows
    count together, and a row that comes and goes within a batch does not show.
    """
    if not batches:
        batches = [0]
    rows = in_batches(arriving_rows(feeds, None, max(batches)), "arrived", batches)
    rows = materialize(select_report_columns(rows, extra=("arrived",)), "drift_rows")
    return _changes(rows, target_spans(_by_name(rows), target), target)


class StoredReport:
    """The monthly spend report, stored so that it is right after every delivery batch.

    Each run adds one folder, named by its last batch, to three Parquet tables: ``rows``
    (the enriched rows that arrived), ``sums`` (their amounts by city, month, first name and
    batch) and ``changes`` (report rows that a batch adds or removes).  The report after a
    batch is what the changes up to it add up to.

    A run works out running sums only for cities and months with new rows, and
    from stored sums.  It reads earlier rows only to pick those of names that reach
    or leave the target.  What a stopped run has written is never read.
    """

    def __init__(self, spark: SparkSession, folder: str, target: Decimal = REPORT_TARGET):
        self.spark, self.folder, self.target = spark, folder.rstrip("/"), target
        self.log = BatchLog(spark, f"{self.folder}/commits")

    def _stored(self, table: str, runs: Sequence[int]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/{table}/upto={run}" for run in runs])

    def _store(self, table: str, run: int, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{table}/upto={run}")
        return self._stored(table, [run])

    def refresh(self, feeds: Feeds, batches: Sequence[int]) -> list[int]:
        """Take in those of ``batches`` that come after the last run; returns them.

        A backlog is one run, because each row belongs to the batch of its arrival.
        """
        runs = sorted(self.log.committed())
        last = runs[-1] if runs else None
        todo = sorted(b for b in set(batches) if last is None or b > last)
        if not todo:
            return []
        run = todo[-1]
        arrived = in_batches(arriving_rows(feeds, last, run), "arrived", todo)
        rows = self._store("rows", run, select_report_columns(arrived, extra=("arrived",)))
        sums = self._store("sums", run, _by_name(rows))
        if runs:
            touched = sums.select(*_PLACE).distinct().toDF("_city", "_month")
            same_place = null_safe_equal([F.col(c) for c in _PLACE], [F.col("_city"), F.col("_month")])
            # All that came before is one step, the state at the end of the last run.
            earlier = self._stored("sums", runs).join(touched, same_place, "left_semi").withColumn("batch", F.lit(last))
            sums = sums.unionByName(earlier)
        changes = _changes(self._stored("rows", [*runs, run]), target_spans(sums, self.target), self.target)
        self._store("changes", run, changes if last is None else changes.where(F.col("batch_no") > last))
        self.log.commit([run])
        return todo

    def changes(self) -> DataFrame:
        """What each batch added to the report or removed, as :func:`report_drift` gives it."""
        runs = sorted(self.log.committed())
        if runs:
            return self._stored("changes", runs)
        report = [ENRICHED_SCHEMA[c] if c in ENRICHED_SCHEMA.fieldNames() else T.StructField(c, T.DecimalType(28, 2))
                  for c in REPORT_COLUMNS]
        return self.spark.createDataFrame([], T.StructType([
            T.StructField("batch_no", T.IntegerType()), T.StructField("change", T.StringType()), *report,
            T.StructField("copies", T.LongType())]))

    def read(self, as_of: int | None = None) -> DataFrame:
        """The report after the last run, or as it was after batch ``as_of``."""
        changes = self.changes()
        if as_of is not None:
            changes = changes.where(F.col("batch_no") <= as_of)
        signed = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
        rows = changes.groupBy(*REPORT_COLUMNS).agg(F.sum(signed).alias("n")).where("n > 0")
        # Two steps, so that a row with very many copies never is one long array.
        parts = F.expr(f"explode(transform(sequence(0, (n - 1) div {_COPIES}), i -> least({_COPIES}, n - i * {_COPIES})))")
        return rows.select(*REPORT_COLUMNS, parts.alias("n")) \
            .select(*REPORT_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).select(*REPORT_COLUMNS)
