"""Bounded, repeatable training samples."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """What ``fit`` learns from ``sample``, computed in one task.

    The sample must be bounded, as that of :func:`bounded_sample` is.  Only the
    model reaches the driver, and a lost executor repeats the training.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(pa.Table.from_batches(rows)))])], ["model"])
    learned = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(learned[0]["model"]) if learned else fit(sample.limit(0).toArrow())


def bounded_sample(rows: DataFrame, stratum: str, key: Column, per_stratum: int, strata: int = 200) -> DataFrame:
    """About ``per_stratum`` rows of each value of ``stratum``, chosen by the hash of ``key``.

    Only the ``strata`` most frequent values are sampled, such as labels or languages.
    """
    frequent = rows.where(F.col(stratum).isNotNull()).groupBy(stratum).count().orderBy(F.desc("count"), stratum).limit(strata)
    counts = {r[0]: r[1] for r in frequent.collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for value, n in sorted(counts.items())
                           for x in (value, min(1.0, per_stratum / n))])[F.col(stratum)]
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(place < share).limit(2 * per_stratum * len(counts))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart for evaluation: a quarter, chosen by its id."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
