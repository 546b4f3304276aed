"""Embedding columns: which vectors can be compared, and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Integer vectors are 256 times the stored ones, rounded down.
SCALE = 256
#: Components stay below this, so that sums of products fit 64 bits.
LARGEST = float(1 << 19)


def is_finite(vector: Column, below: float = float("inf")) -> Column:
    """Whether a vector exists and all its components are numbers smaller than ``below`` in size.

    False for a null vector; an empty one is finite.
    """
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < below, F.lit(False))), F.lit(False))


def to_integers(vector: Column) -> Column:
    """``floor(256 * x)`` of every component of a vector below :data:`LARGEST`."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))


def matrix(lists: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """One row for each list, at least ``width`` wide; shorter lists end in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    width = max(width, int(sizes.max(initial=0)))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), values.dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; as floating point where that is exact, which is faster."""
    size = max((float((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for x in (left, right)))
    kind = np.float32 if size < 1 << 24 else np.float64 if size < 1 << 53 else np.int64
    return left.astype(kind) @ right.astype(kind).T
