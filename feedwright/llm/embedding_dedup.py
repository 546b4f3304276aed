"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, and its hash
is the axis it then lies closest to.  Similar vectors share such hashes far
more often than others.  Each table joins several hashes to one bucket key, and
a vector also goes to the buckets it missed most narrowly.  Vectors that meet
in a bucket are compared exactly.

Equal vectors are hashed once.  A bucket with many vectors is split into
blocks, and every pair of blocks is a task of its own.  Tasks return sums and
one link for each vector, never the pairs, so a large group of copies stays
as small as its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.vectors import is_finite, matrix
from feedwright.operators.graph import connected_components
from feedwright.session import materialize

TABLES = 4
#: Hashes joined to one key, and buckets a vector goes to in each table.
HASHES = 2
PROBES = 3
#: Vectors of one bucket that a task compares with as many others.
BLOCK_ROWS = 2048
#: Rows hashed at once, rows of small buckets compared at once, and bucket rows of a task.
HASH_ROWS = 512
SMALL_ROWS = 256
TASK_ROWS = 1 << 13


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of the last axis, whose length is a power of two."""
    size, half = rows.shape[-1], 1
    while half < size:
        pairs = rows.reshape(*rows.shape[:-1], size // (2 * half), 2, half)
        rows = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(rows.shape)
        half *= 2
    return rows / np.sqrt(size)


@lru_cache(maxsize=4)
def _signs(tables: int, hashes: int, size: int) -> np.ndarray:
    return np.random.default_rng(11).choice([-1.0, 1.0], (3, tables, hashes, size)).astype(np.float32)


def bucket_keys(unit: np.ndarray, tables: int = TABLES, hashes: int = HASHES, probes: int = PROBES) -> np.ndarray:
    """Keys of the buckets of every row, by table and probe; keys of different tables differ."""
    size = 1 << max(1, (unit.shape[1] - 1).bit_length())
    turned = np.zeros((len(unit), tables, hashes, size), np.float32)
    turned[..., :unit.shape[1]] = unit[:, None, None, :]
    for signs in _signs(tables, hashes, size):
        turned = _hadamard(turned * signs)
    length = np.abs(turned)
    closest = min(3, size)
    axes = np.argpartition(length, size - closest, axis=-1)[..., -closest:]
    axes = np.take_along_axis(axes, np.lexsort((axes, -np.take_along_axis(length, axes, -1)), axis=-1), -1)
    near = np.take_along_axis(length, axes, -1)
    codes = 2 * axes + (np.take_along_axis(turned, axes, -1) < 0)
    missed = (near[..., :1] - near) ** 2
    # Every choice of one of the closest axes for each hash, by how narrowly it was missed.
    choices = np.array(list(product(range(axes.shape[-1]), repeat=hashes)))
    loss = sum(missed[:, :, h, choices[:, h]] for h in range(hashes))
    best = choices[np.argsort(loss, axis=-1, kind="stable")[..., :probes]]
    keys = np.broadcast_to(np.arange(tables, dtype=np.int64)[:, None], best.shape[:3])
    for h in range(hashes):
        keys = keys * (2 * size) + np.take_along_axis(codes[:, :, h], best[..., h], -1)
    return keys


def _link(unit: np.ndarray, copies: np.ndarray, keys: np.ndarray, key: np.ndarray, bucket: np.ndarray,
          part: np.ndarray, minimum: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row of some buckets: how many others it links with here, and the first row of its group.

    A pair that meets in several buckets counts only in the one with the smallest
    key.  Rows of a negative ``part`` are compared with each other, and the rest
    with those of another part.
    """
    linked = (unit @ unit.T >= minimum) & (bucket[:, None] == bucket)
    linked &= (part < 0) | (part[:, None] != part)
    np.fill_diagonal(linked, False)
    links = np.zeros(len(unit), np.int64)
    left, right = np.nonzero(linked)
    for low in range(0, len(left), 1 << 16):
        a, b = left[low:low + (1 << 16)], right[low:low + (1 << 16)]
        shared = keys[a][:, :, :, None] == keys[b][:, :, None, :]
        first = np.where(shared, keys[a][:, :, :, None], np.iinfo(np.int64).max).min(axis=(1, 2, 3))
        links += np.bincount(a, np.where(first == key[a], copies[b], 0), len(unit)).astype(np.int64)
    group = np.arange(len(unit))
    np.fill_diagonal(linked, True)
    while len(left):
        lower = np.where(linked, group, len(unit)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            break
        group = lower
    return links, group


def link_vectors(classes: DataFrame, minimum: float, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``node``, ``links`` and ``other`` from the buckets in which a vector has links.

    ``classes`` has ``node``, ``copies`` and ``vector``.  The sum of ``links`` over the
    buckets is the number of rows that the vector links with, and the pairs of ``node`` and
    ``other`` connect the same groups as all links.
    """
    width = classes.agg(F.max(F.size("vector")).alias("width")).first()["width"] or 0

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), HASH_ROWS):
                part = batch.slice(low, HASH_ROWS)
                keys = bucket_keys(unit_rows(matrix(part.column("vector"), width)), tables, HASHES, probes)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * keys[0].size), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "keys"])
    hashed = materialize(classes.select("node", "copies", "vector").mapInArrow(
        hash_rows, f"node long, copies long, vector {dict(classes.dtypes)['vector']}, keys array<long>"), "vector_hashes")
    keyed = hashed.withColumn("key", F.explode("keys"))
    # Written first, so that Spark knows its size when it plans the join.
    sizes = keyed.groupBy("key").count().where(F.col("count") > BLOCK_ROWS)
    split = materialize(sizes.select("key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("parts")), "large_buckets")
    tasks = 1 + hashed.count() * tables * probes // TASK_ROWS
    whole = F.col("parts").isNull()
    placed = keyed.join(split, "key", "left") \
        .withColumn("part", F.when(whole, -1).otherwise(F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))) \
        .withColumn("other", F.explode(F.when(whole, F.array(F.lit(-1))).otherwise(F.expr("sequence(0, parts - 1)")))) \
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}) \
        .withColumn("part", F.when(F.col("low") == F.col("high"), -1).otherwise(F.col("part"))) \
        .withColumn("task", F.when(whole, F.pmod(F.xxhash64("key"), F.lit(tasks))).otherwise(F.xxhash64("key", "low", "high")))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(n, "ascending") for n in ("key", "low", "high", "node")])
        nodes, copies, key, part, low, high = (rows.column(n).to_numpy() for n in ("node", "copies", "key", "part", "low", "high"))
        keys = matrix(rows.column("keys")).reshape(len(rows), tables, -1)
        unit = unit_rows(matrix(rows.column("vector"), width))
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(key) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)]))
        bucket = np.searchsorted(starts, np.arange(len(rows)), "right")
        ends, at, found = np.append(starts[1:], len(rows)), 0, []
        while at < len(rows):
            # As many whole buckets as make up a small block, or one large bucket.
            to = int(ends[max(np.searchsorted(ends, at + SMALL_ROWS, "right") - 1, bucket[at] - 1)])
            own = slice(at, to)
            links, group = _link(unit[own], copies[own], keys[own], key[own], bucket[own], part[own], minimum)
            some = np.flatnonzero((links > 0) | (group != np.arange(to - at)))
            found.append((nodes[own][some], links[some], nodes[own][group[some]]))
            at = to
        return pa.table(dict(zip(("node", "links", "other"), map(np.concatenate, zip(*found)))))
    return placed.select("task", "key", "low", "high", "part", "node", "copies", "vector", "keys") \
        .groupBy("task").applyInArrow(compare, "node long, links long, other long")


def near_duplicate_vectors(vectors: DataFrame, minimum: float = 0.95, tables: int = TABLES, probes: int = PROBES,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``minimum``.

    Returns one row for each row of ``vectors``: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id reachable by links) and ``kept``
    (whether the row has that id).  Every link found is real; more ``tables`` or
    ``probes`` find more of those near the threshold.

    Null vectors, those without a component other than zero, and those with a null or
    non-finite component link with nothing.  Equal rows link with each other.  A
    shorter vector counts as ending in zeros.  A null id is never a component's id,
    unless the component has no other.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    usable = is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    marked = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = materialize(marked.where("usable").groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("id"))
                          .withColumn("node", F.monotonically_increasing_id()), "vector_classes")
    found = materialize(link_vectors(classes, minimum, tables, probes), "vector_links")
    groups = connected_components(found.where("node != other").select(F.col("node").alias("src"), F.col("other").alias("dst")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = materialize(classes.join(groups, "node", "left").join(counts, "node", "left").select(
        "vector", "id", F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "vector_groups")
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = members.drop("id").join(smallest, "component").drop("component")
    linked = marked.where("usable").join(labels, "vector").select("vec_id", "n_links", "component_id")
    alone = marked.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
