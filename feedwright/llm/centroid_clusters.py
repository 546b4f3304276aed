"""Centroid clustering of embeddings with exact integer arithmetic.

The distances from a vector to a few pivots fix its place over the simplex
that the pivots span: the apex.  Distances between apexes bound the real
distance between two vectors from below, and with one apex mirrored, from
above.  Vectors get their apex once.  In every round the bounds rule out most
centroids, and only the others are compared in full.

Tasks sum up their own vectors for each centroid, so a round moves a few sums,
whatever the size of the input or of one cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.vectors import LARGEST, is_finite, matrix, to_integers
from feedwright.session import materialize

PIVOTS = 16
#: Vectors compared at once.
BLOCK_ROWS = 1024


class Simplex:
    """Pivots, and the apex over them of any vector."""

    def __init__(self, candidates: np.ndarray, pivots: int = PIVOTS):
        """Picks up to ``pivots`` rows that are farthest from the space of those before them."""
        points = candidates.astype(np.float64)
        chosen, rest, edges = [0], points - points[0], []
        while len(chosen) < min(pivots, len(points)):
            heights = (rest ** 2).sum(axis=1)
            far = int(heights.argmax())
            if heights[far] < 1:
                break
            axis = rest[far] / np.sqrt(heights[far])
            rest = rest - np.outer(rest @ axis, axis)
            chosen.append(far)
        self.pivots = points[chosen]
        edges = self.pivots[1:] - self.pivots[0]
        self._lengths = (edges ** 2).sum(axis=1)
        self._base = np.linalg.cholesky(edges @ edges.T) if len(edges) else np.zeros((0, 0))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates in the base of the simplex, then the height over it."""
        distances = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1)
        first, others = distances[:, :1], distances[:, 1:]
        within = np.linalg.solve(self._base, ((first + self._lengths - others) / 2).T).T
        height = np.sqrt(np.maximum(first[:, 0] - (within ** 2).sum(axis=1), 0))
        return np.column_stack([within, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector (the first of equals) and its squared distance.

    ``apexes`` and ``centres`` are the apexes of the vectors and of the centroids.
    """
    base = ((apexes ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1)
            - 2 * apexes[:, :-1] @ centres[:, :-1].T)
    heights = 2 * np.outer(apexes[:, -1], centres[:, -1])
    limit = (base + heights).min(axis=1, keepdims=True)
    row, centroid = np.nonzero(base - heights <= limit + 1e-6 * base.max(initial=0) + 1)
    distance = ((vectors[row].astype(np.int64) - centroids[centroid]) ** 2).sum(axis=1)
    order = np.lexsort((centroid, distance, row))
    first = order[np.searchsorted(row, np.arange(len(vectors)))]
    return centroid[first], distance[first]


def _assign(points: DataFrame, simplex: Simplex, centroids: np.ndarray, summed: bool) -> DataFrame:
    """Every vector's cluster and distance, or the sums of each task by cluster."""
    centres = simplex.apexes(centroids)
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for low in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(low, BLOCK_ROWS)
                vectors = matrix(part.column("vector"))
                cluster, distance = nearest(vectors, matrix(part.column("apex")), centroids, centres)
                if summed:
                    np.add.at(sums, cluster, vectors)
                    sizes += np.bincount(cluster, minlength=k)
                else:
                    yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                     ["vec_id", "cluster", "distance"])
        if summed:
            some = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(sizes[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))],
                                             ["cluster", "n", "sums"])
    return points.mapInArrow(run, "cluster int, n long, sums array<long>" if summed else "vec_id long, cluster int, distance long")


def _moved(points: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the means of their vectors, rounded down; empty ones stay."""
    parts = _assign(points, simplex, centroids, summed=True).select("cluster", "n", F.posexplode("sums").alias("place", "part"))
    # One row for each centroid and component.
    means = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()
    moved = centroids.copy()
    for row in means:
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Lloyd's clustering of the vectors times 256, rounded down.

    The first centroids are the ``clusters`` vectors with the smallest SHA-256 of
    ``<seed>:<id>``.  Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every vector that has exactly
    ``width`` components, all finite and smaller than 2**19 in size; other rows
    take no part.  With fewer vectors than ``clusters`` each starts one.  Repeated rows are
    rows of their own, and a null id hashes like an empty one.  An inertia that does
    not fit 64 bits is null.
    """
    usable = vectors.where((F.size(vector_col) == width) & is_finite(F.col(vector_col), LARGEST)) \
        .select(F.col(id_col).cast("long").alias("vec_id"), to_integers(F.col(vector_col)).alias("vector"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(name, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(len(first), width)
    simplex = Simplex(centroids) if len(first) else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(apexes.tolist(), pa.list_(pa.float64()))], ["vec_id", "vector", "apex"])
    points = usable.withColumn("apex", F.array().cast("array<double>")) if simplex is None else \
        usable.mapInArrow(place, "vec_id long, vector array<int>, apex array<double>")
    result = "vec_id long, cluster int, distance long"
    if simplex is None:
        assigned = vectors.sparkSession.createDataFrame([], result)
    else:
        points = materialize(points, "vector_apexes")
        for _ in range(rounds):
            centroids = _moved(points, simplex, centroids)
        assigned = materialize(_assign(points, simplex, centroids, summed=False), "vector_clusters")
    # One row for each cluster from here on.
    hashes = vectors.sparkSession.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.try_sum("distance")).first()[0]
    stats = inertia.join(hashes, "cluster").withColumn("inertia", F.lit(total).cast("long"))
    return assigned.join(F.broadcast(stats), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
