"""Embedding operators against brute force.  All vectors are made up for these tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm import centroid_clusters, embedding_dedup, hard_negatives
from feedwright.llm.vectors import products

ROWS = "vec_id long, embedding array<float>, label int, tree string, row long"


def _rows(vectors, labels):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], y, "x", 1)
            for i, (v, y) in enumerate(zip(vectors, labels))]


@pytest.fixture(scope="module")
def rows():
    """Random vectors with groups of equal and of similar ones, and odd rows."""
    rnd = np.random.default_rng(3)
    vectors = rnd.normal(size=(600, 16)).astype(np.float32)
    vectors[100:160] = vectors[100] + 0.05 * rnd.normal(size=(60, 16))
    vectors[200:260] = vectors[200]
    vectors[300:320] = 2 * vectors[100:120]
    vectors = [v.tolist() for v in vectors]
    vectors += [None, [None] * 16, [math.nan] * 16, [math.inf] + [0.0] * 15, [0.0] * 16, [], [1.0, 2.0], [1e30] * 16]
    labels = rnd.integers(0, 3, len(vectors)).tolist()
    labels[5] = None
    return _rows(vectors, labels)


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, ROWS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], ROWS)


def _usable(vector, largest=math.inf):
    return vector is not None and all(x is not None and abs(np.float64(x)) < largest for x in vector)


def _dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_hard_negatives(table, rows, empty, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 10)
    whole = {i: ([math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y, *_ in rows if y is not None and _usable(v, 1 << 19)}
    expected = set()
    for a, (vector, label) in whole.items():
        if a % 20:
            continue
        scores = sorted((-_dot(vector, v), i) for i, (v, _) in whole.items() if i != a)
        own = [(s, i) for s, i in scores if whole[i][1] == label][:5]
        for s, positive in own:
            fits = [(t, i) for t, i in scores if whole[i][1] != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
            expected |= {(a, positive, rank + 1, i, -s, -t) for rank, (t, i) in enumerate(fits)}
    assert len(expected) > 100
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0, tree_rows=150)
    assert found.count() == len(expected)
    assert {tuple(r) for r in found.collect()} == expected
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 20 == 0).count() == 0


@pytest.mark.parametrize("spread", [0.02, 0.3, 2.0])
def test_tree_search_finds_the_best_rows(spread):
    """Also where groups are tight enough for the tree to skip most of them."""
    rnd = np.random.default_rng(4)
    vectors = (100 * (rnd.normal(size=(8, 1, 12)) + spread * rnd.normal(size=(8, 500, 12)))).astype(np.int32).reshape(-1, 12)
    tree = hard_negatives.build_tree(vectors)
    order = tree.pop("order")
    assert sorted(order) == list(range(len(vectors)))
    place = np.argsort(order)
    labels = rnd.integers(0, 2, len(vectors))
    stored = tree | {"centres": place[tree["centres"]], "vectors": vectors[order], "ids": order, "rows": order, "labels": labels[order]}
    chosen = np.arange(0, len(vectors), 97)
    anchors = {"vectors": vectors[chosen], "labels": labels[chosen], "rows": chosen}
    low, high = np.full(len(chosen), -5_000), np.full(len(chosen), 60_000)
    window, score, id_, _ = hard_negatives.search_tree(stored, anchors, np.arange(len(chosen)), low, high, 4, False)
    scores = vectors[chosen].astype(int) @ vectors.astype(int).T
    for i, a in enumerate(chosen):
        best = sorted((-s, j) for j, s in enumerate(scores[i]) if labels[j] != labels[a] and -5_000 <= s <= 60_000)[:4]
        assert [(-s, j) for s, j in zip(score[window == i], id_[window == i])] == best


def test_products_are_exact():
    large = np.array([[1 << 27, 3], [-(1 << 27), 5]])
    assert products(large, large).tolist() == [[(1 << 54) + 9, -(1 << 54) + 15], [-(1 << 54) + 15, (1 << 54) + 25]]


def _similar(rows, minimum):
    width = 16
    good = [i for i, v, *_ in rows if _usable(v) and any(v)]
    unit = np.array([np.pad(np.array(rows[i][1], np.float32).astype(float), (0, width - len(rows[i][1]))) for i in good])
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= minimum
    np.fill_diagonal(linked, False)
    group = np.arange(len(good))
    while True:
        lower = np.minimum(group, np.where(linked, group, len(good)).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    return {good[i]: (int(linked[i].sum()), good[group[i]]) for i in range(len(good))}


@pytest.mark.parametrize("block", [2048, 16])
def test_near_duplicate_vectors(table, rows, empty, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    expected = _similar(rows, 0.95)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table, tables=8).collect()}
    assert len(found) == len(rows)
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id) == expected.get(i, (0, i))
        assert found[i].kept == (found[i].component_id == i)
    assert embedding_dedup.near_duplicate_vectors(empty).count() == 0


def test_recall_just_above_the_threshold(spark):
    """Pairs with a cosine between 0.95 and 0.96 are the hardest to find."""
    rnd = np.random.default_rng(6)
    left = rnd.normal(size=(1000, 64))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    aside = rnd.normal(size=left.shape)
    aside -= (aside * left).sum(axis=1, keepdims=True) * left
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rnd.uniform(0.951, 0.96, (1000, 1))
    right = cosine * left + np.sqrt(1 - cosine ** 2) * aside
    table = spark.createDataFrame(_rows(np.concatenate([left, right]).tolist(), [0] * 2000), ROWS)
    found = embedding_dedup.near_duplicate_vectors(table)
    assert found.where("n_links > 0").count() >= 0.9 * 2000


def test_clusters(spark, table, rows, empty):
    found = {r.vec_id: r for r in centroid_clusters.cluster_vectors(table, clusters=12, rounds=3, width=16).collect()}
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, *_ in rows if _usable(v, 1 << 19) and len(v) == 16}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        groups = [[] for _ in centroids]
        for v in whole.values():
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    assert found.keys() == whole.keys()
    total, inertia = 0, [0] * 12
    for i, v in whole.items():
        distance, cluster = nearest(v)
        assert (found[i].distance, found[i].cluster) == (distance, cluster)
        total, inertia[cluster] = total + distance, inertia[cluster] + distance
        assert found[i].centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
    assert all(r.inertia == total and r.cluster_inertia == inertia[r.cluster] for r in found.values())
    assert centroid_clusters.cluster_vectors(empty).count() == 0
    few = spark.createDataFrame(_rows([[1.0] * 64, [1.0] * 64], [0, 0]), ROWS)
    assert [r.distance for r in centroid_clusters.cluster_vectors(few).collect()] == [0, 0]


def test_apex_distances_bound_the_real_ones():
    rnd = np.random.default_rng(8)
    points = rnd.normal(size=(60, 10)) * 100
    simplex = centroid_clusters.Simplex(points[:20], 6)
    apex = simplex.apexes(points)
    real = np.linalg.norm(points[:, None] - points, axis=2)
    lower = np.linalg.norm(apex[:, None] - apex, axis=2)
    mirrored = apex * np.array([1] * (apex.shape[1] - 1) + [-1])
    upper = np.linalg.norm(apex[:, None] - mirrored, axis=2)
    assert (lower <= real + 1e-6).all() and (real <= upper + 1e-6).all()
