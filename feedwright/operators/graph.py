"""Connected components of an undirected graph held as a DataFrame of edges.

Alternates the *large-star* and *small-star* steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
in O(log^2 n) rounds whatever the graph's diameter.  Each step is one
map-side-combined ``min`` aggregate and one join; no step materialises all
pairs of a neighbourhood.  Each round's edges are written once to the folder
named by ``spark.checkpoint.dir`` and read back, which cuts the lineage, so
a lost executor recomputes at most one round, never the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.session import materialize


def _normalise(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (a < b), without self-loops or repeats."""
    return (pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(low, "u").where(F.col("v") > F.col("u"))
    # Repeats are harmless to the next step's minimum; small-star removes them.
    return linked.select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b")) \
        .where(F.col("a") != F.col("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = down.join(low, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    centre = low.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return _normalise(spokes.unionByName(centre))


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every edge (a < b) hangs a leaf b on a centre a: no node is
    both a centre and a leaf, and no leaf has two centres.  Then each star
    is a whole component and its centre is the component's smallest node."""
    roles = edges.select(F.col("a").alias("n"), F.lit(1).alias("centre"), F.lit(0).alias("leaf")) \
        .unionByName(edges.select(F.col("b").alias("n"), F.lit(0).alias("centre"), F.lit(1).alias("leaf")))
    bad = roles.groupBy("n").agg(F.max("centre").alias("c"), F.sum("leaf").alias("l")) \
        .where(((F.col("c") == 1) & (F.col("l") > 0)) | (F.col("l") > 1))
    return bad.isEmpty()


def connected_components(edges: DataFrame, checkpoint_every: int = 1, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every node that has an edge.

    ``edges`` has integer columns ``src`` and ``dst``; ``component`` is the
    smallest node of the component.  Nodes without edges are not returned.
    """
    current = materialize(_normalise(edges.select(F.col("src").alias("x"), F.col("dst").alias("y"))),
                          "components")
    rounds = 0
    while not _is_star_forest(current):
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        nxt = _small_star(_large_star(current))
        current = materialize(nxt, "components") if rounds % checkpoint_every == 0 else nxt
    # At convergence every component is a star around its smallest node.
    labels = current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        current.select(F.col("a").alias("node"), F.col("a").alias("component")))
    return labels.groupBy("node").agg(F.min("component").alias("component"))
