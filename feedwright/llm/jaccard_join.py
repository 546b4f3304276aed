"""Exact Jaccard join of documents on word n-grams with adaptive multi-match prefixes.

With all shingles in one fixed order, two sets that are similar enough share
at least ``l`` of their first ``size - needed + l`` shingles, for any ``l``
(``needed`` is the smallest possible overlap with a similar partner).  The
join uses this twice:

1. *Sieve.*  Shingles are ordered by hash, and ``l`` grows with the set.
   A document whose prefix shares too few shingles with other documents has
   no partner and is done.  For most documents the work ends here.
2. *Join.*  The rest is ordered by exact document frequency, rarest first.
   Each document estimates its number of candidates from the frequencies in
   its shortest prefix.  The costlier that is, the longer its prefix gets,
   and the more shared prefix shingles a pair must show before it is verified.

Families of thousands of near copies never turn into all their pairs.  Each
prefix shingle first proposes links to one pivot document only.  After that,
only pairs that those links leave in different components are candidates.
Each set has a sketch: for every cell of a small hash table, whether an odd
number of shingles falls on it.  Two sets differ in at least as many shingles
as their sketches differ in cells, which rules out nearly all pairs below the
threshold before they are formed.  The components are exactly those of all
links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.repeat_filter import listed_keys, mark
from feedwright.llm.words import hash_shingles, hash_words, mix, slices, text_buffer
from feedwright.operators.graph import connected_components
from feedwright.session import materialize

#: One more shared shingle is asked for in the sieve for every so many shingles of a set.
SIEVE_STEP = 12
#: 64-bit words of a sketch.
SKETCH_WORDS = 16


def needed_overlap(size, percent: int):
    """Smallest overlap that a set of ``size`` can have with a similar one (integer ceiling)."""
    return (size * percent + 99) // 100


def sieve_matches(size, percent: int):
    """Shared prefix shingles that the sieve asks of a set; never more than its overlap."""
    return np.minimum(1 + size // SIEVE_STEP, np.maximum(needed_overlap(size, percent), 1))


def _shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, as signed numbers."""
    for _, part in slices(column):
        words, first = hash_words(*text_buffer(part))
        for low, high in zip(first[:-1], first[1:]):
            yield np.unique(hash_shingles(words[low:high], width)).view(np.int64)


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set, so that equal sets are one node of the graph."""
    digest = mix(shingles.view(np.uint64) + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mix(np.array([digest]))[0].view(np.int64))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each cell, as packed bits."""
    cells = shingles.view(np.uint64) % np.uint64(64 * SKETCH_WORDS)
    counts = np.bincount(cells.astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)])))


def _open_matches(nodes: list[int | None], prefixes: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """What is left to match of the prefixes in a batch, and how many matches each row is sure of.

    When different sets of the batch share a shingle, two of them keep it, which shows that it is
    shared wherever else it occurs.  The others just count it.  So a shingle that is in very many
    texts leaves two rows for each batch.
    """
    rows = np.repeat(np.arange(len(prefixes)), [len(p) for p in prefixes])
    shingles = np.concatenate([*prefixes, np.zeros(0, np.int64)])
    owners = np.array([n or 0 for n in nodes], np.int64)[rows]
    order = np.lexsort((owners, shingles))
    edges = np.concatenate([[True], np.diff(shingles[order]) != 0, [True]])
    first, last = edges[:len(order)], edges[len(edges) - len(order):]
    group = np.cumsum(first) - 1
    other = owners[order] != owners[order][first][group]
    kept = first | (last & other)
    stay = np.zeros(len(order), bool)
    stay[order[kept]] = True
    sure = np.bincount(rows[order[~kept & other[last][group]]], minlength=len(prefixes))
    ends = np.cumsum(np.bincount(rows[stay], minlength=len(prefixes)))
    return np.split(shingles[stay], ends[:-1]), sure


def _sets(docs: DataFrame, width: int, percent: int | None) -> DataFrame:
    """Node, set size, shingles and sketch of each row's ``text``.

    If ``percent`` is given, no sketch and only those shingles of the sieve prefix whose matches are
    open; ``sure`` is the number of the others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, kept, sketches = [], [], [], []
            for shingles in _shingle_sets(batch.column("text"), width):
                size = len(shingles)
                nodes.append(_node(shingles) if size else None)
                sizes.append(size)
                if percent and size:
                    shingles = shingles[:size - needed_overlap(size, percent) + int(sieve_matches(size, percent))]
                kept.append(shingles)
                sketches.append(shingles[:0] if percent else _sketch(shingles))
            sure = np.zeros(len(kept), np.int64)
            if percent and kept:
                kept, sure = _open_matches(nodes, kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(nodes, pa.int64()),
                 pa.array(sizes, pa.int64()), _lists(kept), _lists(sketches), pa.array(sure, pa.int64())],
                ["doc_id", "key", "node", "n_shingles", "shingles", "sketch", "sure"])
    return docs.mapInArrow(run, "doc_id long, key long, node long, n_shingles long, shingles array<long>, sketch array<long>, sure long")


def _similar_sizes(a: Column, b: Column, percent: int) -> Column:
    return (F.lit(100) * F.least(a, b) >= F.lit(percent) * F.greatest(a, b))


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(src, dst)`` with the number of shingles they share and have together."""
    both = (pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("a")), "src")
            .join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b")), "dst"))
    return both.select("src", "dst", F.size(F.array_intersect("a", "b")).alias("shared"),
                       (F.size("a") + F.size("b")).alias("sizes"))


def _similar(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether sets with these sizes together and this overlap are similar enough."""
    return 100 * shared >= percent * (sizes - shared)


def _survivors(signed: DataFrame, percent: int) -> DataFrame:
    """One row key for each node whose sieve prefix shares enough shingles with other nodes."""
    prefix = signed.where("node is not null").select("node", F.explode("shingles").alias("shingle"))
    same = Window.partitionBy("shingle")
    hits = prefix.select("node", (F.min("node").over(same) < F.max("node").over(same)).alias("shared")) \
        .where("shared").groupBy("node").agg(F.count("*").alias("hits"))
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.sum("sure").alias("sure"), F.first("n_shingles").alias("size"))
    smallest = F.floor((F.col("size") * percent + 99) / 100)
    asked = F.least(1 + F.floor(smallest / SIEVE_STEP),
                    F.greatest(F.floor((smallest * percent + 99) / 100), F.lit(1)))
    # Copies of one set count each shingle once per copy, which only lets more documents through.
    return nodes.join(hits, "node", "left").where(F.col("sure") + F.coalesce("hits", F.lit(0)) >= asked).select("key")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Each node's shared shingles inside its adaptive prefix, with the matches it asks for.

    Shingles of one document only come first in the order and match nothing,
    so they are counted but not stored.
    """
    members = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = members.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    ranked = members.join(counts, "shingle").groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("shared"), F.sum("df").alias("weight"))
    needed = F.floor((F.col("size") * percent + 99) / 100)
    shortest = F.greatest(F.lit(0), F.size("shared") - needed + 1).cast("int")
    cost = F.aggregate(F.slice("shared", 1, F.col("shortest")), F.lit(0).cast("long"), lambda s, x: s + x["df"] - 1)
    # A doubled candidate cost asks for one more match.
    matches = F.least(F.greatest(needed, F.lit(1)), 1 + F.floor(F.log2(1 + F.col("cost")))).cast("int")
    return (ranked.withColumn("shortest", shortest).withColumn("cost", cost).where("shortest > 0")
            .withColumn("matches", matches)
            .select("node", "size", "matches", "shortest", F.size("shared").alias("common"), (F.col("weight") / F.col("size")).alias("typical"),
                    F.slice("shared", 1, F.col("shortest") + F.col("matches") - 1)["shingle"].alias("prefix")))


def _pivot_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Each document with the most typical document of each of its prefix shingles."""
    pivots = entries.groupBy("shingle").agg(F.max(F.struct("typical", "node", "size")).alias("pivot"))
    return (entries.join(pivots, "shingle").where(F.col("node") != F.col("pivot.node"))
            .where(_similar_sizes(F.col("size"), F.col("pivot.size"), percent))
            .select(F.col("node").alias("src"), F.col("pivot.node").alias("dst")).distinct())


def _reachable(entries: DataFrame) -> DataFrame:
    """The prefix entries that can be the first shingle that a similar pair shares.

    From an entry on, a set has only so many shingles left, which bounds the
    overlap and so the size of a partner: its ``reach``.  Of a similar pair's
    first common entries, one at least reaches its own set's size.  An entry
    that doesn't needs such a one, small enough, in the same bucket.  Documents
    that share a passage but are not similar meet in no bucket for that reason,
    however many there are.
    """
    smallest = entries.where("reach >= size").groupBy("shingle").agg(F.min("size").alias("smallest"))
    return entries.join(smallest, "shingle").where("reach >= least(size, smallest)").drop("smallest")


def _first_entries(prefixes: DataFrame, percent: int) -> DataFrame:
    """Each shingle of the shortest prefixes with the largest partner size that it allows."""
    left = F.col("common") - F.col("place")
    return prefixes.select("node", "size", "common", F.posexplode(F.slice("prefix", 1, F.col("shortest"))).alias("place", "shingle")) \
        .select("node", "size", "shingle", (F.floor(left * (100 + percent) / percent) - F.col("size")).alias("reach"))


def _open_pairs(prefixes: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs whose ends are still in different components.

    In every shingle's bucket the component with most documents is set apart:
    a pair across components has at least one end outside it, so only those
    few documents look for partners.
    """
    placed = _reachable(_first_entries(prefixes, percent)).join(components, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("main"),
                                        F.count("*").alias("parts")).where("parts > 1").drop("parts")
    mixed = materialize(placed.join(main, "shingle").withColumn("is_main", F.col("component") == F.col("main"))
                        .drop("main").join(sets.select("node", "sketch"), "node"), "open_entries")
    a, b = mixed.where("not is_main").alias("a"), mixed.alias("b")
    sizes = F.col("a.size") + F.col("b.size")
    apart = F.expr(" + ".join(f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(SKETCH_WORDS)))
    met = (a.join(b, F.col("a.shingle") == F.col("b.shingle"))
           .where((F.col("a.component") != F.col("b.component"))
                  & (F.col("b.is_main") | (F.col("a.node") < F.col("b.node")))
                  & (F.col("a.size") <= F.col("b.reach")) & (F.col("b.size") <= F.col("a.reach"))
                  & (100 * (sizes - apart) >= percent * (sizes + apart)))
           .select(F.least("a.node", "b.node").alias("src"), F.greatest("a.node", "b.node").alias("dst")).distinct())
    own = prefixes.select("node", "matches", "prefix")
    return (met.join(own.toDF("src", "asked", "a"), "src").join(own.toDF("dst", "asked_too", "b"), "dst")
            .where(F.size(F.array_intersect("a", "b")) >= F.least("asked", "asked_too")).select("src", "dst"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group that links of similar texts form.

    Columns: ``doc_id``, ``key`` (hash of id and text), ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` of the group, itself included).
    Texts are lower-cased (A-Z) and split at ASCII white space.  A text with
    fewer than ``width`` words is one shingle; one without words, or null, has
    none and is linked with nothing.  Rows with equal text are linked.  A null
    id is never the smallest, unless the group has no other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col).alias("key"))
    signed = materialize(_sets(rows, width, percent), "shingle_prefixes")
    chosen = listed_keys(_survivors(signed, percent), "key")
    sets = materialize(_sets(mark(rows, "key", chosen, "chosen").where("chosen").drop("chosen"), width, None)
                       .where("node is not null").select("node", "shingles", "sketch").dropDuplicates(["node"]),
                       "shingle_sets")
    prefixes = materialize(_prefixes(sets, percent), "shingle_prefixes")
    entries = prefixes.select("node", "size", "typical", F.explode("prefix").alias("shingle"))
    similar = _similar(F.col("shared"), F.col("sizes"), percent)
    links = materialize(_overlaps(_pivot_pairs(entries, percent), sets).where(similar).select("src", "dst"), "pivot_links")
    components = connected_components(links)
    candidates = _open_pairs(prefixes, components, sets, percent)
    more = materialize(_overlaps(candidates, sets).where(similar).select("src", "dst"), "similar_pairs")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))
    placed = signed.drop("shingles", "sketch", "sure").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose group has a row with a smaller id.

    All columns stay.  Rows that repeat an id and its text stand or fall
    together; remove exact duplicates first.
    """
    groups = near_duplicate_groups(docs, width, percent, id_col, text_col)
    extra = groups.where("doc_id is null and component_id is not null or doc_id > component_id") \
        .select(F.col("key").alias("extra_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("key"))
    return rows.join(extra, F.col("key") == F.col("extra_key"), "left_anti").select("row.*")
