"""Best-fit packing of documents into fixed-length training sequences, with conflicts.

Documents are packed longest first.  Open bins are ordered by the room they
have left, and each carries bitmaps of the sources and duplicate clusters in
it.  The search starts at the tightest bin that fits and goes on to the next
larger one until a bin without a conflict is found.

No bin holds two documents of one duplicate cluster.  A bin is closed to a
source once that fills twice its share of all tokens there, so bins stay mixed,
and a source that makes up most of the input can still fill them.

Rows are dealt to shards of about ``shard_rows`` by a hash, so no task grows
with the input or with one source; copies in different shards cannot meet.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.tokens import encode
from feedwright.llm.words import slices
from feedwright.session import materialize

CAPACITY = 4096
SHARD_ROWS = 20_000


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``cluster`` and ``n_tokens`` (with an end id) of every row.

    The cluster is a hash of the text without regard to case and white space.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, part in slices(batch.column("text")):
                sizes = [len(ids) + 1 for ids in encode(tokenizer, part.to_pylist())]
                columns = [batch.column(n).slice(low, len(part)) for n in ("doc_id", "source", "cluster")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64())],
                                                 ["doc_id", "source", "cluster", "n_tokens"])
    plain = F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[\x20\x09-\x0D]+", " ")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.xxhash64(plain).alias("cluster"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, source string, cluster long, n_tokens long")


def best_fit(lengths: list[int], sources: list, clusters: list, quotas: dict, capacity: int) -> list[int]:
    """The bin of every item; lengths are at most ``capacity``.

    ``quotas`` has the tokens after which a bin takes no more of a source (1 if missing).
    """
    source_bits = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    copies = Counter(clusters)
    cluster_bits = {c: 1 << i for i, c in enumerate(c for c, n in copies.items() if n > 1)}
    rooms: list[int] = []  # the distinct amounts of room left, in order
    waiting: dict[int, dict[int, None]] = defaultdict(dict)
    closed, clustered, filled = [], [], Counter()
    placed = [0] * len(lengths)

    def fitting(length: int) -> Iterator[tuple[int, int]]:
        for room in rooms[bisect_left(rooms, length):]:
            for target in reversed(waiting[room]):
                yield room, target

    def kind(item: int) -> tuple:
        return -lengths[item], clusters[item], sources[item]
    for (length, cluster, source), items in groupby(sorted(range(len(lengths)), key=kind), kind):
        own, twin, moves, length = source_bits[source], cluster_bits.get(cluster, 0), [], -length
        # Copies of one length share a search: a bin that has one is closed to the others.
        search = fitting(length)
        for item in items:
            room, target = next(((r, b) for r, b in search if not own & closed[b] and not twin & clustered[b]), (capacity, None))
            if target is None:
                target = len(closed)
                closed.append(0)
                clustered.append(0)
            placed[item] = target
            moves.append((room, target))
        for room, target in moves:
            if target in waiting[room]:
                del waiting[room][target]
                if not waiting[room]:
                    del rooms[bisect_left(rooms, room)]
            clustered[target] |= twin
            filled[target, source] += length
            if filled[target, source] >= quotas.get(source, 1):
                closed[target] |= own
            if room > length:
                if not waiting[room - length]:
                    insort(rooms, room - length)
                waiting[room - length][target] = None
    return placed


def pack(counts: DataFrame, capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Where every token of every document goes.

    ``counts`` has the columns of :func:`token_counts`.  Returns one row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` in tokens of
    the document, and ``bin_id``.  A document longer than ``capacity`` is cut
    into full bins and a rest that is packed like any other document.  Rows
    without a source share one, and an empty table gives no bins.
    """
    rows = materialize(counts.select(F.monotonically_increasing_id().alias("row"), "*"), "token_counts")
    total = rows.agg(F.count("*").alias("n"), F.sum("n_tokens").alias("tokens")).first()
    shards = max(1, -(-total["n"] // shard_rows))
    fair = rows.groupBy("source").agg(
        F.ceil(2 * capacity * F.sum("n_tokens") / F.lit(max(total["tokens"] or 1, 1))).alias("quota"))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))) \
        .join(fair.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("row")
        size, source = shard["n_tokens"].to_numpy(), shard["source"].fillna("").tolist()
        full, rest = size // capacity, size % capacity
        part = np.flatnonzero(rest)
        bins = np.array(best_fit(rest[part].tolist(), [source[i] for i in part], shard["cluster"].to_numpy()[part].tolist(),
                                 dict(zip(source, shard["quota"].tolist())), capacity), np.int64)
        whole = np.repeat(np.arange(len(size)), full)
        piece = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
        owner, piece = np.concatenate([part, whole]), np.concatenate([full[part], piece])
        own_bins = (bins.max() + 1 if len(bins) else 0) + np.arange(len(whole))
        return pd.DataFrame({
            "doc_id": shard["doc_id"].astype("Int64").iloc[owner].array, "piece": piece, "start": piece * capacity,
            "length": np.concatenate([rest[part], np.full(len(whole), capacity)]),
            "bin_id": (int(shard["shard"].iloc[0]) << 32) + np.concatenate([bins, own_bins]).astype(np.int64)})
    return dealt.groupBy("shard").applyInPandas(run, "doc_id long, piece long, start long, length long, bin_id long")
