"""Hard negatives for contrastive training, searched in cover trees.

For an anchor, the rows of its own label with the highest inner products are
positives.  A row of another label is a hard negative of a positive when its
own product lies in a window just below the positive's.

Candidates get one more component that makes all norms equal, so that a high
inner product means a small angle.  Each block of candidates becomes a cover
tree, stored once and searched twice.  A node knows the largest angle between
its centre and its rows, which bounds their inner products with an anchor.
The search goes to the most promising node first, skips nodes that lie outside
every window or below what is already found, and compares the rows of the
leaves exactly.

Anchors meet candidates in blocks of bounded size.  No task gets more than
``TREE_ROWS`` candidates and ``ANCHOR_ROWS`` anchors, whatever their labels.
"""

from __future__ import annotations

import heapq
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.vectors import LARGEST, is_finite, matrix, products, to_integers
from feedwright.session import materialize

TREE_ROWS = 1 << 14
ANCHOR_ROWS = 1 << 13
#: Rows of a leaf that is not split, centres tried for each node, and rows compared at once.
LEAF_ROWS = 256
CENTRES = 16
BLOCK_ROWS = 1024

_TREE = ("tree int, rows array<long>, ids array<long>, labels array<int>, vectors array<int>, "
         "centres array<int>, angles array<double>, lows array<int>, highs array<int>, children array<int>, family array<int>")
_FOUND = "anchor long, positive int, id long, row long, score long"


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors of rows extended by the component that makes all norms equal."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    largest = squares.max(initial=0)
    extended = np.column_stack([vectors, np.sqrt(largest - squares)])
    return extended / np.sqrt(largest) if largest else extended


def build_tree(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree: the order of the rows, and the nodes.

    Node ``n`` holds rows ``lows[n]`` to ``highs[n]`` of the order, all within
    ``angles[n]`` of row ``centres[n]``, and its ``family[n]`` children start at
    node ``children[n]``.  The children of a node cover half its angle; rows that
    no tried centre covers stay together in a leaf of their own.
    """
    unit = _directions(vectors)
    order = np.arange(len(vectors))

    def node(low: int, high: int, centre: int) -> list:
        cosines = unit[order[low:high]] @ unit[centre]
        return [centre, float(np.arccos(np.clip(cosines.min(), -1, 1))), low, high, 0, 0]
    nodes, waiting = [node(0, len(order), 0)], deque([0])
    while waiting:
        at = waiting.popleft()
        centre, angle, low, high = nodes[at][:4]
        rest, parts = order[low:high], []
        for attempt in range(CENTRES if angle > 1e-6 else 0):
            if len(rest) <= LEAF_ROWS:
                break
            chosen = int(rest[len(rest) * attempt // CENTRES])
            near = unit[rest] @ unit[chosen] >= np.cos(angle / 2)
            if near.sum() >= LEAF_ROWS // 8:
                parts.append((chosen, rest[near]))
                rest = rest[~near]
        if not parts:
            continue
        nodes[at][4:] = len(nodes), len(parts) + bool(len(rest))
        for chosen, rows in parts:
            order[low:low + len(rows)] = rows
            waiting.append(len(nodes))
            nodes.append(node(low, low + len(rows), chosen))
            low += len(rows)
        if len(rest):
            order[low:high] = rest
            nodes.append(node(low, high, centre))
    columns = list(zip(*nodes))
    return {"order": order} | dict(zip(("centres", "angles", "lows", "highs", "children", "family"), map(np.array, columns)))


class Best:
    """The ``k`` best rows of every window: higher scores first, then smaller ids."""

    def __init__(self, windows: int, k: int):
        self.k = k
        self.floor = np.full(windows, -np.inf)
        self.found = [np.zeros(0, np.int64)] * 4  # window, score, id, row

    def add(self, scores: np.ndarray, allowed: np.ndarray, windows: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        allowed = allowed & (scores >= self.floor[windows][:, None])
        many = np.flatnonzero(allowed.sum(axis=1) > self.k)
        if len(many):  # more than k: only those that reach the k-th best score can stay
            kept = np.where(allowed[many], scores[many], -np.inf)
            allowed[many] &= kept >= np.partition(kept, -self.k, axis=1)[:, [-self.k]]
        at, column = np.nonzero(allowed)
        if not len(at):
            return
        new = [windows[at], scores[at, column].astype(np.int64), ids[column], rows[column]]
        window, score, id_, row = (np.concatenate(pair) for pair in zip(self.found, new))
        order = np.lexsort((row, id_, -score, window))
        window = window[order]
        first = np.searchsorted(window, window)
        order = order[np.arange(len(order)) - first < self.k]
        self.found = [x[order] for x in (np.concatenate(pair) for pair in zip(self.found, new))]
        window, score = self.found[:2]
        last = np.arange(len(window)) - np.searchsorted(window, window) == self.k - 1
        self.floor[window[last]] = score[last]


def search_tree(tree: dict[str, np.ndarray], anchors: dict[str, np.ndarray], owner: np.ndarray, low: np.ndarray,
                high: np.ndarray, k: int, same_label: bool) -> list[np.ndarray]:
    """Window, score, id and row of the ``k`` best rows of every window.

    ``owner`` is the anchor of each window and ``low`` and ``high`` are its inclusive
    bounds.  Only rows of the anchor's label count, or only the others.
    """
    vectors = tree["vectors"]
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    largest = np.sqrt(squares.max(initial=0)) or 1.0
    reach = np.sqrt((anchors["vectors"].astype(np.float64) ** 2).sum(axis=1)) * largest
    best = Best(len(owner), k)

    def bounds(node: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that a row of the node can have for each window."""
        who, back = np.unique(owner[windows], return_inverse=True)
        centre = products(anchors["vectors"][who], vectors[tree["centres"][[node]]])[:, 0]
        away = np.arccos(np.clip(centre / np.maximum(reach[who], 1e-300), -1, 1))
        angle, slack = tree["angles"][node] + 1e-6, 1e-6 * reach[who] + 1e-6
        return ((reach[who] * np.cos(np.minimum(away + angle, np.pi)) - slack)[back],
                (reach[who] * np.cos(np.maximum(away - angle, 0)) + slack)[back])

    def push(node: int, windows: np.ndarray) -> None:
        least, most = bounds(node, windows)
        inside = (most >= np.maximum(low[windows], best.floor[windows])) & (least <= high[windows])
        if inside.any():
            heapq.heappush(waiting, (-float(most[inside].max()), node, windows[inside], most[inside]))
    waiting: list = []
    push(0, np.arange(len(owner)))
    while waiting:
        _, node, windows, most = heapq.heappop(waiting)
        windows = windows[most >= best.floor[windows]]
        if not len(windows):
            continue
        if tree["family"][node]:
            for child in range(tree["children"][node], tree["children"][node] + tree["family"][node]):
                push(child, windows)
            continue
        for start in range(tree["lows"][node], tree["highs"][node], BLOCK_ROWS):
            rows = slice(start, min(start + BLOCK_ROWS, tree["highs"][node]))
            for first in range(0, len(windows), BLOCK_ROWS):
                part = windows[first:first + BLOCK_ROWS]
                who, back = np.unique(owner[part], return_inverse=True)
                scores = products(anchors["vectors"][who], vectors[rows])
                fits = (anchors["labels"][who][:, None] == tree["labels"][rows]) == same_label
                fits &= anchors["rows"][who][:, None] != tree["rows"][rows]
                scores, fits = scores[back], fits[back]
                best.add(scores, fits & (scores >= low[part][:, None]) & (scores <= high[part][:, None]), part,
                         tree["ids"][rows], tree["rows"][rows])
    return best.found


def plant_trees(candidates: DataFrame, tree_rows: int) -> DataFrame:
    """One stored cover tree for each block of about ``tree_rows`` candidates.

    ``candidates`` has ``row``, ``id``, ``label`` and ``vector`` (integers).
    """
    trees = max(1, -(-candidates.count() // tree_rows))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("row", "ascending")])
        vectors = matrix(table.column("vector"))
        tree = build_tree(vectors)
        order = tree.pop("order")
        place = np.argsort(order)
        tree["centres"] = place[tree["centres"]]
        columns = {n: table.column(n).to_numpy()[order] for n in ("row", "id", "label")}
        row = {"tree": table.column("tree")[0].as_py(), "rows": columns["row"], "ids": columns["id"], "labels": columns["label"],
               "vectors": vectors[order].ravel(), **tree}
        schema = pa.schema([(n, pa.int32()) if n == "tree" else (n, pa.list_(
            pa.float64() if n == "angles" else pa.int64() if n in ("rows", "ids") else pa.int32())) for n in row])
        return pa.Table.from_pylist([row], schema)
    dealt = candidates.withColumn("tree", F.pmod(F.xxhash64("row"), F.lit(trees)).cast("int"))
    return materialize(dealt.groupBy("tree").applyInArrow(build, _TREE), "cover_trees")


def _search(trees: DataFrame, anchors: DataFrame, k: int, percent: tuple[int, int] | None) -> DataFrame:
    """The ``k`` best rows of all trees for every anchor, or for every positive of every anchor.

    ``percent`` bounds the scores of rows of other labels, relative to each of ``anchors.scores``.
    """
    total = trees.count()
    parts = max(1, -(-anchors.count() // ANCHOR_ROWS))

    def run(tree: pa.Table, block: pa.Table) -> pa.Table:
        if not len(tree) or not len(block):
            return pa.table({n: pa.array([], t) for n, t in zip(
                ("anchor", "positive", "id", "row", "score"), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))})
        stored = {n: tree.column(n)[0].values.to_numpy(zero_copy_only=False) for n in tree.column_names if n not in ("tree", "part")}
        vectors, wanted = stored["vectors"].reshape(len(stored["rows"]), -1), matrix(block.column("vector"))
        width = max(vectors.shape[1], wanted.shape[1])
        stored["vectors"], wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, wanted))
        given = {"vectors": wanted, "labels": block.column("label").to_numpy(), "rows": block.column("row").to_numpy()}
        if percent is None:
            owner, place = np.arange(len(block)), np.zeros(len(block), np.int32)
            low, high = np.full(len(block), -np.inf), np.full(len(block), np.inf)
        else:
            lists = block.column("scores").combine_chunks()
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            owner, scores = np.repeat(np.arange(len(block)), sizes), lists.flatten().to_numpy()
            place = (np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
            low, high = -(-percent[0] * scores // 100), percent[1] * scores // 100
        window, score, id_, row = search_tree(stored, given, owner, low, high, k, percent is None)
        return pa.table({"anchor": given["rows"][owner[window]], "positive": place[window], "id": id_, "row": row, "score": score})
    spread = anchors.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")) \
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(max(total, 1) - 1))))
    copies = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = copies.groupBy("tree", "part").cogroup(spread.groupBy("tree", "part")).applyInArrow(run, _FOUND)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), F.asc("id"), F.asc("row"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", tree_rows: int = TREE_ROWS) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of an anchor's ``positives`` best rows of its label.

    ``is_anchor`` is a condition on ``vectors``.  A negative's score lies between
    the two percentages of the positive's score, so a positive with a score below
    zero has none.  Scores are inner products of the vectors times 256, rounded
    down.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector take no part, nor do vectors with a
    null, non-finite or huge component (2**19 or more).  A shorter vector counts as
    ending in zeros.  Repeated rows are rows of their own.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite(F.col(vector_col), LARGEST))
    rows = materialize(usable.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("int").alias("label"), to_integers(F.col(vector_col)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "negative_candidates")
    trees = plant_trees(rows.drop("is_anchor"), tree_rows)
    anchors = rows.where("is_anchor").drop("is_anchor")
    best = materialize(_search(trees, anchors, positives, None), "positives")
    # At most ``positives`` entries for each anchor.
    lists = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score", "id"))).alias("own"))
    asked = materialize(anchors.join(lists, F.col("row") == F.col("anchor"))
                        .withColumn("scores", F.col("own.score")).drop("anchor"), "negative_windows")
    found = _search(trees, asked.drop("own"), negatives, percent).select(
        "anchor", "positive", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    own = asked.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), F.posexplode("own").alias("positive", "pair"))
    return own.join(found, ["anchor", "positive"]).select(
        "anchor_id", F.col("pair.id").alias("positive_id"), "rank", "negative_id",
        F.col("pair.score").alias("positive_score"), "negative_score")
