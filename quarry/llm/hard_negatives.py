"""Hard negatives: rows of another label that score nearly as high as a positive.

Vectors are packed into R-trees, one for each shard of bounded size.  A node's
smallest and largest value of every coordinate bound the inner products of all
vectors below it.  A search opens nodes by falling upper bound; it passes over
those outside its score window and ends when none left can reach its k-th hit.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import Workspace

# Vectors become integers of this many steps a unit, so that scores are exact.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10

# Negatives score between these hundredths of the positive's score.
LEAST_PERCENT = 30
MOST_PERCENT = 90

# Entries of an R-tree node, coordinates in a shard, and anchors searched for
# in a shard at once.
LEAF = 128
FANOUT = 8
SHARD_VALUES = 1 << 20
ANCHORS = 4096


def packed_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Sort-tile-recursive order: cut into slabs along the first coordinate,
    each slab along the next, until a tile fits a leaf."""

    def tile(rows: np.ndarray, axis: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        if leaves <= 1 or axis == points.shape[1]:
            return [rows]
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        slabs = int(np.ceil(round(leaves ** (1 / (points.shape[1] - axis)), 9)))
        size = -(-leaves // slabs) * leaf
        return [part for begin in range(0, len(rows), size) for part in tile(rows[begin : begin + size], axis + 1)]

    return np.concatenate(tile(np.arange(len(points)), 0))


class PackedTree:
    """R-tree over labelled vectors.  The label is the first coordinate of the
    packing, so most leaves hold few labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = packed_order(np.column_stack([labels, vectors]), LEAF)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        # Levels from the leaves to the root: where each node's entries begin,
        # and the least and greatest label and coordinates below it.
        low = high = np.column_stack([self.labels, self.vectors])
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        width = LEAF
        while len(low) > 1 or not self.levels:
            begins = np.arange(0, len(low), width)
            low, high = np.minimum.reduceat(low, begins), np.maximum.reduceat(high, begins)
            self.levels.append((low, high, width))
            width = FANOUT

    def search(self, anchor: np.ndarray) -> "Search":
        return Search(self, anchor)


class Search:
    """Searches of one tree by the inner product with one anchor."""

    def __init__(self, tree: PackedTree, anchor: np.ndarray) -> None:
        self.tree = tree
        self.anchor = anchor
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        self.bounds = [(low[:, 1:] @ up + high[:, 1:] @ down, high[:, 1:] @ up + low[:, 1:] @ down) for low, high, _ in tree.levels]
        self.scores: dict[int, np.ndarray] = {}

    def _leaf(self, node: int) -> tuple[slice, np.ndarray]:
        rows = slice(node * LEAF, (node + 1) * LEAF)
        if node not in self.scores:
            self.scores[node] = self.tree.vectors[rows] @ self.anchor
        return rows, self.scores[node]

    def best(self, k: int, label: int, same: bool, least: float = -np.inf, most: float = np.inf, but: int | None = None) -> list[tuple[float, int]]:
        """The ``k`` highest ``(score, id)`` between ``least`` and ``most``, of
        rows with this label or (not ``same``) another; ties go to the smaller
        id.  The row ``but`` is left out."""
        found: list[tuple[float, int]] = []
        queue = [(-np.inf, len(self.bounds) - 1, 0)]
        while queue:
            bound, level, node = heapq.heappop(queue)
            if len(found) == k and -bound < found[-1][0]:
                break
            if level >= 0 and self._apart(level, node, label, same, least, most):
                continue
            if level:
                begin = node * self.tree.levels[level][2]
                upper = self.bounds[level - 1][1]
                for child in range(begin, min(begin + FANOUT, len(upper))):
                    heapq.heappush(queue, (-min(float(upper[child]), most), level - 1, child))
                continue
            rows, scores = self._leaf(node)
            fits = (scores >= least) & (scores <= most) & ((self.tree.labels[rows] == label) == same)
            if len(found) == k:
                fits &= scores >= found[-1][0]
            near = np.flatnonzero(fits)
            if len(near):
                near_ids = self.tree.ids[rows][near]
                order = np.lexsort((near_ids, -scores[near]))[: k + 1]
                more = [(float(scores[near[i]]), int(near_ids[i])) for i in order if near_ids[i] != but]
                found = sorted(found + more, key=lambda hit: (-hit[0], hit[1]))[:k]
        return found

    def _apart(self, level: int, node: int, label: int, same: bool, least: float, most: float) -> bool:
        low, high, _ = self.tree.levels[level]
        first, last = low[node, 0], high[node, 0]
        lower, upper = self.bounds[level]
        wrong = not first <= label <= last if same else first == last == label
        return bool(wrong or upper[node] < least or lower[node] > most)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)


def _tree(rows: pa.Table) -> PackedTree:
    return PackedTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"]))


def _by_shard(search: Callable[[Search, dict], Iterator[tuple]], kind: pa.Schema):
    """Run ``search`` for every anchor that meets a shard."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return kind.empty_table()
        tree, vectors = _tree(rows), _matrix(anchors["anchor"])
        asked = anchors.drop_columns(["anchor"]).to_pylist()
        hits = [hit for row, vector in zip(asked, vectors) for hit in search(tree.search(vector), row)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*hits) if hits else [[]] * len(kind), kind.types)], schema=kind)

    return run


def _positives(k: int):
    def search(tree: Search, row: dict) -> Iterator[tuple]:
        for score, vec_id in tree.best(k, row["anchor_label"], same=True, but=row["anchor_id"]):
            yield row["anchor_id"], vec_id, int(score)

    return search


def score_window(positive: int) -> tuple[int, int]:
    """Least and greatest score of a positive's negatives."""
    return -(-LEAST_PERCENT * positive // 100), MOST_PERCENT * positive // 100


def _negatives(k: int):
    def search(tree: Search, row: dict) -> Iterator[tuple]:
        for positive in row["positives"]:
            least, most = score_window(positive["score"])
            if least <= most:
                for score, vec_id in tree.best(k, row["anchor_label"], same=False, least=least, most=most):
                    yield row["anchor_id"], positive["vec_id"], positive["score"], vec_id, int(score)

    return search


POSITIVE = pa.schema([("anchor_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
NEGATIVE = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("negative_id", pa.int64()), ("negative_score", pa.int64())])


def _first(hits: DataFrame, group: list[str], score: str, row: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), row)
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id, embedding, label``)
    that meet ``is_anchor``.

    Components become ``floor(SCALE * x)``, and a row's score is its inner product
    with the anchor.  The anchor's positives are the highest-scoring other rows
    of its label.  For each of them the highest-scoring rows of other labels
    are returned whose score lies between 30 and 90 percent of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Ties go to the smaller id.  Where there are fewer positives or negatives,
    all are returned; a positive without negatives has no row.  Rows with a null id, label, vector
    or component, or a component that is not finite, take no part, nor do
    vectors of another length than most.  Rows that share an id count once, with
    the least of their labels and vectors.  Scores are exact up to 2**53.
    """
    store = Workspace(vectors.sparkSession, "hard_negatives")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    whole = vectors.where(usable & (F.size("embedding") > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    whole = whole.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), steps.alias("vector"), is_anchor.alias("asks"))
    lengths = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths.n if lengths else 1
    one = F.min(F.struct("label", "vector", "asks"))
    points = store.store(whole.where(F.size("vector") == length).groupBy("vec_id").agg(one.alias("row")).select("vec_id", "row.*"), "points")

    # Every block of anchors meets every shard.
    parts = lambda n, size: max(1, -(-n // size))
    asked = points.where("asks")
    shards, turns = parts(points.count(), max(LEAF, SHARD_VALUES // length)), parts(asked.count(), ANCHORS)
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sharded = points.select("vec_id", "label", "vector", deal("vec_id", shards).alias("shard"), every(turns).alias("turn")).groupBy("shard", "turn")
    anchors = asked.select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"))
    meet = lambda rows: rows.withColumns({"turn": deal("anchor_id", turns), "shard": every(shards)}).groupBy("shard", "turn")

    near = sharded.cogroup(meet(anchors)).applyInArrow(_by_shard(_positives(positives), POSITIVE), "anchor_id long, vec_id long, score long")
    best = _first(near, ["anchor_id"], "score", "vec_id", positives).groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    paired = store.store(anchors.join(best, "anchor_id"), "positives")
    kind = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = sharded.cogroup(meet(paired)).applyInArrow(_by_shard(_negatives(negatives), NEGATIVE), kind)
    ranked = _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
