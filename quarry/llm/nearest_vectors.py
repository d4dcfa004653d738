"""Nearest vectors by cosine, found along several space-filling curves.

Each curve projects the vectors onto a few random directions, shifts them and
orders them along a Hilbert curve.  An order is cut into blocks of about equal
size; a query is compared exactly with the vectors in the blocks around its own
place, on every curve.

How many blocks that takes depends on the data.  It is measured: for a bounded
sample of queries the true neighbours are found by brute force, and the window
is made as wide as ``RECALL`` of them need.  Vectors that cluster need few
blocks; vectors spread evenly in many dimensions have no order that keeps
neighbours together, and the window then spans all blocks of a single curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import Workspace, read_table
from quarry.llm.passages import list_column

CURVES = 4
DIRECTIONS = 4
BITS = 8

# Vectors in a block, and queries compared with a block at once.
BLOCK = 2048

# Queries whose true neighbours set the width of the window.
SAMPLE = 200
RECALL = 0.97

NEIGHBOURS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of integer points (rows of ``bits``-bit
    coordinates): undo the curve's turns from the coarsest level to the finest,
    then read the Gray code that is left, bit by bit across the coordinates."""
    x = cells.astype(np.int64).T.copy()
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            turned = (x[i] & level) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (level - 1))
            x[0] ^= np.where(turned, level - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & level, level - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> bit) & 1)
    return index


def curve_places(unit: np.ndarray, seed: int) -> np.ndarray:
    """Place in [0, 1) of every unit vector on each curve."""
    places = []
    for curve in range(CURVES):
        rng = np.random.default_rng([seed, curve])
        directions = rng.normal(size=(unit.shape[1], DIRECTIONS))
        # Projections of spread-out vectors are near normal; this makes them even.
        even = 1 / (1 + np.exp(-1.702 * (unit @ directions + rng.uniform(-0.5, 0.5, DIRECTIONS))))
        cells = np.minimum((even * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)
        places.append(hilbert_index(cells, BITS) / float(1 << (BITS * DIRECTIONS)))
    return np.stack(places, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = curve_places(_unit(_matrix(batch.column("vector"))), seed)
                yield pa.RecordBatch.from_arrays([*batch.columns, list_column(list(places), pa.float64())], [*batch.schema.names, "places"])

    return run


def closest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` vectors of largest cosine for each query but itself, ties to
    the smaller id.  The chosen ones are scored again one by one, so that equal
    vectors score equally."""
    rough = np.round(_unit(queries) @ _unit(vectors).T, 11)
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query, row in zip(query_ids, queries, rough):
        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        near = np.flatnonzero((row >= least) & (row > -np.inf))
        near = near[np.lexsort((ids[near], -row[near]))][:k]
        norms = np.sqrt((query * query).sum()) * np.sqrt((vectors[near] ** 2).sum(axis=1))
        out.append((np.full(len(near), query_id), ids[near], (vectors[near] * query).sum(axis=1) / norms))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def window_width(placed: DataFrame, queries: DataFrame, blocks: int, k: int) -> int:
    """Blocks to each side within which ``RECALL`` of the sample's true
    neighbours lie on at least one curve."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector", "places").collect()
    ids, vectors = np.array([r.vec_id for r in sample]), np.array([r.vector for r in sample], float)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield closest(ids, vectors, batch.column("vec_id").to_numpy(), _matrix(batch.column("vector")), k)

    true = _ranked(placed.select("vec_id", "vector").mapInArrow(scan, "query_id long, vec_id long, score double"), k)
    near = true.join(placed.select("vec_id", "places"), "vec_id").select("query_id", "places").collect()
    place = {r.vec_id: np.array(r.places) for r in sample}
    apart = [np.abs((place[r.query_id] * blocks).astype(int) - (np.array(r.places) * blocks).astype(int)).min() for r in near]
    return int(np.quantile(apart, RECALL, method="higher")) if apart else 0


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return FOUND.empty_table()
        sides = (queries["query_id"], queries["query"], vectors["vec_id"], vectors["vector"])
        a, x, b, y = (c.combine_chunks() for c in sides)
        return pa.Table.from_batches([closest(a.to_numpy(), _matrix(x), b.to_numpy(), _matrix(y), k)], FOUND)

    return run


FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def nearest(vectors: DataFrame, is_query, k: int = NEIGHBOURS, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for
    each row of ``vectors`` (``vec_id, embedding``) that meets ``is_query``.

    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do those of another length than most.  A query is never its own
    neighbour; with fewer candidates all are returned; ties go to the smaller
    id; repeated rows count once.
    """
    store = Workspace(vectors.sparkSession, "nearest_vectors")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    whole = vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    lengths = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = whole.where(F.size("vector") == (lengths.n if lengths else 0))
    placed = store.store(whole.mapInArrow(_place(seed), "vec_id long, vector array<double>, places array<double>"), "placed")
    count = placed.count()
    blocks = max(1, -(-count // BLOCK))
    queries = placed.where(is_query)
    width = window_width(placed, queries, blocks, k)
    curves = 1 if 2 * width + 1 >= blocks else CURVES
    width = blocks if curves == 1 else width

    block = F.floor(F.col("place") * blocks).cast("int")
    by_curve = lambda rows: rows.select("vec_id", "vector", F.posexplode(F.slice("places", 1, curves)).alias("curve", "place"))
    here = by_curve(placed).withColumn("block", block)
    around = F.sequence(F.greatest(block - width, F.lit(0)), F.least(block + width, F.lit(blocks - 1)))
    asked = by_curve(queries).select("vec_id", "vector", "curve", F.explode(around).alias("block"))
    # Crowded blocks, and the queries that meet in them, are cut into parts.
    deal = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    sizes = here.groupBy("curve", "block").agg(F.count(F.lit(1)).alias("n"))
    sizes = store.store(sizes.join(asked.groupBy("curve", "block").agg(F.count(F.lit(1)).alias("m")), ["curve", "block"]), "sizes")
    key = ["curve", "block", "part", "turn"]
    part = F.pmod(F.xxhash64("vec_id"), deal("n")).cast("int")
    turn = F.pmod(F.xxhash64("vec_id"), deal("m")).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), deal(n) - 1))
    left = here.join(sizes, ["curve", "block"]).withColumn("part", part).withColumn("turn", every("m")).select(*key, "vec_id", "vector")
    right = asked.join(sizes, ["curve", "block"]).withColumn("turn", turn).withColumn("part", every("n"))
    right = right.select(*(F.col(c).alias(c) for c in key), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest vectors for every fiftieth row of ``embeddings``."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
