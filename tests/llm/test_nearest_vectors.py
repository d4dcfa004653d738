"""Nearest vectors: recall against brute force, ties and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import nearest_vectors as nv


def brute(ids, x, queries, k):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for q in queries:
        score = np.round(unit @ unit[list(ids).index(q)], 11)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[q] = [int(ids[i]) for i in order]
    return out


def test_the_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = np.argsort(nv.hilbert_index(grid, 3))
    assert len(set(order.tolist())) == 512
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_recall_on_clustered_and_even_vectors(spark, monkeypatch, spread):
    monkeypatch.setattr(nv, "BLOCK", 50)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 16))[rng.integers(0, 60, 2000)] + spread * rng.normal(size=(2000, 16))
    ids = np.arange(2000)
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<double>")
    got = nv.nearest(df, F.col("vec_id") % 20 == 0).collect()
    want = brute(ids, x, range(0, 2000, 20), 5)
    assert len(got) == 500
    assert np.mean([r.vec_id in want[r.query_id] for r in got]) >= 0.9


def test_sample_embeddings(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    want = brute(ids, x, [int(i) for i in ids if i % 50 == 0], 5)
    got = nv.embedding_neighbours(spark, sf001).collect()
    assert np.mean([want[r.query_id][r.rank - 1] == r.vec_id for r in got]) >= 0.9 and len(got) == 5 * len(want)


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, None]), (8, [1.0]), (9, []), (10, [-1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nv.nearest(df, F.col("vec_id") % 5 == 0).collect())
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 10, -1.0), (10, 1, 0, -1.0), (10, 2, 1, -1.0), (10, 3, 2, -1.0)]
    assert nv.nearest(df.where(F.lit(False)), F.lit(True)).count() == 0
