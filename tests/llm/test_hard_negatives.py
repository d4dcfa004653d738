"""Hard negatives against a direct search, with ties and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as hn


def directly(rows, anchors, positives=5, negatives=10):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows], float)).astype(np.int64)
    out = []
    for a in np.flatnonzero([anchors(i) for i in ids]):
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [n for n in order if labels[n] != labels[a] and 30 * score[p] <= 100 * score[n] <= 90 * score[p]]
            out += [(int(ids[a]), int(ids[p]), rank, int(ids[n]), int(score[p]), int(score[n])) for rank, n in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("dimensions", [2, 24])
def test_matches_a_direct_search(spark, monkeypatch, dimensions):
    monkeypatch.setattr(hn, "LEAF", 8)
    monkeypatch.setattr(hn, "FANOUT", 3)
    monkeypatch.setattr(hn, "SHARD_VALUES", 300 * dimensions)
    monkeypatch.setattr(hn, "ANCHORS", 20)
    rng = np.random.default_rng(dimensions)
    # Coarse values and repeated vectors make many ties.
    x = np.round(rng.normal(size=(900, dimensions)), 1)
    x[300:400] = x[5]
    rows = [(int(i), v.tolist(), int(label)) for i, v, label in zip(rng.permutation(900), x, rng.integers(0, 4, 900))]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, turn string")
    got = sorted(tuple(r) for r in hn.mine(df, F.col("vec_id") % 20 == 0).collect())
    assert got == directly(rows, lambda i: i % 20 == 0)


def test_searches_open_few_leaves_of_clustered_vectors():
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(40, 3)) * 50, 100, axis=0) + rng.normal(size=(4000, 3))
    tree = hn.PackedTree(np.arange(4000), np.zeros(4000, np.int64), x)
    search = tree.search(x[0])
    score = x @ x[0]
    assert [i for _, i in search.best(5, 0, same=True)] == np.argsort(-score)[:5].tolist()
    assert len(search.scores) < len(tree.levels[0][0]) / 3


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 2), (3, [0.5, 9.0], 3), (4, [0.95, 0.0], 2), (5, [-1.0, 0.0], 2)]
    odd = [(2, [0.5, 0.0], 2), (6, None, 2), (7, [nan, 1.0], 2), (8, [0.5, inf], 2), (9, [0.5, None], 2), (10, [0.5, 0.0], None), (11, [0.5], 2), (12, [], 2), (None, [0.5, 0.0], 2)]
    df = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, label int")
    assert sorted(tuple(r) for r in hn.mine(df, F.col("vec_id") == 0).collect()) == directly(good, lambda i: i == 0)
    assert hn.mine(df.where(F.lit(False)), F.lit(True)).count() == 0
