"""BM25 search against scoring every document."""

from __future__ import annotations

import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import ranked_search as rs


def expected(rows, queries, k):
    bags = {i: Counter((t or "").encode().lower().split()) for i, t in rows}
    bags = {i: b for i, b in bags.items() if b}
    n, mean = len(bags), sum(sum(b.values()) for b in bags.values()) / max(len(bags), 1)
    df = Counter(w for b in bags.values() for w in b)
    out = {}
    for q in queries:
        scores = {}
        for i, bag in bags.items():
            norm = rs.K1 * (1 - rs.B + rs.B * sum(bag.values()) / mean)
            score = sum(math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * bag[w] * (rs.K1 + 1) / (bag[w] + norm) for w in bags.get(q, ()) if w in bag)
            if i != q and score > 0:
                scores[i] = score
        out[q] = sorted(scores.items(), key=lambda x: (-round(x[1], 8), x[0]))[:k]
    return out


def check(found, want):
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    assert set(got) == {q for q, hits in want.items() if hits}
    for q, hits in got.items():
        assert [i for i, _ in hits] == [i for i, _ in want[q]]
        assert [s for _, s in hits] == pytest.approx([s for _, s in want[q]], abs=1e-7)


def test_sample_documents(spark, sf001, monkeypatch):
    monkeypatch.setattr(rs, "QUERY_WORDS", 300)
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    check(rs.documents_like(spark, sf001).collect(), expected(rows, [i for i, _ in rows if i % 100 == 0], 10))


def test_odd_rows(spark):
    rows = [(0, None), (1, ""), (100, "a B c"), (200, "nobody"), (300, " "), (3, "b"), (4, "B"), (5, "c " * 20_000), (400, "c a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, rank int")
    check(rs.search(docs, F.col("doc_id") % 100 == 0).collect(), expected(rows, [0, 100, 200, 300, 400], 10))
    assert rs.search(docs.where(F.lit(False)), F.col("doc_id") % 100 == 0).count() == 0


def test_repeated_ids_are_one_hit(spark):
    docs = spark.createDataFrame([(100, "a b c"), (2, "a b"), (2, "a b"), (2, "a"), (3, "b"), (4, "a b")], "doc_id long, text string")
    hits = rs.search(docs, F.col("doc_id") == 100, k=2).orderBy("rank").collect()
    assert [(h.rank, h.doc_id) for h in hits] == [(1, 2), (2, 4)] and hits[0].score == hits[1].score


def test_pruned_search_finds_what_a_full_one_does():
    """Any score to reach gives the same hits as scoring every document, and
    high ones leave out postings."""
    rng = np.random.default_rng(5)
    bags = [np.unique(np.minimum(rng.zipf(1.3, 60), 5_000)) for _ in range(900)]
    sizes = np.array([len(b) for b in bags])
    terms, times = np.concatenate(bags), rng.integers(1, 9, sizes.sum())
    shard = rs.Shard(np.arange(900), sizes * 3, sizes, terms, times, float(sizes.mean() * 3))
    read, everything, pruned = [], 0, 0
    whole = shard._scores
    shard._scores = lambda begins, ends, weights: (read.append((ends - begins).sum()), whole(begins, ends, weights))[1]
    for query in bags[:30]:
        lists = shard.places(query)
        weights = np.log(900 / (np.diff(shard.lists)[lists] + 1) + 1)
        read.clear()
        ids, scores = shard.search(lists, weights, 0.0)
        everything += sum(read)
        for least in np.quantile(scores, [0.1, 0.5, 0.9, 0.995]):
            read.clear()
            some, reached = shard.search(lists, weights, least - 1e-9)
            assert set(some) == set(ids[scores >= least - 1e-9])
            np.testing.assert_allclose(reached, scores[np.searchsorted(ids, some)])
        pruned += sum(read)
    assert pruned < 0.8 * everything


def test_lists_of_common_words_are_not_read_query_by_query(monkeypatch):
    rng = np.random.default_rng(6)
    bags = [np.unique(np.minimum(rng.zipf(1.3, 60), 5_000)) for _ in range(900)]
    terms, sizes = np.concatenate(bags), np.array([len(b) for b in bags])
    columns = [pa.array(range(900)), pa.array(sizes), rs.list_column(bags, pa.int64()), rs.list_column([np.ones(n) for n in sizes], pa.int32())]
    docs = pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "times"])
    asked = rs.Queries(np.arange(30), np.cumsum(sizes[:30]), np.concatenate(bags[:30]), np.ones(sizes[:30].sum()))
    read, whole = [], rs.Shard._scores
    monkeypatch.setattr(rs.Shard, "_scores", lambda self, begins, ends, weights: (read.append((ends - begins).sum()), whole(self, begins, ends, weights))[1])
    hits = next(rs._search(SimpleNamespace(value=asked), 10, float(sizes.mean()))(iter([docs]))).to_pylist()
    shared = sum(int(np.isin(terms, bag).sum()) for bag in bags[:30])
    assert sum(read) < shared / 2
    for i, bag in enumerate(bags[:30]):
        norm = rs.K1 * (1 - rs.B + rs.B * sizes / sizes.mean())
        scores = np.array([np.isin(b, bag).sum() for b in bags]) * (rs.K1 + 1) / (1 + norm)
        want = sorted((-round(s, 8), j) for j, s in enumerate(scores) if j != i)[:10]
        assert [h["doc_id"] for h in hits if h["query_id"] == i] == [j for _, j in want]
