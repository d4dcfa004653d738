"""Similarity components against a comparison of all pairs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import similar_documents as sd
from quarry.llm.common import Workspace, read_table


def expected(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(len(w) - words + 1)} if len(w) >= words else ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            common = len(sets[i] & sets[j])
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("words,percent,block", [(3, 90, 128), (5, 80, 4), (2, 60, 3)])
def test_small_corpora(spark, monkeypatch, words, percent, block):
    # Made-up texts: families with one to many changed words, copies, odd rows.
    monkeypatch.setattr(sd, "BLOCK", block)
    rng = random.Random(percent)
    word = lambda: f"W{rng.randrange(3000)}"
    rows = [(5000, None), (5001, ""), (5002, "  "), (5003, "A"), (5004, "a"), (5005, "a b"), (5006, "x " * 500)]
    i = 0
    for _ in range(25):
        base = [word() for _ in range(rng.choice([4, 12, 40, 90, 250]))]
        for _ in range(rng.randint(1, 14)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4, 8])):
                text[rng.randrange(len(text))] = word()
            rows.append((i := i + 1, " ".join(text) + rng.choice(["", " tail"])))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in sd.similar_documents(docs, words, percent).collect()}
    assert got == expected(rows, words, percent)


def test_every_link_is_counted(spark, monkeypatch):
    monkeypatch.setattr(sd, "COUNTED_BLOCK", 8)
    # Made-up texts: chains in which only near neighbours are similar, and copies.
    rows = [(900, None), (901, ""), (902, "a b"), (903, "A b")]
    for chain in range(3):
        words = [f"w{chain}_{i}" for i in range(100 + 60 * chain)]
        rows += [(100 * chain + i, " ".join(words[2 * i : 2 * i + 80])) for i in range(10 + 30 * chain)]
    rows += [(800, rows[5][1]), (801, rows[5][1]), (801, rows[5][1]), (802, rows[30][1])]
    sets = {i: {tuple(w[j : j + 3]) for j in range(max(len(w) - 2, min(len(w), 1)))} for i, t in rows for w in [(t or "").lower().split()]}
    similar = lambda a, b: a and 100 * len(a & b) >= 90 * len(a | b)
    want = {i: sum(bool(similar(a, b)) for j, b in sets.items() if i != j) for i, a in sets.items()}
    out = sd.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), count_links=True).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: r.n_links for r in out} == want
    assert len({r.component_id for r in out if r.doc_id < 10}) == 1 and want[0] < 9


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(1)
    for percent in (60, 80, 90):
        for _ in range(400):
            size = int(rng.integers(2, 400))
            a = np.unique(rng.integers(-(2**62), 2**62, size))
            changes = int(rng.integers(0, size * (100 - percent) // 100 + 2))
            b = np.unique(np.concatenate([a[changes:], rng.integers(-(2**62), 2**62, int(rng.integers(0, changes + 1)))]))
            common = len(np.intersect1d(a, b))
            if len(b) and not np.array_equal(a, b) and 100 * common >= percent * (len(a) + len(b) - common):
                assert len(np.intersect1d(sd.tile_keys(a, percent), sd.tile_keys(b, percent)))


def test_bitmaps_bound_the_overlap():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 3000, int(rng.integers(1, 900)))) * 0x5851F42D4C957F2D for _ in "ab")
        assert sd.overlap_bound(sd.bitmap(a), len(a), sd.bitmap(b), len(b)) >= len(np.intersect1d(a, b))


def test_sample_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in sd.document_groups(spark, sf001).collect()}
    assert got == expected(docs, 3, 90)


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert sd.similar_documents(docs.where(F.lit(False))).count() == 0


def test_only_tables_of_the_result_stay_on_disk(spark, sf001, monkeypatch):
    stores = []
    monkeypatch.setattr(sd, "Workspace", lambda *args: stores.append(Workspace(*args)) or stores[0])
    groups = sd.similar_documents(read_table(spark, sf001, "documents"))
    assert sorted(os.listdir(stores[0].root.removeprefix("file:"))) == ["named", "rows"]
    assert groups.count() == read_table(spark, sf001, "documents").count()
