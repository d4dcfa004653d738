"""MinHash near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import minhash


def expected(rows, words, percent):
    """Size of every document's set and the smallest id that links reach."""
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(len(w) - words + 1)} if len(w) >= words else ({tuple(w)} if w else set())
    near = lambda a, b: 100 * len(a & b) >= percent * len(a | b)
    component, ids = {i: i for i in sets}, sorted(i for i in sets if sets[i])
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            if component[i] != component[j] and min(len(sets[i]), len(sets[j])) * 100 >= percent * max(len(sets[i]), len(sets[j])) and near(sets[i], sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def found(df):
    assert df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("words,percent,block", [(3, 85, 4096), (3, 85, 6), (5, 80, 5)])
def test_small_corpora(spark, monkeypatch, words, percent, block):
    # Made-up texts: families with one to many changed words, copies, odd rows.
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(percent + block)
    word = lambda: f"W{rng.randrange(3000)}"
    rows = [(5000, None), (5001, ""), (5002, "  "), (5003, "A"), (5004, "a"), (5005, "a b"), (5006, "x " * 500)]
    i = 0
    for _ in range(25):
        base = [word() for _ in range(rng.choice([4, 12, 40, 90, 250]))]
        for _ in range(rng.randint(1, 20)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4, 8])):
                text[rng.randrange(len(text))] = word()
            rows.append((i := i + 1, " ".join(text) + rng.choice(["", " tail"])))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    assert found(minhash.near_duplicates(docs, words, percent)) == expected(rows, words, percent)


def test_chains_of_which_only_neighbours_are_similar(spark):
    # Made-up texts: each drops the first word of the one before and adds one.
    words = [f"w{i}" for i in range(260)]
    rows = [(200 - i, " ".join(words[i : i + 60])) for i in range(0, 200, 3)] + [(500, " ".join(words[:60])), (500, " ".join(words[:60]))]
    assert found(minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows, 3, 85)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(7)
    shared, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (9000, 500, 500))
    one, other = (minhash.signature(np.concatenate([shared, x]), 85) for x in (a, b))
    assert abs((one == other).mean() - 0.9) < 0.1
    assert (1 - 0.85**minhash.ROWS) ** minhash.bands(85) <= minhash.MISSED


def test_long_texts_are_split_alike(monkeypatch):
    text = b" ".join(b"w%d" % (i * i % 701) for i in range(3000)) + b"\n" + b"y" * 900
    whole = minhash.shingles(text, 3)
    monkeypatch.setattr(minhash, "_CHUNK", 50)
    assert np.array_equal(minhash.shingles(text, 3), whole)


def test_sample_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert found(minhash.deduplicated_documents(spark, sf001)) == expected(docs, 3, 85)


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert minhash.near_duplicates(docs.where(F.lit(False))).count() == 0
