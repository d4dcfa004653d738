"""Passage removal by words against a direct count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm.repeated_passages import documents_without_repeats, remove_repeated_passages


def expected(texts: list[str | None], width: int) -> list[tuple[int, int, bytes]]:
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for words in split:
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            if seen[tuple(words[i : i + width])] > 1:
                gone[i : i + width] = [True] * width
        kept = [w for w, g in zip(words, gone) if not g]
        out.append((len(words), sum(gone), b" ".join(kept)))
    return out


@pytest.mark.parametrize("vocabulary", [2, 12, 400])
def test_small_corpora(spark, vocabulary):
    # Made-up texts with shared passages, copies and runs of one word.
    rng = random.Random(vocabulary)
    word = lambda: f"w{rng.randrange(vocabulary)}"
    shared = [[word() for _ in range(rng.randint(5, 40))] for _ in range(6)]
    texts: list[str | None] = [None, "", " \n", "a", "x " * 300, "x " * 9, "éa b c " * 20]
    for _ in range(120):
        parts = [[word() for _ in range(rng.randint(0, 30))]]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(shared), [word() for _ in range(rng.randint(0, 12))]]
        texts.append(" ".join(w for p in parts for w in p))
    texts += texts[20:30] + [texts[20]]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(5, texts[5], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts int")
    want = Counter((i, *e) for (i, _, _), e in zip(rows, expected([t for _, t, _ in rows], 10)))
    got = Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in remove_repeated_passages(docs, 10, 4).collect())
    assert got == want


def test_sample_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {d.doc_id: (n, gone, hashlib.sha256(kept).hexdigest()) for d, (n, gone, kept) in zip(docs, expected([d.text for d in docs], 35))}
    assert {r[0]: tuple(r[1:]) for r in documents_without_repeats(spark, sf001).collect()} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string").where(F.lit(False))
    assert remove_repeated_passages(docs).count() == 0
