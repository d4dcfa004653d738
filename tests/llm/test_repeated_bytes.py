"""Removal of earlier byte strings against a direct search."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.repeated_bytes import documents_without_earlier_strings, remove_earlier_strings
from quarry.llm.suffix_array import suffix_ranks


def expected(rows: list[tuple[int, str | None]], width: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    for i, text in sorted(rows, key=lambda r: -r[0]):
        raw = (text or "").encode()
        first.update((raw[j : j + width], i) for j in range(len(raw) - width + 1))
    out = []
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for j in range(len(raw) - width + 1):
            if first[raw[j : j + width]] < i:
                gone[j : j + width] = b"\1" * width
        spans = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        out.append((i, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return out


def test_suffix_ranks_sort_by_the_first_bytes():
    rng = np.random.default_rng(3)
    for size, letters, width in ((1, 2, 5), (300, 2, 50), (2000, 3, 13), (500, 1, 50), (400, 200, 8), (300, 4, 3)):
        data = rng.integers(0, letters, size).astype(np.uint8) + 65
        ranks = suffix_ranks(data, width)
        keys = [data[i : i + width].tobytes().ljust(width, b"\0") for i in range(size)]
        place = {k: i for i, k in reversed(list(enumerate(sorted(keys), 1)))}
        assert ranks.tolist() == [place[k] for k in keys]


@pytest.mark.parametrize("common", [3, 10_000])
def test_small_corpora(spark, common):
    # Made-up texts with shared strings, copies, periodic stretches and odd rows.
    rng = random.Random(common)
    piece = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [piece(rng.randint(6, 60)) for _ in range(8)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "a"), (3, "xy" * 200), (4, "xy" * 9 + "z"), (900, "xy" * 30)]
    for i in range(150):
        rows.append((10 + i * 3, "".join(piece(rng.randint(0, 40)) + (rng.choice(shared) if rng.random() < 0.6 else "") for _ in range(rng.randint(0, 5)))))
    rows += [(700 + i, rows[20 + i // 2][1]) for i in range(12)] + [(3, "xy" * 200), (20, "other " + shared[0])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, start int")
    got = Counter((*r[:4], bytes(r.kept)) for r in remove_earlier_strings(docs, 12, 5, common).collect())
    assert got == Counter(expected(rows, 12))


def test_sample_documents(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    want = {(*e[:4], hashlib.sha256(e[4]).hexdigest()) for e in expected(docs, 50)}
    assert {tuple(r) for r in documents_without_earlier_strings(spark, sf0001).collect()} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string").where(F.lit(False))
    assert remove_earlier_strings(docs).count() == 0
