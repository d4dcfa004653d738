"""Importance resampling: every figure against a direct computation."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash

from quarry.llm import resampling
from quarry.llm.interning import PADDING, intern, xxhash64

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def directly(docs, target, percent, least_words):
    bucket = lambda f: crc32(f.encode()) % 10000
    s, t = (Counter(bucket(f) for _, text in rows for f in features(text)[1]) for rows in (docs, target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    out, long_enough = [], []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None])
        if n_words >= least_words:
            long_enough.append(out[-1])
    for rank, row in enumerate(sorted(long_enough, key=lambda r: (-r[3], r[0]))[: len(long_enough) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out))


def test_hashes_and_slots():
    rng = np.random.default_rng(1)
    data = np.concatenate([rng.integers(97, 99, 5000).astype(np.uint8), np.zeros(PADDING, np.uint8)])
    starts, lengths = rng.integers(0, 4400, 3000), np.concatenate([rng.integers(1, 12, 2900), rng.integers(12, 600, 100)])
    strings = [data[s : s + n].tobytes() for s, n in zip(starts, lengths)]
    assert xxhash64(data, starts, lengths).tolist() == [xxhash.xxh64_intdigest(s) for s in strings]
    slots, table = intern(data, starts, lengths)
    assert len(set(zip(slots.tolist(), strings))) == len(set(strings)) == len(set(slots.tolist()))
    assert all(strings[table[slot]] == string for slot, string in zip(slots, strings))


def test_strings_with_equal_hashes_get_slots_of_their_own(monkeypatch):
    monkeypatch.setattr("quarry.llm.interning.xxhash64", lambda data, starts, lengths: np.zeros(len(starts), np.uint64))
    data = np.frombuffer(b"abcabd" + bytes(PADDING), np.uint8)
    slots, _ = intern(data, np.array([0, 3, 0, 1, 4]), np.array([2, 2, 3, 1, 1]))
    assert slots[0] == slots[1] and slots[3] == slots[4] and len(set(slots.tolist())) == 3


@pytest.mark.parametrize("block", [7, 1 << 17])
def test_matches_a_direct_computation(spark, monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK", block)
    rng = np.random.default_rng(5)
    vocabulary = ["Alpha", "beta", "été", "数据", "x1", "B", "gamma-ray", "a" * 300]
    texts = [" ".join(rng.choice(vocabulary, n)) for n in rng.integers(0, 60, 80)]
    texts += [None, "", " \t--", texts[3], texts[3], "one", "Ünder_score ÀB\x00c"]
    docs = list(enumerate(texts))
    target = [(0, "beta x1 alpha beta x1 alpha"), (1, None), (2, texts[5])]
    frame = lambda rows: spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, rank int")
    got = resampling.resample(frame(docs), frame(target), percent=30)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == directly(docs, target, 30, 20)


def test_sample_documents(spark, sf001):
    got = sorted(tuple(r) for r in resampling.documents_like_benchmark(spark, sf001).collect())
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(*(["doc_id"] if name == "documents" else ["item_id"]), "text").collect()]
    assert got == directly(read("documents"), read("benchmark"), 5, 20)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    one = spark.createDataFrame([(1, "word " * 40), (1, "word " * 40)], "doc_id long, text string")
    assert [r.rank for r in resampling.resample(one, empty, percent=50).collect()].count(1) == 1
