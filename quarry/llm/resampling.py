"""Importance resampling of documents towards a target text collection.

Texts are described by how often their word n-grams fall into each of a fixed
number of buckets.  A bucket that is more frequent in the target than in the
documents has a positive gain; a document's weight is the sum of its features'
gains.  Random noise of the Gumbel kind turns the highest scores into a sample
without replacement, drawn in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.checksums import checksums, joined
from quarry.llm.common import Workspace, read_table, sliced
from quarry.llm.interning import PADDING, intern
from quarry.operators.ordering import number_globally

BUCKETS = 10_000
GRAMS = 3

# Shorter documents are never drawn.
LEAST_WORDS = 20
PERCENT = 5

# Words whose n-grams are interned together.
BLOCK = 1 << 17

# Words consist of digits, letters and all characters beyond ASCII; A to Z are
# lower-cased, and every other byte separates words.
_SPACE = 32
_FOLDED = np.full(256, _SPACE, np.uint8)
for _first, _last, _shift in ((48, 57, 0), (65, 90, 32), (97, 122, 0), (128, 255, 0)):
    _FOLDED[_first : _last + 1] = np.arange(_first, _last + 1) + _shift


def split_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts with one space after each, every word's first
    byte and end, and the number of words of every text."""
    raw = _FOLDED[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    solid = raw != _SPACE
    after = np.zeros_like(solid)
    after[1:] = solid[:-1]
    firsts = np.flatnonzero(solid & ~after)
    data = np.concatenate([raw[solid | after], np.zeros(PADDING, np.uint8)])
    ends = np.flatnonzero(data == _SPACE)
    starts = np.concatenate([np.zeros(min(len(ends), 1), np.int64), ends[:-1] + 1])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return data, starts, ends, np.diff(np.searchsorted(firsts, text_ends), prepend=0)


def _checksums(first: np.ndarray, last: np.ndarray, words: np.ndarray, spaced: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of the words from ``first`` to ``last``, joined by spaces."""
    out, longer, step = words[first], np.flatnonzero(last > first), 1
    while len(longer):
        word = first[longer] + step
        out[longer] = joined(out[longer], spaced[word], lengths[word] + 1)
        longer, step = longer[last[longer] > word], step + 1
    return out


def features(texts: list[bytes], grams: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts' n-grams, block by block: the text and the table slot of every
    occurrence, and each slot's bucket and number of occurrences.

    An n-gram's bucket is the CRC-32 of its words, joined by one space.
    """
    data, starts, ends, counts = split_words(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    words = checksums(data, starts, ends - starts)
    # From the second word on, an n-gram goes on with a space and a word.
    spaced = joined(np.full_like(words, crc32(b" ")), words, ends - starts)
    for begin in range(0, len(starts), BLOCK):
        first = [np.arange(begin, min(begin + BLOCK, len(starts) - n)) for n in range(grams)]
        first = [f[text[f] == text[f + n]] for n, f in enumerate(first)]
        last = np.concatenate([f + n for n, f in enumerate(first)])
        first = np.concatenate(first)
        at, lengths = starts[first], ends[last] - starts[first]
        slots, table = intern(data, at, lengths)
        used = np.flatnonzero(table >= 0)
        bucket = np.zeros(len(table), np.int64)
        bucket[used] = _checksums(first[table[used]], last[table[used]], words, spaced, ends - starts) % buckets
        yield text[first], slots, bucket, np.bincount(slots, minlength=len(table))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").to_pylist()


def _count(grams: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in sliced(batches, "text"):
            for _, _, bucket, times in features(_texts(batch), grams, buckets):
                total += np.bincount(bucket, times, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return run


def _weigh(gains: np.ndarray, grams: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            texts = _texts(batch)
            words, found, weight = np.zeros((3, len(texts)), np.int64)
            words += split_words(texts)[3]
            for text, slots, bucket, _ in features(texts, grams, len(gains)):
                found += np.bincount(text, minlength=len(texts))
                weight += np.bincount(text, gains[bucket][slots], len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (words, found, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return run


def bucket_counts(texts: DataFrame, grams: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; at most
    ``buckets`` rows leave a task, and as many reach the driver."""
    counted = texts.select("text").mapInArrow(_count(grams, buckets), "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares."""
    size, target_size = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * size / ((s + 1.0) * target_size) for s, t in zip(documents.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _noise(seed: int) -> F.Column:
    """Gumbel noise in thousandths, fixed by the document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, grams: int = GRAMS, buckets: int = BUCKETS, least_words: int = LEAST_WORDS, seed: int = 42) -> DataFrame:
    """Draw ``percent`` in a hundred of the documents that have ``least_words``
    words, those most like ``target`` being likeliest.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of
    ``docs``; ``rank`` counts the drawn ones from 1 by falling score, ties to
    the smaller id, and is null for the rest.  Null, empty and wordless texts
    have no features and weigh nothing.  Repeated rows are documents of their
    own, and a row without an id has no score and comes last.
    """
    store = Workspace(docs.sparkSession, "resampling")
    texts, wanted = (df.select(*ids, F.coalesce("text", F.lit("")).cast("binary").alias("text")) for df, ids in ((docs, ["doc_id"]), (target, [])))
    gains = bucket_gains(bucket_counts(texts, grams, buckets), bucket_counts(wanted, grams, buckets))
    weighed = texts.mapInArrow(_weigh(gains, grams), "doc_id long, n_words long, n_features long, weight long")
    scored = store.store(weighed.withColumn("score", F.col("weight") + _noise(seed)), "scored")
    columns = ["doc_id", "n_features", "weight", "score"]
    long_enough = scored.where(F.col("n_words") >= least_words)
    drawn = long_enough.count() * percent // 100
    ranked = number_globally(long_enough.select(*columns), [F.desc_nulls_last("score"), F.asc("doc_id")], f"{store.root}/sorted", "rank")
    ranked = ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return ranked.unionByName(scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw documents that resemble the benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
