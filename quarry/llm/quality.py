"""Document quality by regularised quadratic discriminant analysis."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Workspace, read_table, sliced, whole_text

# A document is good when its score reaches this value.
ACCEPT = 0.7

# Share of each class covariance that is replaced by its average variance.
SHRINKAGE = 0.05

# Neutral words added to every text, so that the shares of a very short text
# are not extreme by chance.
FEW_WORDS = 20

_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
# Marks that prose uses; any other ASCII punctuation counts as a symbol.
_PROSE_MARK = np.array([b in b".,;:'\"-()?" for b in range(256)])
_SYMBOL = np.array([33 <= b <= 126 for b in range(256)]) & ~_LETTER & ~_DIGIT & ~_PROSE_MARK

STATISTICS = [
    "log_words", "log_word_length", "capitals", "symbols", "digits", "prose_marks", "distinct_words", "repeated_words", "lines",
]


def statistics(text: bytes) -> list[float]:
    """Statistics of a text, transformed towards a normal distribution:
    logarithms of sizes and square roots of shares."""
    words = text.split()
    n, size = len(words) + FEW_WORDS, len(text) + 6 * FEW_WORDS
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = [
        counts[_CAPITAL].sum() / (counts[_LETTER].sum() + 6 * FEW_WORDS),
        counts[_SYMBOL].sum() / size,
        counts[_DIGIT].sum() / size,
        counts[_PROSE_MARK].sum() / size,
        # Vocabulary grows with the length of a text, at about its 0.85th power.
        len(set(words)) / n**0.85,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        text.count(b"\n") / n,
    ]
    return [float(np.log1p(len(words))), float(np.log(size / n)), *np.sqrt(share).tolist()]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        rows = [statistics(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, x array<double>``: the ``STATISTICS`` of every whole text."""
    return whole_text(docs).mapInArrow(_measure, "doc_id long, x array<double>")


@dataclass
class ClassDensity:
    """Normal density of one class with its inverted Cholesky factor."""

    log_share: float
    mean: np.ndarray
    whiten: np.ndarray
    half_log_det: float

    @classmethod
    def fit(cls, share: float, mean: np.ndarray, covariance: np.ndarray, shrinkage: float) -> ClassDensity:
        d = len(mean)
        spread = max(np.trace(covariance) / d, 1e-6)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread * np.eye(d) + 1e-9 * np.eye(d))
        return cls(float(np.log(share)), mean, np.linalg.inv(factor), float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Up to a constant that all classes share."""
        distance = ((x - self.mean) @ self.whiten.T) ** 2
        return self.log_share - self.half_log_det - distance.sum(axis=1) / 2


@dataclass
class QuadraticDiscriminant:
    """Two class densities over statistics scaled to unit variance; a model
    trained without one of the classes gives every document ``constant``."""

    scale: np.ndarray
    good: ClassDensity | None
    bad: ClassDensity | None
    constant: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class."""
        if self.good is None or self.bad is None:
            return np.full(len(x), self.constant)
        x = x / self.scale
        difference = self.good.log_density(x) - self.bad.log_density(x)
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))


def _moments(rows: DataFrame) -> list[Row]:
    """Per class: row count, sums and sums of products (one row a class)."""
    d = range(len(STATISTICS))
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in d]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}_{j}") for i, j in combinations_with_replacement(d, 2)]
    return rows.groupBy("quality").agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect()


def fit(rows: DataFrame, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fit the discriminant to all rows of ``quality, x``.

    Spark adds up counts, sums and products; only these reach the driver.
    """
    d = len(STATISTICS)
    found = {}
    for row in _moments(rows):
        mean = np.array([row[f"s{i}"] for i in range(d)]) / row.n
        square = np.zeros((d, d))
        for i, j in combinations_with_replacement(range(d), 2):
            square[i, j] = square[j, i] = row[f"p{i}_{j}"] / row.n
        found[row.quality] = (row.n, mean, square - np.outer(mean, mean))
    total = sum(n for n, _, _ in found.values())
    constant = found[1][0] / total if 1 in found else (0.0 if total else 0.5)
    if len(found) < 2:
        return QuadraticDiscriminant(np.ones(d), None, None, constant)
    scale = np.sqrt(np.maximum(sum(n * np.diag(cov) for n, _, cov in found.values()) / total, 1e-9))
    good, bad = (
        ClassDensity.fit(n / total, mean / scale, cov / np.outer(scale, scale), shrinkage)
        for n, mean, cov in (found[1], found[0])
    )
    return QuadraticDiscriminant(scale, good, bad, constant)


def held_out() -> F.Column:
    """Documents whose labels are kept from training: a quarter by id hash."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Score every document by the labels of those not held out.

    Returns ``doc_id, held_out, score, predicted``, one row per input row.  A
    null or empty text has the statistics of no words and is scored like any
    other.  Labels other than 0 and 1, and ids labelled both ways, teach
    nothing; with labels of one class only, every score is that class, and
    without labels it is 0.5.
    """
    measured = Workspace(docs.sparkSession, "quality").store(document_statistics(docs), "statistics")
    agreed = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other")
        .select("doc_id", "quality")
    )
    model = fit(measured.where(~held_out()).join(agreed, "doc_id").select("quality", "x"), shrinkage)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.array(frame.pop("x").tolist(), float).reshape(len(frame), -1)
            yield frame.assign(score=model.score(x))

    scored = measured.mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the ``labels`` table."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
