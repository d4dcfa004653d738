"""Typed records from delimited text: score lines, integer lines and
rectangles, with the group-and-sort jobs built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import parse_int, tokenize_whitespace


def parse_scores(lines: DataFrame, keys: list[str], line: str = "line") -> DataFrame:
    """``name, score, valid`` from whitespace-delimited ``name score`` lines.

    Lines without any token are dropped; a score that is not a 32-bit
    integer is NULL and the row is marked invalid.
    """
    tokens = tokenize_whitespace(line)
    parsed = lines.select(*keys, tokens.alias("_t")).where(F.size("_t") > 0)
    score = parse_int(F.get("_t", 1), "int")
    return parsed.select(*keys, F.get("_t", 0).alias("name"), score.alias("score"), score.isNotNull().alias("valid"))


def average_scores(scores: DataFrame) -> DataFrame:
    """``name, avg_score, n_scores``: one true mean per name, truncated
    toward zero.  Sum and count are combined per task before the shuffle."""
    valid = scores.where("valid")
    return valid.groupBy("name").agg(
        F.expr("sum(CAST(score AS BIGINT)) div count(score)").alias("avg_score"),
        F.count("score").alias("n_scores"),
    )


def parse_integers(lines: DataFrame, keys: list[str], line: str = "line") -> DataFrame:
    """``value int`` from lines that are exactly a signed 32-bit integer."""
    value = parse_int(line, "int")
    return lines.select(*keys, value.alias("value")).where(F.col("value").isNotNull())


def rectangles_with_area(rects: DataFrame) -> DataFrame:
    """Rectangles with both sides, their 64-bit ``area`` and ``bucket``
    (0 for squares, 1 otherwise)."""
    r = rects.where(F.col("length").isNotNull() & F.col("width").isNotNull())
    return r.select(
        "*",
        (F.col("length").cast("long") * F.col("width").cast("long")).alias("area"),
        F.when(F.col("length") == F.col("width"), 0).otherwise(1).cast("int").alias("bucket"),
    )


def one_per_area(rects: DataFrame) -> DataFrame:
    """``bucket, area, length, width``: per bucket and area, the rectangle
    with the smallest ``(length, width)``."""
    r = rectangles_with_area(rects)
    best = r.groupBy("bucket", "area").agg(F.min(F.struct("length", "width")).alias("_m"))
    return best.select("bucket", "area", "_m.length", "_m.width")
