"""Text operators over a table of lines (``line`` column)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import byte_find, byte_length, split_on_space, tokenize_whitespace
from quarry.operators.common import lookup_join, top_k_per_group


def words(lines: DataFrame, line: str = "line") -> DataFrame:
    """One ``word`` row per whitespace token of every line."""
    return lines.select(F.explode(tokenize_whitespace(line)).alias("word"))


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n``: occurrences of each whitespace token, byte exact.

    Counting is partial per task before the shuffle, so a very common word
    moves as one row per task.
    """
    return words(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def inverted_index(lines: DataFrame, file: str = "path", line: str = "line") -> DataFrame:
    """``word, files, postings``: for every whitespace token the files that
    hold it, with ``n`` occurrences each, most first and then by path.

    Words are counted per file before postings are gathered, partially in
    each task, so a word's row grows with its files and not its occurrences.
    """
    words = lines.select(F.col(file).alias("path"), F.explode(tokenize_whitespace(line)).alias("word"))
    counts = words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    entry = F.struct((-F.col("n")).alias("order"), "path")
    found = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list(entry)).alias("found"))
    postings = F.transform("found", lambda e: F.struct(e["path"].alias("path"), (-e["order"]).alias("n")))
    return found.select("word", "files", postings.alias("postings"))


def file_keywords(counts: DataFrame, files: DataFrame, k: int = 10) -> DataFrame:
    """``path, rank, word, n, files, score``: the ``k`` words that set each file
    apart, from stored ``path, word, n`` counts and one row for each of all
    ``files``.

    A word scores ``n * ln(all files / files that hold it)``, rounded to nine
    places; ties go to the first word in binary order.
    """
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("n") * F.log(F.lit(files.count()) / F.col("files")), 9)
    scored = lookup_join(counts, held, ["word"]).withColumn("score", score)
    best = top_k_per_group(scored, ["path"], [F.desc("score"), F.asc("word")], k)
    return best.select("path", F.col("rank").cast("int"), "word", "n", "files", "score")


def space_token_counts(lines: DataFrame, line: str = "line", by: list[str] | None = None) -> DataFrame:
    """``[*by,] word, n`` over single-space tokens (``''`` is a word)."""
    keys = by or []
    toks = lines.select(*keys, F.explode(split_on_space(line)).alias("word"))
    return toks.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def distinct_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every distinct line value, byte exact; ``''`` is a value."""
    return lines.select(line).distinct()


def count_lines_containing(lines: DataFrame, substrings: list[str], line: str = "line") -> DataFrame:
    """``substring, lines``: lines holding each substring, in one scan."""
    aggs = [F.count_if(F.col(line).contains(s)).alias(f"c{i}") for i, s in enumerate(substrings)]
    totals = lines.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(s).alias("substring"), F.col(f"c{i}").alias("lines")) for i, s in enumerate(substrings)]
    )
    return totals.select(F.inline(pairs))


def length_and_find(lines: DataFrame, s: str, keys: list[str], line: str = "line") -> DataFrame:
    """UTF-8 byte length and byte offset of ``s`` (-1 if absent) per line."""
    return lines.select(
        *keys,
        byte_length(line).cast("int").alias("byte_length"),
        byte_find(line, s).cast("int").alias("find_offset"),
    )


def union_line_counts(inputs: list[DataFrame], line: str = "line") -> DataFrame:
    """``line, copies`` over the bag union of several line columns."""
    bag = reduce(DataFrame.unionAll, [df.select(F.col(line).alias("line")) for df in inputs])
    return bag.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
