"""Text jobs over ``text_lines`` (``path, line_no, line, modified_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_on_space as split_col
from quarry.functions.text import tokenize_whitespace as tokenize_col
from quarry.operators import text as T
from quarry.operators.ordering import number_globally
from quarry.plans._io import output_dir
from quarry.sources.seqfile import read_sequence_file, write_sequence_file
from quarry.sources.sinks import materialize, read_lines, write_kv_text, write_lines
from quarry.tables import read_table


def _text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def split_on_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space tokens of every line and their number."""
    tokens = split_col("line")
    return _text_lines(spark, tables_dir).select(
        "path", "line_no", tokens.alias("tokens"), F.size(tokens).alias("n_tokens")
    )


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace-run tokens of every line."""
    return _text_lines(spark, tables_dir).select("path", "line_no", tokenize_col("line").alias("tokens"))


def word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences per word over all lines, written as ``word<TAB>n``."""
    out = output_dir(spark, "word_count", out_dir)
    counts = materialize(T.word_counts(_text_lines(spark, tables_dir)), f"{out}/table")
    write_kv_text(counts, "word", "n", f"{out}/text")
    return counts


def file_keywords(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten most characteristic words of every file."""
    out = output_dir(spark, "file_keywords", out_dir)
    lines = _text_lines(spark, tables_dir)
    words = lines.select("path", F.explode(tokenize_col("line")).alias("word"))
    counts = materialize(words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n")), f"{out}/counts")
    return T.file_keywords(counts, lines.select("path").distinct())


def words_by_frequency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Words numbered by descending count (ties by word, binary order).

    Stage one stores the counts as key/value records; stage two reads them
    back, numbers them globally and writes one ordered
    ``n<TAB>word`` output whose part files concatenate in order.
    """
    out = output_dir(spark, "words_by_frequency", out_dir)
    counts = materialize(T.word_counts(_text_lines(spark, tables_dir)), f"{out}/counts")
    numbered = number_globally(counts, [F.desc("n"), F.asc("word")], f"{out}/sorted")
    table = materialize(numbered.select("position", "n", "word"), f"{out}/table")
    table.orderBy("position").select(F.concat_ws("\t", F.col("n").cast("string"), "word").alias("value")).write.mode(
        "errorifexists"
    ).text(f"{out}/text")
    return table


def inverted_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search index over the text files, written as a table: for every word,
    the files that hold it and how often."""
    out = output_dir(spark, "inverted_index", out_dir)
    return materialize(T.inverted_index(_text_lines(spark, tables_dir)), f"{out}/index")


def distinct_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct line once, written as text."""
    out = output_dir(spark, "distinct_lines", out_dir)
    table = materialize(T.distinct_lines(_text_lines(spark, tables_dir)), f"{out}/table")
    write_lines(table, "line", f"{out}/text")
    return table


def count_lines_containing(spark: SparkSession, tables_dir: str, substrings: list[str] | None = None) -> DataFrame:
    """Lines holding each substring (default ``a`` and ``b``), one scan."""
    return T.count_lines_containing(_text_lines(spark, tables_dir), substrings or ["a", "b"])


def text_length_and_find(spark: SparkSession, tables_dir: str, s: str = "a") -> DataFrame:
    """UTF-8 byte length of each line and byte offset of ``s``."""
    return T.length_and_find(_text_lines(spark, tables_dir), s, ["path", "line_no"])


def union_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines over text, score and number lines with their copies."""
    inputs = [read_table(spark, tables_dir, t) for t in ("text_lines", "score_lines", "number_lines")]
    return T.union_line_counts(inputs)


def sink_compressed_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts written as gzip text and read back as ``word<TAB>n`` lines."""
    out = output_dir(spark, "sink_compressed_text", out_dir)
    write_kv_text(T.word_counts(_text_lines(spark, tables_dir)), "word", "n", f"{out}/text", compression="gzip")
    return read_lines(spark, f"{out}/text")


def sink_sequence_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts written as SequenceFile records and read back."""
    out = output_dir(spark, "sink_sequence_file", out_dir)
    write_sequence_file(T.word_counts(_text_lines(spark, tables_dir)), "word", "n", f"{out}/seq")
    return read_sequence_file(spark, f"{out}/seq", "word", "n")


SPLIT_ON_SPACE_SQL = r"""
WITH t AS (
  SELECT path, line_no,
         CASE WHEN length(line) > 0 AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM text_lines)
SELECT path, line_no, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM t
"""

TOKENIZE_WHITESPACE_SQL = r"""
SELECT path, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tokens FROM text_lines
"""

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

WORDS_BY_FREQUENCY_SQL = r"""
SELECT row_number() OVER (ORDER BY n DESC, word) AS position, n, word FROM (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
  GROUP BY word)
"""

DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM text_lines"

COUNT_LINES_CONTAINING_SQL = """
SELECT 'a' AS substring, count(*) FILTER (WHERE contains(line, 'a')) AS lines FROM text_lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(line, 'b')) FROM text_lines
"""

TEXT_LENGTH_AND_FIND_SQL = """
SELECT path, line_no, CAST(strlen(line) AS INTEGER) AS byte_length,
       CAST(CASE WHEN strpos(line, 'a') > 0 THEN strlen(substr(line, 1, strpos(line, 'a') - 1)) ELSE -1 END
            AS INTEGER) AS find_offset
FROM text_lines
"""

UNION_INPUTS_SQL = """
SELECT line, count(*) AS copies FROM (
  SELECT line FROM text_lines UNION ALL SELECT line FROM score_lines UNION ALL SELECT line FROM number_lines)
GROUP BY line
"""

SINK_COMPRESSED_TEXT_SQL = r"""
SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

SINK_SEQUENCE_FILE_SQL = WORD_COUNT_SQL

INVERTED_INDEX_SQL = r"""
WITH w AS (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines),
c AS (SELECT word, path, count(*) AS n FROM w GROUP BY word, path)
SELECT word, count(*) AS files, list({'path': path, 'n': n} ORDER BY n DESC, path) AS postings FROM c GROUP BY word
"""

FILE_KEYWORDS_SQL = r"""
WITH w AS (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines),
c AS (SELECT path, word, count(*) AS n FROM w GROUP BY path, word),
s AS (
  SELECT *, round(n * ln((SELECT count(DISTINCT path) FROM text_lines) / files), 9) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM c))
SELECT path, CAST(rank AS INTEGER) AS rank, word, n, files, score
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank FROM s) WHERE rank <= 10
"""
