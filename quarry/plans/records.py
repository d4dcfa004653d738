"""Score, integer-sort and rectangle jobs over delimited-text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import records as R
from quarry.operators.ordering import number_globally, quantiles
from quarry.plans._io import output_dir
from quarry.sources.sinks import materialize, read_lines, write_kv_text, write_partitioned_sorted
from quarry.tables import read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_scores(read_table(spark, tables_dir, "score_lines"), ["subject", "line_no"])


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``name, score`` records of every non-blank score line."""
    return _scores(spark, tables_dir)


def score_average(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Integer mean score per name, written as ``name<TAB>avg_score``."""
    out = output_dir(spark, "score_average", out_dir)
    table = materialize(R.average_scores(_scores(spark, tables_dir)), f"{out}/table")
    write_kv_text(table, "name", "avg_score", f"{out}/text")
    return table


def sink_kv_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average scores written as ``name<TAB>avg_score`` text and read back."""
    out = output_dir(spark, "sink_kv_text", out_dir)
    write_kv_text(R.average_scores(_scores(spark, tables_dir)), "name", "avg_score", f"{out}/text")
    return read_lines(spark, f"{out}/text")


def _integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_integers(read_table(spark, tables_dir, "number_lines"), ["file_name", "line_no"])


def global_row_number(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All valid integers numbered 1..N ascending, written as
    ``position<TAB>value`` lines in order."""
    out = output_dir(spark, "global_row_number", out_dir)
    values = _integers(spark, tables_dir)
    # (file_name, line_no) is unique, so it makes the order total and lets the
    # range sort split a value that fills a large part of the input.
    numbered = number_globally(values, [F.asc("value"), F.asc("file_name"), F.asc("line_no")], f"{out}/sorted")
    table = materialize(numbered.select("position", "value"), f"{out}/table")
    table.orderBy("position").select(
        F.concat_ws("\t", F.col("position").cast("string"), F.col("value").cast("string")).alias("value")
    ).write.mode("errorifexists").text(f"{out}/text")
    return table


QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def number_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the valid integers."""
    return quantiles(_integers(spark, tables_dir), "value", QUANTILE_PROBABILITIES)


def rectangle_sort(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One rectangle per (bucket, area), written as one folder per bucket,
    each ordered by area."""
    out = output_dir(spark, "rectangle_sort", out_dir)
    table = materialize(R.one_per_area(read_table(spark, tables_dir, "rectangles")), f"{out}/table")
    write_partitioned_sorted(table, "bucket", ["area"], f"{out}/buckets")
    return table


def sink_partitioned(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rectangles routed to one output per bucket, each ordered by area and
    id, then read back with the bucket taken from the output folder."""
    out = output_dir(spark, "sink_partitioned", out_dir)
    rects = R.rectangles_with_area(read_table(spark, tables_dir, "rectangles"))
    rows = rects.select("rect_id", "length", "width", "area", "bucket")
    write_partitioned_sorted(rows, "bucket", ["area", "rect_id"], f"{out}/buckets")
    back = spark.read.parquet(f"{out}/buckets")
    return back.select("rect_id", "length", "width", "area", F.col("bucket").cast("int"))


_SCORE_RECORDS_SQL = r"""
WITH t AS (SELECT subject, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM score_lines),
s AS (
  SELECT subject, line_no, tk[1] AS name,
         CASE WHEN regexp_full_match(tk[2], '[+-]?[0-9]+') THEN TRY_CAST(tk[2] AS INTEGER) END AS score
  FROM t WHERE len(tk) > 0)
"""

SCAN_DELIMITED_SQL = _SCORE_RECORDS_SQL + """
SELECT subject, line_no, name, score, score IS NOT NULL AS valid FROM s
"""

SCORE_AVERAGE_SQL = _SCORE_RECORDS_SQL + """
SELECT name, CAST(sum(score) // count(score) AS BIGINT) AS avg_score, count(score) AS n_scores
FROM s WHERE score IS NOT NULL GROUP BY name
"""

SINK_KV_TEXT_SQL = _SCORE_RECORDS_SQL + """
SELECT name || chr(9) || CAST(CAST(sum(score) // count(score) AS BIGINT) AS VARCHAR) AS line
FROM s WHERE score IS NOT NULL GROUP BY name
"""

_INTEGERS_SQL = """
WITH v AS (
  SELECT file_name, line_no, TRY_CAST(line AS INTEGER) AS value FROM number_lines
  WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL)
"""

GLOBAL_ROW_NUMBER_SQL = _INTEGERS_SQL + """
SELECT row_number() OVER (ORDER BY value, file_name, line_no) AS position, value FROM v
"""

RECTANGLE_SORT_SQL = """
SELECT CAST(bucket AS INTEGER) AS bucket, area, length, width FROM (
  SELECT bucket, area, length, width,
         row_number() OVER (PARTITION BY bucket, area ORDER BY length, width) AS k
  FROM (SELECT CASE WHEN length = width THEN 0 ELSE 1 END AS bucket,
               CAST(length AS BIGINT) * CAST(width AS BIGINT) AS area, length, width
        FROM rectangles WHERE length IS NOT NULL AND width IS NOT NULL))
WHERE k = 1
"""

SINK_PARTITIONED_SQL = """
SELECT rect_id, length, width, CAST(length AS BIGINT) * CAST(width AS BIGINT) AS area,
       CAST(CASE WHEN length = width THEN 0 ELSE 1 END AS INTEGER) AS bucket
FROM rectangles WHERE length IS NOT NULL AND width IS NOT NULL
"""
