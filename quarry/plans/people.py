"""Person-table jobs: filters, rendering, packing, SQL over views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import parse_int, render_fields
from quarry.operators import records_sql as P
from quarry.plans._io import output_dir
from quarry.sources.sinks import read_lines, write_lines
from quarry.tables import read_table

PEOPLE_VIEW = "people_v"

CITY_SUMMARY_STATEMENT = (
    f"SELECT city, count(*) AS people, avg(age) AS avg_age FROM {PEOPLE_VIEW} GROUP BY city"
)


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def filter_range(spark: SparkSession, tables_dir: str, lo: int = 10, hi: int = 19) -> DataFrame:
    """People aged ``lo`` to ``hi`` inclusive."""
    return P.age_between(_people(spark, tables_dir), lo, hi).select("person_id", "fname", "age")


def render_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person rendered as ``[id,fname,lname,age,city]``."""
    return P.render_rows(_people(spark, tables_dir), "person_id", ["person_id", "fname", "lname", "age", "city"])


def map_pack_and_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person fields packed in a map, then read by present and absent keys."""
    return P.pack_person(_people(spark, tables_dir))


def array_pack_and_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's receive date as ``[y, m, d]`` and a label."""
    return P.pack_dates(read_table(spark, tables_dir, "messages"), "msg_id", "received_at")


def udf_greeting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Hello <lname>`` through the registered SQL function."""
    name = P.register_greeting(spark)
    _people(spark, tables_dir).createOrReplaceTempView(PEOPLE_VIEW)
    return spark.sql(f"SELECT person_id, {name}(lname) AS greeting FROM {PEOPLE_VIEW}")


def run_sql_over(df: DataFrame, view: str, statement: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as ``view`` and run a caller's statement over it.

    Named parameters (``:name``) are bound from ``args``; the result is a
    DataFrame, never a list gathered inside tasks.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(statement, args=args or None)


def sql_over_view(spark: SparkSession, tables_dir: str, statement: str = CITY_SUMMARY_STATEMENT) -> DataFrame:
    """Caller-supplied SQL over the people view (default: per-city summary)."""
    return run_sql_over(_people(spark, tables_dir), PEOPLE_VIEW, statement)


EXPORT_STATEMENT = f"SELECT person_id, fname, age FROM {PEOPLE_VIEW} WHERE city = :city"


def sql_export_text(
    spark: SparkSession, tables_dir: str, city: str = "Kelden", out_dir: str | None = None
) -> DataFrame:
    """SQL over the people view, each result row saved as ``[a,b,c]`` text
    to the job's own output folder, then read back."""
    out = output_dir(spark, "sql_export_text", out_dir)
    result = run_sql_over(_people(spark, tables_dir), PEOPLE_VIEW, EXPORT_STATEMENT, {"city": city})
    write_lines(result, render_fields(result.columns), f"{out}/export")
    return read_lines(spark, f"{out}/export")


def read_name_age_file(spark: SparkSession, path: str) -> DataFrame:
    """``name, age`` records from ``name,age`` lines.

    The file is read as delimited text with a declared two-field record type
    and quoting off, so every comma splits; ``age`` is trimmed and must be a
    32-bit integer, and lines where it is not are dropped.
    """
    raw = (
        spark.read.schema("name STRING, age_text STRING")
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    age = parse_int(F.trim(F.coalesce("age_text", F.lit(""))), "int")
    # The reader gives NULL for an empty first field.
    return raw.select(F.coalesce("name", F.lit("")).alias("name"), age.alias("age")).where(F.col("age").isNotNull())


def teenagers_from_file(spark: SparkSession, path: str, lo: int = 10, hi: int = 19) -> DataFrame:
    """Names aged ``lo`` to ``hi`` from a ``name,age`` file, through SQL."""
    return run_sql_over(
        read_name_age_file(spark, path), "name_age_v", "SELECT name FROM name_age_v WHERE age >= :lo AND age <= :hi",
        {"lo": lo, "hi": hi},
    )


FILTER_RANGE_SQL = "SELECT person_id, fname, age FROM people WHERE age BETWEEN 10 AND 19"

RENDER_ROWS_SQL = """
SELECT person_id, '[' || coalesce(CAST(person_id AS VARCHAR), 'null') || ',' || coalesce(fname, 'null') || ','
       || coalesce(lname, 'null') || ',' || coalesce(CAST(age AS VARCHAR), 'null') || ',' || coalesce(city, 'null') || ']' AS text
FROM people
"""

MAP_PACK_AND_LOOKUP_SQL = """
SELECT person_id, MAP {'fname': fname, 'lname': lname, 'city': city} AS attrs, lname AS lname_value,
       CAST(NULL AS VARCHAR) AS missing_value
FROM people
"""

ARRAY_PACK_AND_FORMAT_SQL = """
SELECT msg_id, [CAST(year(received_at) AS INTEGER), CAST(month(received_at) AS INTEGER), CAST(day(received_at) AS INTEGER)] AS ymd,
       'year=' || year(received_at) || ',month=' || month(received_at) || ',date=' || day(received_at) AS label
FROM messages
"""

UDF_GREETING_SQL = "SELECT person_id, 'Hello ' || coalesce(lname, 'null') AS greeting FROM people"

SQL_OVER_VIEW_SQL = "SELECT city, count(*) AS people, avg(age) AS avg_age FROM people GROUP BY city"

SQL_EXPORT_TEXT_SQL = """
SELECT '[' || CAST(person_id AS VARCHAR) || ',' || coalesce(fname, 'null') || ',' || coalesce(CAST(age AS VARCHAR), 'null') || ']' AS line
FROM people WHERE city = 'Kelden'
"""


# The save-mode steps in order: (step, data set, save mode).
SAVE_STEPS = [
    ("create", "A", "errorifexists"),
    ("create_again", "A", "errorifexists"),
    ("replace", "B", "overwrite"),
    ("append", "A", "append"),
]


def sink_save_modes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all people (A) and people under 30 (B) to one target under the
    three save modes in turn; one row per step with its outcome and the
    target's row count afterwards."""
    from quarry.sources.sinks import save_with_mode

    out = output_dir(spark, "sink_save_modes", out_dir)
    people = _people(spark, tables_dir)
    frames = {"A": people, "B": people.where(F.col("age") < 30)}
    target = f"{out}/target"
    rows = []
    for step, frame, mode in SAVE_STEPS:
        outcome = save_with_mode(frames[frame], target, mode)
        rows.append((step, outcome, spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "step STRING, outcome STRING, rows BIGINT")


SINK_SAVE_MODES_SQL = """
WITH a AS (SELECT count(*) AS n FROM people), b AS (SELECT count(*) AS n FROM people WHERE age < 30)
SELECT 'create' AS step, 'ok' AS outcome, a.n AS rows FROM a
UNION ALL SELECT 'create_again', 'error', a.n FROM a
UNION ALL SELECT 'replace', 'ok', b.n FROM b
UNION ALL SELECT 'append', 'ok', a.n + b.n FROM a, b
"""
