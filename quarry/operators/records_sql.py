"""Record-level operators for person and message tables: range filters,
rendering, map and array packing, and the SQL greeting function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.packing import date_label, date_parts, lookup, pack_map
from quarry.functions.text import render_fields

GREETING_FUNCTION = "greet"

# The greeting is a SQL function, so it runs as a native expression and is
# callable by name from any statement in the session.
GREETING_DDL = (
    f"CREATE OR REPLACE TEMPORARY FUNCTION {GREETING_FUNCTION}(name STRING) RETURNS STRING "
    "RETURN concat('Hello ', coalesce(name, 'null'))"
)


def register_greeting(spark: SparkSession) -> str:
    """Register the greeting function for SQL use; returns its name."""
    spark.sql(GREETING_DDL)
    return GREETING_FUNCTION


def age_between(people: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows with ``lo <= age <= hi``; a NULL age never matches."""
    return people.where(F.col("age").between(lo, hi))


def render_rows(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key, text``: the row as ``[a,b,...]`` with NULL as ``null``."""
    return df.select(key, render_fields(columns).alias("text"))


def pack_person(people: DataFrame) -> DataFrame:
    """``person_id, attrs, lname_value, missing_value``."""
    attrs = pack_map({"fname": "fname", "lname": "lname", "city": "city"})
    return people.select("person_id", attrs.alias("attrs")).select(
        "person_id",
        "attrs",
        lookup("attrs", "lname").alias("lname_value"),
        lookup("attrs", "nickname").alias("missing_value"),
    )


def pack_dates(df: DataFrame, key: str, ts: str) -> DataFrame:
    """``key, ymd, label`` from a timestamp column."""
    return df.select(key, date_parts(ts).alias("ymd")).select(key, "ymd", date_label("ymd").alias("label"))
