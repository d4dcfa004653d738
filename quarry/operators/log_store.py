"""A table of log records that grows by one arrival day at a time.

The table is split by ``loaded``, the day on which a line arrived, and within it
by ``log_day``, the date that the line carries.  A late line thus reaches the day
it belongs to, and a load finds what an earlier attempt has already stored in the
folder of its own arrival day, without listing the rest.  Loads only add files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.weblog import MIN_TOKENS, log_timestamp
from quarry.operators.weblog import RECORD_COLUMNS, derive, one_per_line_id, parse_log
from quarry.sources.sinks import path_exists

SCHEMA = (
    "line_id long, remote_addr string, remote_user string, time_local string, request string, status int, "
    "body_bytes_sent long, http_referer string, http_user_agent string, valid boolean, log_day date, loaded date"
)


def read_records(spark: SparkSession, table: str) -> DataFrame:
    """All stored records."""
    return spark.read.schema(SCHEMA).parquet(table)


def _arrival_day() -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))


def arrival_days(lines: DataFrame) -> list[dt.date]:
    """The UTC dates of ``ingested_at``, in order."""
    return sorted(row.day for row in lines.select(_arrival_day().alias("day")).distinct().collect())


def split_by_arrival(lines: DataFrame, path: str) -> dict[dt.date, DataFrame]:
    """The lines of each arrival day, in order, from one pass that stores every
    day in a folder of its own: a load then reads no other day's lines."""
    lines.withColumn("arrived", _arrival_day()).write.mode("errorifexists").partitionBy("arrived").parquet(path)
    read = lines.sparkSession.read.schema(lines.schema)
    return {day: read.parquet(f"{path}/arrived={day}") for day in arrival_days(lines)}


def load_day(lines: DataFrame, table: str, day: dt.date) -> None:
    """Add the lines that arrived on ``day`` (UTC) to ``table``.

    Keeps lines with at least 12 tokens, valid or not, one per ``line_id``.
    Records that are already stored are left out, so repeating a load changes
    nothing and a load that broke off can be run again.
    """
    spark = lines.sparkSession
    begin = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    arrived = lines.where((F.col("ingested_at") >= begin) & (F.col("ingested_at") < begin + dt.timedelta(days=1)))
    records = one_per_line_id(parse_log(arrived).where(F.col("n_tokens") >= MIN_TOKENS).select(*RECORD_COLUMNS, "valid"))
    if path_exists(spark, f"{table}/loaded={day}"):
        stored = spark.read.schema("line_id long").parquet(f"{table}/loaded={day}")
        records = records.join(stored, "line_id", "left_anti")
    dated = derive(records, {"log_day": log_timestamp("time_local").cast("date")}).withColumn("loaded", F.lit(day))
    dated.write.mode("append").partitionBy("loaded", "log_day").parquet(table)


def day_summary(records: DataFrame) -> DataFrame:
    """``log_day, records, valid_hits, late, last_loaded`` for each logged day;
    records without a readable time have the day null and are never late."""
    return records.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("valid").alias("valid_hits"),
        F.count_if(F.col("loaded") > F.col("log_day")).alias("late"),
        F.max("loaded").alias("last_loaded"),
    )
