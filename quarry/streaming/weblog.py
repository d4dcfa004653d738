"""Access-log streams: running page views, and hourly counts by logged time
with a lateness allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.weblog import log_hour, log_instant
from quarry.operators import weblog as W
from quarry.streaming.common import batch_writer, latest_per_key, run_available, spread, table_stream, use_rocksdb_state


def run_page_views_stream(
    spark: SparkSession,
    lines_root: str,
    allowlist: DataFrame,
    checkpoint: str,
    changelog: str,
    state_partitions: int | None = None,
    files_per_batch: int = 1,
) -> None:
    """Running valid hits per allow-listed page over arriving log files.

    A re-delivered ``line_id`` counts once, however late the copy arrives: the
    ids of counted hits stay in keyed state (in RocksDB, on disk).  No row is
    too late to count.  Each batch writes the totals it changed to the
    changelog.
    """
    use_rocksdb_state(spark)
    lines = table_stream(spark, lines_root, files_per_batch)
    hits = (
        W.parse_log(spread(lines))
        .where("valid")
        .join(W.allowlist_pages(allowlist), "request", "left_semi")
        .select("line_id", "request")
    )
    totals = hits.dropDuplicates(["line_id"]).groupBy("request").agg(F.count(F.lit(1)).alias("views"))
    writer = totals.writeStream.outputMode("update").foreachBatch(batch_writer(changelog))
    run_available(writer, checkpoint, spark, state_partitions)


def read_page_views(spark: SparkSession, changelog: str) -> DataFrame:
    return latest_per_key(spark, changelog, ["request"], ["views"])


def run_hourly_late_stream(
    spark: SparkSession,
    lines_root: str,
    checkpoint: str,
    output: str,
    lateness: str = "2 hours",
    files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> None:
    """Valid hits per logged hour; an hour is closed and written once the
    event-time watermark (latest logged time seen minus ``lateness``) passes
    its end.  A row is dropped as too late when its time is older than the
    watermark of the previous micro-batch (Spark judges lateness one batch
    behind when stateful steps are chained); hours still open when the input
    ends are not written."""
    use_rocksdb_state(spark)
    lines = table_stream(spark, lines_root, files_per_batch)
    timed = (
        W.parse_log(spread(lines))
        .where("valid")
        .select("line_id", log_instant("time_local").alias("event_time"), log_hour("time_local").alias("hour"))
        .where(F.col("event_time").isNotNull())
    )
    deduped = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["line_id"])
    # The hour label is a function of the window, carried as a second key so
    # that no time-zone formatting is needed.
    hourly = deduped.groupBy(F.window("event_time", "1 hour"), "hour").agg(F.count(F.lit(1)).alias("views"))
    rows = hourly.select("hour", "views")
    run_available(rows.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint, spark, state_partitions)


def read_hourly(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("hour", "views")
