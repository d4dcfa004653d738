"""Global ordering: numbering rows 1..N across the whole data set, and
approximate quantiles.

Numbering never funnels the data through one task.  The rows are sorted with a
range-partitioned sort (sampled boundaries split even a dominant value when a
unique tie-breaker is part of the key) and written once to the shared folder.
Each written file is one ordered range; its rows carry their index within the
file (``_metadata.row_index``).  A small table of row counts per file gives
each file its starting offset, and position = offset + row index + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.common import broadcast_if_small


def number_globally(
    df: DataFrame, order: list[Column], staging_path: str, position_col: str = "position"
) -> DataFrame:
    """Add ``position`` 1..N following ``order`` (which must be a total
    order, e.g. ending with a unique tie-breaker); returns rows in any order.

    ``staging_path`` receives the sorted copy; it must be a folder of this
    run's own.
    """
    spark = df.sparkSession
    df.orderBy(*order).write.mode("errorifexists").parquet(staging_path)
    # A file is named part-<task>-<uuid>-c<seq>: the task number orders the
    # ranges, and the sequence orders the files of one task when a file-size
    # limit makes a task write several.
    name = F.col("_metadata.file_name")
    staged = spark.read.parquet(staging_path).select(
        "*",
        F.regexp_extract(name, r"^part-(\d+)", 1).cast("long").alias("_part"),
        F.regexp_extract(name, r"-c(\d+)\.[^-]*$", 1).try_cast("long").alias("_seq"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
    counts = staged.groupBy("_part", "_seq").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per written file: the running sum is over a table whose size is
    # bounded by the number of files, never by the data.
    w = Window.orderBy("_part", "_seq").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_seq", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_offset"))
    numbered = staged.join(broadcast_if_small(offsets), ["_part", "_seq"])
    return numbered.withColumn(
        position_col, (F.col("_offset") + F.col("_row_index") + 1).cast("long")
    ).drop("_part", "_seq", "_row_index", "_offset")


def quantiles(df: DataFrame, column: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles as ``q, value`` rows.

    ``percentile_approx`` returns input values; its rank error is at most
    N / ``accuracy``.  The sketch is merged from per-partition partial
    aggregates, so only small summaries cross the shuffle.
    """
    summary = df.agg(F.percentile_approx(column, probabilities, accuracy).alias("_values"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return summary.select(F.inline(F.arrays_zip(probs.alias("q"), F.col("_values").alias("value"))))
