"""Small shared building blocks: size-checked broadcast and top-k ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast after an explicit check.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unmarked, and the planner picks a shuffle join for it.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Most repeated ids that are broadcast, about 100 MB as a hash table of longs.
REPEATED_MAX_ROWS = 4_000_000


def one_per_id(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Drop copies: rows with an equal ``key`` (a long) are equal as a whole.

    Ids that repeat are found from the id column alone and stored at
    ``path``.  Only their rows go through a ``distinct``; all others, however
    wide, stay where they are read.  All rows go through it where too many ids
    repeat to be broadcast, and where ``rows``, a stored table, has fewer
    partitions than there are cores: it has to be dealt out anyway.
    """
    spark = rows.sparkSession
    if rows.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return rows.distinct()
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    repeated.write.mode("errorifexists").parquet(path)
    repeated = spark.read.schema(repeated.schema).parquet(path)
    if repeated.count() > REPEATED_MAX_ROWS:
        return rows.distinct()
    known = F.broadcast(repeated)
    return rows.join(known, key, "left_anti").unionByName(rows.join(known, key, "left_semi").distinct())


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so no group ever moves whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, numbered 1..k.

    ``orderBy().limit(k)`` runs as a distributed take-ordered; the numbering
    window then sees at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


# Left rows per join key handled by one task before the key is split.
HOT_KEY_ROWS = 200_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    hot_rows: int | None = None,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Equi-join that splits keys with more than ``hot_rows`` left rows.

    Left rows of a hot key are spread over ``ceil(rows / hot_rows)`` slices
    by a hash of ``spread_by`` (default: all left columns); the right rows of
    that key are copied once per slice, so the key's output is produced by
    that many tasks instead of one.  Other keys join unchanged (slice 0).
    The hot-key table holds at most ``rows / hot_rows`` entries and is
    broadcast only after a size check.  ``how`` may be ``inner`` or
    ``left``: every left row lands in exactly one slice.  ``hot_rows``
    defaults to ``HOT_KEY_ROWS``.
    """
    if hot_rows is None:
        hot_rows = HOT_KEY_ROWS
    counts = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > hot_rows).select(
        *keys, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("long").alias("_slices")
    )
    hot = broadcast_if_small(hot)
    spread = F.xxhash64(*(spread_by or left.columns))
    salted_left = left.join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_slices").isNull(), F.lit(0).cast("long")).otherwise(F.pmod(spread, F.col("_slices")))
    ).drop("_slices")
    salted_right = right.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("_slices"), F.lit(1).cast("long")) - 1))
    ).drop("_slices")
    return salted_left.join(salted_right, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    left: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Join ``left`` to a lookup ``table``: broadcast when the table has at
    most ``max_broadcast_rows`` rows (default ``BROADCAST_MAX_ROWS``),
    otherwise a salted shuffle join that splits frequent keys of ``left``."""
    if max_broadcast_rows is None:
        max_broadcast_rows = BROADCAST_MAX_ROWS
    n = table.limit(max_broadcast_rows + 1).count()
    if n <= max_broadcast_rows:
        return left.join(F.broadcast(table), keys, how)
    return salted_join(left, table, keys, how)


def spread_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` over the cluster's cores when it has fewer
    partitions than that (a small table stored as a few files).

    Used on the side of a join whose rows multiply: if the other side is
    broadcast, the output is produced where this side's partitions are, so
    a two-file table would otherwise make a two-task join.  A table with
    enough partitions is left as it is.  Meant for stored tables: counting
    the partitions of an unstored adaptive plan runs that plan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
