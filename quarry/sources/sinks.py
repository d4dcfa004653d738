"""Writers: key/value text, compressed text, partitioned outputs, save modes.

Job outputs go to folders of their own, so the writers here refuse an
existing target instead of replacing it; only ``save_with_mode`` replaces or
appends, and only when asked to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    This cuts the lineage: later reads and recomputations start from the
    shared folder, not from the raw input.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def kv_line(key: Column | str, value: Column | str, sep: str = "\t") -> Column:
    """``key<TAB>value`` text; numbers in plain decimal, NULL as ``null``."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat_ws(
        sep, F.coalesce(k.cast("string"), F.lit("null")), F.coalesce(v.cast("string"), F.lit("null"))
    ).alias("value")


def write_kv_text(
    df: DataFrame, key: Column | str, value: Column | str, path: str, compression: str | None = None
) -> None:
    """Write one ``key<TAB>value`` line per row as text files under ``path``."""
    writer = df.select(kv_line(key, value)).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_lines(df: DataFrame, line: Column | str, path: str, compression: str | None = None) -> None:
    """Write one text line per row under ``path``."""
    c = F.col(line) if isinstance(line, str) else line
    writer = df.select(c.alias("value")).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` back as ``line`` rows."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_partitioned_sorted(df: DataFrame, bucket: str, order: list[str], path: str, fmt: str = "parquet") -> None:
    """One output folder per ``bucket`` value, each ordered by ``order``.

    A global sort on ``(bucket, *order)`` range-partitions the rows, so each
    task writes an ordered slice of one bucket, and the files of a bucket
    concatenate (by part number) into its sorted output.
    """
    (
        df.orderBy(bucket, *order)
        .write.mode("errorifexists")
        .partitionBy(bucket)
        .format(fmt)
        .save(path)
    )


def save_with_mode(df: DataFrame, path: str, mode: str, fmt: str = "parquet") -> str:
    """Write under one save mode and return ``'ok'`` or ``'error'``.

    ``errorifexists`` refuses an existing target and leaves it unchanged;
    ``overwrite`` replaces it; ``append`` adds to it.
    """
    from pyspark.errors import AnalysisException

    try:
        df.write.mode(mode).format(fmt).save(path)
        return "ok"
    except AnalysisException:
        return "error"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
