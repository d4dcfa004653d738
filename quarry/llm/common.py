"""Stored intermediates and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.tables import read_table

__all__ = ["Workspace", "read_table", "sliced", "whole_text"]

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files as soon as its result is
    stored, instead of when the driver next collects garbage."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


class Workspace:
    """A new folder under the shared root for one run's intermediate tables.

    A stored table cuts the lineage: a lost executor costs at most the work
    since the last stored table.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = work_dir(spark, f"llm/{job}")
        self.names: list[str] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        with _shuffles_released(self.spark):
            df.write.parquet(path)
        self.names.append(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, name: str) -> None:
        """Delete a table that this workspace stored and nobody reads again."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.names.remove(name)

    def keep(self, *names: str) -> None:
        """Discard every stored table but ``names``."""
        for name in [n for n in self.names if n not in names]:
            self.discard(name)


def whole_text(docs: DataFrame, column: str = "text") -> DataFrame:
    """``doc_id`` and the whole text as UTF-8 bytes (null becomes empty)."""
    return docs.select("doc_id", F.coalesce(F.col(column), F.lit("")).cast("binary").alias("text"))


def sliced(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of
    ``column``, of text, bytes or 64-bit lists (a longer value stands alone)."""
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        sizes = pc.multiply(pc.list_value_length(values), 8) if pa.types.is_list(values.type) else pc.binary_length(values)
        start, held = 0, 0
        for row, size in enumerate(pc.fill_null(sizes, 0).to_pylist()):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
