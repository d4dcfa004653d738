"""Output-folder handling shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.session import work_dir


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a new folder for this run of ``job``."""
    return out_dir.rstrip("/") if out_dir else work_dir(spark, job)
