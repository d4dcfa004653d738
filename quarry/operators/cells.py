"""Wide-column tables held as cells: ``row_key, family, qualifier, value,
version``.  A cell may have several versions; the largest version is its
current value.  Writes never change a snapshot in place: an upsert produces a
new snapshot in which each put replaces its cell and every other cell stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]


def latest_cells(cells: DataFrame) -> DataFrame:
    """The current version of every cell: ``row_key, family, qualifier,
    value, version``.  Exact repeats collapse; per cell only the
    ``(version, value)`` maximum travels after the partial aggregate."""
    newest = cells.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("_v"))
    return newest.select(*CELL_KEY, "_v.value", "_v.version")


def scan_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``row_key, value``: current value of one column; rows without it are
    absent.  The column filter is pushed down to the scan."""
    column = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return latest_cells(column).select("row_key", "value")


def lookup_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Current values of the requested cells that exist.

    Requests are de-duplicated and semi-joined to the cells before the
    version resolution, so only requested cells are aggregated.
    """
    wanted = requests.select(*CELL_KEY).distinct()
    hit = cells.join(wanted, CELL_KEY, "left_semi")
    return latest_cells(hit).select(*CELL_KEY, "value")


def play_counts(cells: DataFrame, family: str = "info", qualifier: str = "name") -> DataFrame:
    """``name, play_count``: row keys per current song name, byte exact."""
    names = scan_column(cells, family, qualifier)
    return names.groupBy(F.col("value").alias("name")).agg(F.count(F.lit(1)).alias("play_count"))


def cells_to_rows(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One row per ``row_key`` with the current value of each qualifier as a
    column (null without such a cell) and ``first_put``, the time of the
    earliest put of any of them, old versions included."""
    chosen = cells.where((F.col("family") == family) & F.col("qualifier").isin(qualifiers))
    newest = lambda q: F.max(F.when(F.col("qualifier") == q, F.struct("version", "value")))["value"].alias(q)
    return chosen.groupBy("row_key").agg(*map(newest, qualifiers), F.timestamp_millis(F.min("version")).alias("first_put"))


def count_puts(counts: DataFrame, family: str = "details", qualifier: str = "rank") -> DataFrame:
    """Puts storing each count as a cell at row key = name."""
    return counts.select(
        F.col("name").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.col("play_count").cast("string").alias("value"),
    )


def upsert(target: DataFrame, puts: DataFrame, sequence: str | None = None) -> DataFrame:
    """Apply ``puts`` to ``target``: each put replaces its cell, others stay.

    With ``sequence``, several puts to one cell resolve to the one with the
    largest sequence value.
    """
    if sequence:
        latest = puts.groupBy(*CELL_KEY).agg(F.max(F.struct(sequence, "value")).alias("_p"))
        puts = latest.select(*CELL_KEY, "_p.value")
    puts = puts.select(*CELL_KEY, "value")
    kept = target.select(*CELL_KEY, "value").join(puts.select(*CELL_KEY), CELL_KEY, "left_anti")
    return kept.unionByName(puts)
