"""Play-table jobs over ``music_cells``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.operators.common import top_k
from quarry.plans._io import output_dir
from quarry.plans.warehouse import create_database
from quarry.sources.sinks import materialize
from quarry.tables import read_table

CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value STRING"


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "music_cells")


def music_latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value and version of every cell."""
    return C.latest_cells(_cells(spark, tables_dir))


def scan_cells(spark: SparkSession, tables_dir: str, family: str = "info", qualifier: str = "name") -> DataFrame:
    """Current ``family:qualifier`` value per row key having that column."""
    return C.scan_column(_cells(spark, tables_dir), family, qualifier)


def write_snapshot(cells: DataFrame, snapshots_dir: str, version: str) -> DataFrame:
    """Store ``cells`` as snapshot ``version`` under ``snapshots_dir``."""
    return materialize(cells, f"{snapshots_dir}/v={version}")


def music_play_counts(
    spark: SparkSession, tables_dir: str, name_list: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Plays per song name; each count is upserted as the ``details:rank``
    cell of the name-list table, written as a new snapshot (the snapshot
    read is never overwritten).  Returns ``name, play_count``."""
    out = output_dir(spark, "music_play_counts", out_dir)
    counts = materialize(C.play_counts(_cells(spark, tables_dir)), f"{out}/counts")
    base = name_list if name_list is not None else spark.createDataFrame([], CELL_SCHEMA)
    write_snapshot(C.upsert(base, C.count_puts(counts)), f"{out}/name_list", "1")
    return counts


def music_top_songs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most played song names: ``rank, name, play_count``."""
    counts = C.play_counts(_cells(spark, tables_dir))
    head = top_k(counts, [F.desc("play_count"), F.asc("name")], k)
    return head.select(F.col("rank").cast("int"), "name", "play_count")


PLAY_COLUMNS = ["name", "singer", "gender", "tempo", "device"]


def music_plays_table(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Write one row per play to the warehouse table ``plays``, replacing its
    contents, and read it back.  Without ``database`` a new one is made."""
    table = f"{database or create_database(spark, output_dir(spark, 'music_plays_table', None))}.plays"
    C.cells_to_rows(_cells(spark, tables_dir), "info", PLAY_COLUMNS).write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


_LATEST_SQL = """
WITH l AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM music_cells GROUP BY row_key, family, qualifier)
"""

MUSIC_LATEST_CELLS_SQL = _LATEST_SQL + "SELECT * FROM l"

SCAN_CELLS_SQL = _LATEST_SQL + "SELECT row_key, value FROM l WHERE family = 'info' AND qualifier = 'name'"

MUSIC_PLAY_COUNTS_SQL = _LATEST_SQL + """
SELECT value AS name, count(*) AS play_count FROM l WHERE family = 'info' AND qualifier = 'name' GROUP BY value
"""

MUSIC_TOP_SONGS_SQL = _LATEST_SQL + """
SELECT CAST(rank AS INTEGER) AS rank, name, play_count FROM (
  SELECT name, play_count, row_number() OVER (ORDER BY play_count DESC, name) AS rank FROM (
    SELECT value AS name, count(*) AS play_count FROM l WHERE family = 'info' AND qualifier = 'name' GROUP BY value))
WHERE rank <= 10
"""

MUSIC_PLAYS_TABLE_SQL = """
SELECT row_key, arg_max(value, version) FILTER (WHERE qualifier = 'name') AS name,
       arg_max(value, version) FILTER (WHERE qualifier = 'singer') AS singer,
       arg_max(value, version) FILTER (WHERE qualifier = 'gender') AS gender,
       arg_max(value, version) FILTER (WHERE qualifier = 'tempo') AS tempo,
       arg_max(value, version) FILTER (WHERE qualifier = 'device') AS device, epoch_ms(min(version)) AS first_put
FROM music_cells WHERE family = 'info' AND qualifier IN ('name', 'singer', 'gender', 'tempo', 'device') GROUP BY row_key
"""
