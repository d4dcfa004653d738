"""Warehouse jobs: delimited catalog tables created, filled, loaded over,
scanned, listed and described through Spark SQL.

Tables are comma-delimited text (``USING csv``) in a database whose files
live under the job's shared folder.  Values with commas, quotes or
surrounding spaces survive a round trip: fields are quoted when needed, a
quote is escaped by doubling it, white space is never trimmed, NULL is
written as a character that no text holds (U+FFFF) and the empty string as
``""``.  Line breaks inside quoted fields are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans._io import output_dir
from quarry.tables import read_table

MEMBERS_COLUMNS = "person_id BIGINT, fname STRING, lname STRING"

# CSV options shared by the table definition, the load file writer and its
# reader, so that every value round-trips unchanged.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\uffff",
    "multiLine": "true",
}


def _options_sql() -> str:
    def literal(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return ", ".join(f"{k} {literal(v)}" for k, v in CSV_OPTIONS.items())


def create_database(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create a fresh database stored under ``location``; returns its name."""
    db = name or f"quarry_wh_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def create_delimited_table(spark: SparkSession, table: str, columns: str, if_not_exists: bool = False) -> None:
    """Create a typed comma-delimited table."""
    guard = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {guard}{table} ({columns}) USING csv OPTIONS ({_options_sql()})")


def recreate_members(spark: SparkSession, db: str) -> str:
    """Drop ``members`` if present and create it empty; returns its name."""
    table = f"{db}.members"
    drop_table(spark, table)
    create_delimited_table(spark, table, MEMBERS_COLUMNS)
    return table


def insert_values(spark: SparkSession, table: str, columns: list[str], rows: list[tuple]) -> None:
    """``INSERT INTO table(cols) VALUES ...`` with bound literals."""
    names = ", ".join(columns)
    placeholders = []
    args: dict[str, object] = {}
    for i, row in enumerate(rows):
        marks = []
        for j, v in enumerate(row):
            args[f"v{i}_{j}"] = v
            marks.append(f":v{i}_{j}")
        placeholders.append("(" + ", ".join(marks) + ")")
    spark.sql(f"INSERT INTO {table}({names}) VALUES {', '.join(placeholders)}", args=args)


def append_rows(df: DataFrame, table: str) -> None:
    """Append a DataFrame's rows to ``table`` by column position."""
    df.write.insertInto(table)


def write_delimited_file(df: DataFrame, path: str) -> None:
    """Write rows as comma-delimited text that survives commas, quotes and
    spaces inside values."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def load_overwrite(spark: SparkSession, table: str, path: str) -> None:
    """Replace the table's contents with the rows of a delimited file."""
    schema = spark.table(table).schema
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    rows.write.insertInto(table, overwrite=True)


def list_tables(spark: SparkSession, db: str) -> DataFrame:
    """``table_name`` of every table of the database (temporary views left out)."""
    shown = spark.sql(f"SHOW TABLES IN {db}")
    return shown.where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name"))


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """``ordinal, col_name, data_type`` of the table's columns in order."""
    fields = spark.table(table).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal INT, col_name STRING, data_type STRING")


def _members_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people").select("person_id", "fname", "lname")


def _members_columns(spark: SparkSession, tables_dir: str) -> str:
    """Column definitions of ``members``, as ``people`` has them."""
    fields = _members_source(spark, tables_dir).schema.fields
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in fields)


def table_create_drop(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop-and-create ``members`` twice, then create it again only if absent.

    Returns ``table_name, occurrences, row_count`` for ``members``.
    """
    out = output_dir(spark, "table_create_drop", out_dir)
    db = create_database(spark, f"{out}/warehouse")
    columns = _members_columns(spark, tables_dir)
    table = f"{db}.members"
    for _ in range(2):
        drop_table(spark, table)
        create_delimited_table(spark, table, columns)
    create_delimited_table(spark, table, columns, if_not_exists=True)
    occurrences = list_tables(spark, db).where(F.col("table_name") == "members").count()
    row_count = spark.table(table).count()
    return spark.createDataFrame(
        [("members", occurrences, row_count)], "table_name STRING, occurrences BIGINT, row_count BIGINT"
    )


def table_insert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert one row through a column list, then append every person."""
    out = output_dir(spark, "table_insert", out_dir)
    table = recreate_members(spark, create_database(spark, f"{out}/warehouse"))
    insert_values(spark, table, ["person_id", "fname", "lname"], [(222, "yang", "yang2")])
    append_rows(_members_source(spark, tables_dir), table)
    return spark.table(table)


def _loaded_members(spark: SparkSession, tables_dir: str, out: str, db: str | None = None) -> str:
    table = recreate_members(spark, db or create_database(spark, f"{out}/warehouse"))
    insert_values(spark, table, ["person_id", "fname", "lname"], [(222, "yang", "yang2")])
    write_delimited_file(_members_source(spark, tables_dir), f"{out}/members_file")
    load_overwrite(spark, table, f"{out}/members_file")
    return table


def table_load_overwrite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a delimited file of all people over a one-row ``members``."""
    out = output_dir(spark, "table_load_overwrite", out_dir)
    return spark.table(_loaded_members(spark, tables_dir, out))


def table_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All rows of the loaded ``members`` table with its own column names."""
    out = output_dir(spark, "table_scan", out_dir)
    table = _loaded_members(spark, tables_dir, out)
    return spark.sql(f"SELECT * FROM {table}")


def catalog_show_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tables of a fresh database holding ``members``, ``people_raw`` and a
    temporary view; only the two tables are listed."""
    out = output_dir(spark, "catalog_show_tables", out_dir)
    db = create_database(spark, f"{out}/warehouse")
    people = read_table(spark, tables_dir, "people")
    recreate_members(spark, db)
    people.write.format("parquet").saveAsTable(f"{db}.people_raw")
    people.createOrReplaceTempView("people_v")
    return list_tables(spark, db)


def catalog_describe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Column names and types of ``members``."""
    out = output_dir(spark, "catalog_describe", out_dir)
    table = f"{create_database(spark, f'{out}/warehouse')}.members"
    create_delimited_table(spark, table, _members_columns(spark, tables_dir))
    return describe_columns(spark, table)


def warehouse_users_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recreate ``members``, insert a row, load the people file over it,
    list the tables and describe the columns (both saved with the job), and
    return the final selection."""
    out = output_dir(spark, "warehouse_users_job", out_dir)
    db = create_database(spark, f"{out}/warehouse", name=f"quarry_users_{uuid.uuid4().hex[:12]}")
    table = _loaded_members(spark, tables_dir, out, db)
    list_tables(spark, db).write.mode("errorifexists").parquet(f"{out}/tables")
    describe_columns(spark, table).write.mode("errorifexists").parquet(f"{out}/columns")
    return spark.sql(f"SELECT * FROM {table}")


TABLE_CREATE_DROP_SQL = "SELECT 'members' AS table_name, CAST(1 AS BIGINT) AS occurrences, CAST(0 AS BIGINT) AS row_count"

TABLE_INSERT_SQL = """
SELECT CAST(222 AS BIGINT) AS person_id, 'yang' AS fname, 'yang2' AS lname
UNION ALL SELECT person_id, fname, lname FROM people
"""

TABLE_LOAD_OVERWRITE_SQL = "SELECT person_id, fname, lname FROM people"

TABLE_SCAN_SQL = TABLE_LOAD_OVERWRITE_SQL

WAREHOUSE_USERS_JOB_SQL = TABLE_LOAD_OVERWRITE_SQL

CATALOG_SHOW_TABLES_SQL = "SELECT 'members' AS table_name UNION ALL SELECT 'people_raw'"

CATALOG_DESCRIBE_SQL = """
SELECT CAST(1 AS INTEGER) AS ordinal, 'person_id' AS col_name, 'bigint' AS data_type
UNION ALL SELECT 2, 'fname', 'string' UNION ALL SELECT 3, 'lname', 'string'
"""
