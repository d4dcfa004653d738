"""JSON-lines files without a declared schema: their fields, and a SQL view.

Field types are merged over all lines in one aggregation: every task sums up
its own lines, and only one row per field and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.json_events import parse_objects

# Most fields that a view has columns for.
VIEW_COLUMNS = 2000

_NUMBERS = ["BIGINT", "DECIMAL", "DOUBLE"]


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """The objects of all JSON-lines files under ``path`` as variants
    (``record``); lines that are not one JSON object are left out."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    return parse_objects(lines, [], "value").where(F.col("record").isNotNull())


def field_types(records: DataFrame) -> DataFrame:
    """``field, type, filled`` for every field at the top level of ``records``.

    ``type`` fits all values but nulls: ``bigint``, ``double``, ``boolean``,
    ``array``, ``struct``, or ``string`` for texts, mixed kinds and fields that
    are always null.  ``filled`` counts the records with a value.
    """
    values = records.select(F.explode(F.col("record").cast("map<string,variant>")).alias("field", "value"))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    kinds = values.select("field", F.when(kind != "VOID", kind).alias("kind"))

    def only(*names: str) -> Column:
        return F.bool_and(F.col("kind").isin(*names))

    merged = (
        F.when(only("BIGINT"), "bigint")
        .when(only(*_NUMBERS), "double")
        .when(only("BOOLEAN"), "boolean")
        .when(only("ARRAY"), "array")
        .when(only("OBJECT"), "struct")
        .otherwise("string")
    )
    return kinds.groupBy("field").agg(merged.alias("type"), F.count("kind").alias("filled"))


def _value(field: str, kind: str) -> Column:
    """A field of ``record``; arrays and objects stay variants, whose parts SQL
    reads as ``column:path``."""
    kind = "variant" if kind in ("array", "struct") else kind
    if "'" in field and '"' in field:
        # No path can name such a field.
        return F.try_variant_get(F.element_at(F.col("record").cast("map<string,variant>"), field), "$", kind)
    quote = '"' if "'" in field else "'"
    return F.try_variant_get("record", f"$[{quote}{field}{quote}]", kind)


def register_records(records: DataFrame, fields: DataFrame, view: str) -> None:
    """Make ``records`` a temporary view with one typed column per field.

    Where data serve as field names there may be more of them than
    ``VIEW_COLUMNS``; the view then has the whole ``record`` as its column.
    """
    known = fields.orderBy("field").limit(VIEW_COLUMNS + 1).collect()
    columns = [_value(f.field, f.type).alias(f.field) for f in known] if len(known) <= VIEW_COLUMNS else ["record"]
    records.select(*columns).createOrReplaceTempView(view)
