"""Rating files: lines of ``user, item, preference`` with mixed delimiters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import parse_decimal, parse_int
from quarry.sources.files import relative_path
from quarry.sources.sinks import materialize

RATING_COLUMNS = ["user_id", "item_id", "pref"]


def read_rating_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, line`` of every rating file under ``root``.  Lines end at LF
    alone, so that a CR before it reaches the parser."""
    lines = spark.read.option("recursiveFileLookup", "true").text(root, lineSep="\n")
    return lines.select(relative_path(spark, root, F.col("_metadata.file_path")).alias("path"), F.col("value").alias("line"))


def parse_ratings(lines: DataFrame, keep: list[str], line: str = "line") -> DataFrame:
    """The columns of ``keep`` and ``user_id, item_id, pref`` of every line.

    Every comma and every tab separates two fields; spaces around a field, a CR
    at the end of the line and fields after the third do not count.  A field
    that is missing or not a number of its kind is NULL.
    """
    text = F.regexp_replace(F.col(line), r"\r\z", "")
    # One split a line: a generator keeps filters from repeating it.
    fields = lines.select(*keep, F.explode(F.array(F.split(text, "[,\t]"))).alias("_fields"))
    field = lambda i: F.trim(F.get("_fields", i))
    return fields.select(
        *keep,
        parse_int(field(0), "bigint").alias("user_id"),
        parse_int(field(1), "bigint").alias("item_id"),
        parse_decimal(field(2)).alias("pref"),
    )


def load_ratings(lines: DataFrame, place: list[str], out: str, line: str = "line") -> DataFrame:
    """Write the typed ratings of ``lines`` to ``out/ratings`` and every other
    line, with the columns of ``place``, to ``out/rejected``.

    Lines are parsed once: both tables come from one stored copy, which holds
    the text of rejected lines only.  Returns the ratings.
    """
    parsed = parse_ratings(lines, [*place, line], line)
    good = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("pref").isNotNull()
    marked = parsed.select(*place, *RATING_COLUMNS, good.alias("good"), F.when(~good, F.coalesce(line, F.lit(""))).alias(line))
    marked.write.mode("errorifexists").partitionBy("good").parquet(f"{out}/lines")
    stored = lines.sparkSession.read.schema(marked.schema).parquet(f"{out}/lines")
    stored.where(~F.col("good")).select(*place, line).write.mode("errorifexists").parquet(f"{out}/rejected")
    return materialize(stored.where("good").select(*place, *RATING_COLUMNS), f"{out}/ratings")
