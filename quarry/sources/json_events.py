"""JSON-lines click events parsed with a declared schema.

A line is valid when it holds one JSON object and nothing else; only then are
its fields read.  A field of an unexpected JSON type becomes NULL instead of
spoiling the whole record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import parse_int

EVENT_COLUMNS = ["line_id", "cid", "ts", "type", "amount", "tags", "city", "corrupt"]


def parse_objects(lines: DataFrame, keep: list[str], line: str = "line") -> DataFrame:
    """The columns of ``keep`` and the line's object as a variant ``record``;
    NULL unless the line is one JSON object and nothing else.

    The line is read as the only element of an array, and a hash of the line
    follows it.  Text that closes the array early hides that hash, which no
    line can hold itself, and more than one value makes the array longer.
    """
    mark = F.xxhash64(F.col(line))
    framed = F.concat(F.lit('{"line":['), F.col(line), F.lit('],"end":'), mark.cast("string"), F.lit("}"))
    parsed = lines.select(*keep, mark.alias("_mark"), F.try_parse_json(framed).alias("_framed"))
    whole = F.try_variant_get("_framed", "$.end", "long") == F.col("_mark")
    is_object = F.schema_of_variant(F.try_variant_get("_framed", "$.line[0]", "variant")).startswith("OBJECT")
    alone = F.try_variant_get("_framed", "$.line[1]", "variant").isNull()
    record = F.when(whole & is_object & alone, F.try_variant_get("_framed", "$.line[0]", "variant"))
    return parsed.select(*keep, record.alias("record"))


def parse_events(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """``line_id, cid, ts, type, amount, tags, city, corrupt`` per line, plus
    the input columns named in ``keep``.

    ``cid`` is a JSON number or a string of digits read as ``bigint``;
    ``ts`` an ISO-8601 UTC time.  A line that is not a JSON object has every
    field NULL and ``corrupt`` true; so has one that repeats a key.
    """
    kept = list(keep or [])

    def field(path: str, kind: str = "string"):
        return F.try_variant_get("record", f"$.{path}", kind)

    return parse_objects(lines, ["line_id", *kept], line).select(
        "line_id",
        parse_int(field("cid"), "bigint").alias("cid"),
        F.try_to_timestamp(field("ts")).alias("ts"),
        field("type").alias("type"),
        field("amount").try_cast("double").alias("amount"),
        field("tags", "array<string>").alias("tags"),
        field("geo.city").alias("city"),
        F.col("record").isNull().alias("corrupt"),
        *kept,
    )
