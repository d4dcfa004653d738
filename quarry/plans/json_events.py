"""JSON click-event jobs over ``json_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.common import one_per_id
from quarry.operators.funnel import funnel
from quarry.plans._io import output_dir
from quarry.plans.people import run_sql_over
from quarry.sources.json_events import EVENT_COLUMNS, parse_events
from quarry.sources.json_schema import field_types, read_json_records, register_records
from quarry.sources.sinks import materialize
from quarry.tables import read_table

EVENTS_VIEW = "events_v"
CUSTOMER_EVENTS_STATEMENT = f"SELECT line_id, ts, type, amount FROM {EVENTS_VIEW} WHERE cid = :cid"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "json_lines").select("line_id", "line")


def scan_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse each distinct event line; corrupt lines go with their raw text
    to a side output.  Returns the parsed events with the corrupt flag."""
    out = output_dir(spark, "scan_json", out_dir)
    lines = one_per_id(_lines(spark, tables_dir), "line_id", f"{out}/repeated_ids")
    parsed = parse_events(lines, keep=["line"])
    table = materialize(
        parsed.select(*EVENT_COLUMNS, F.when(F.col("corrupt"), F.col("line")).alias("raw_line")),
        f"{out}/parsed",
    )
    table.where("corrupt").select("line_id", F.col("raw_line").alias("line")).write.mode("errorifexists").parquet(
        f"{out}/corrupt"
    )
    return table.select(*EVENT_COLUMNS)


def json_event_lookup(spark: SparkSession, tables_dir: str, cid: int = 48213377059) -> DataFrame:
    """One customer's events, selected by SQL over the parsed-events view.

    Re-delivered rows are dropped after parsing, so the customer is picked out
    before anything is shuffled."""
    events = parse_events(_lines(spark, tables_dir)).where(~F.col("corrupt")).distinct()
    return run_sql_over(events, EVENTS_VIEW, CUSTOMER_EVENTS_STATEMENT, {"cid": cid})


FUNNEL_STEPS = ["view", "click", "cart", "order"]


def json_event_funnel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers who get from viewing to clicking, to the cart and to an order.

    The events are parsed once and stored with the columns that the steps read.
    Re-delivered rows may stay: a step looks for the earliest event only.
    """
    out = output_dir(spark, "json_event_funnel", out_dir)
    events = parse_events(_lines(spark, tables_dir)).where(F.col("type").isin(FUNNEL_STEPS))
    return funnel(materialize(events.select("cid", "ts", "type"), f"{out}/events"), FUNNEL_STEPS, "cid", out)


RECORDS_VIEW = "records_v"


def json_schema_view(spark: SparkSession, files: str, view: str = RECORDS_VIEW) -> DataFrame:
    """Find the fields of the JSON-lines files under ``files`` and their types,
    and register the records as ``view``.  Returns ``field, type, filled``."""
    records = read_json_records(spark, files)
    fields = materialize(field_types(records), f"{output_dir(spark, 'json_schema_view', None)}/fields")
    register_records(records, fields, view)
    return fields


_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT line_id, line FROM json_lines),
p AS (
  SELECT line_id, ok, CASE WHEN ok THEN line ELSE '{}' END AS j
  FROM (SELECT line_id, line, coalesce(json_valid(line) AND starts_with(ltrim(line), '{'), false) AS ok FROM d)),
c AS (
  SELECT *, CASE WHEN json_type(j, '$.cid') = 'VARCHAR' THEN j->>'$.cid' ELSE json_extract(j, '$.cid')::VARCHAR END AS cid_text
  FROM p),
e AS (
  SELECT line_id,
    CASE WHEN ok AND regexp_full_match(cid_text, '[+-]?[0-9]+') THEN TRY_CAST(cid_text AS BIGINT) END AS cid,
    CASE WHEN ok THEN TRY_CAST(j->>'$.ts' AS TIMESTAMPTZ) END AS ts,
    CASE WHEN ok THEN j->>'$.type' END AS type,
    CASE WHEN ok THEN TRY_CAST(j->>'$.amount' AS DOUBLE) END AS amount,
    CASE WHEN ok THEN CAST(json_extract(j, '$.tags') AS VARCHAR[]) END AS tags,
    CASE WHEN ok THEN j->>'$.geo.city' END AS city,
    NOT ok AS corrupt
  FROM c)
"""

SCAN_JSON_SQL = _EVENTS_SQL + "SELECT * FROM e"

JSON_EVENT_LOOKUP_SQL = _EVENTS_SQL + "SELECT line_id, ts, type, amount FROM e WHERE NOT corrupt AND cid = 48213377059"

JSON_EVENT_FUNNEL_SQL = _EVENTS_SQL + """,
k AS (SELECT cid, ts, type FROM e WHERE cid IS NOT NULL AND ts IS NOT NULL),
r1 AS (SELECT cid, min(ts) AS t FROM k WHERE type = 'view' GROUP BY cid),
r2 AS (SELECT cid, min(ts) AS t FROM k JOIN r1 USING (cid) WHERE type = 'click' AND ts > r1.t GROUP BY cid),
r3 AS (SELECT cid, min(ts) AS t FROM k JOIN r2 USING (cid) WHERE type = 'cart' AND ts > r2.t GROUP BY cid),
r4 AS (SELECT cid, min(ts) AS t FROM k JOIN r3 USING (cid) WHERE type = 'order' AND ts > r3.t GROUP BY cid),
n AS (
  SELECT 1 AS step, 'view' AS type, count(*) AS customers FROM r1 UNION ALL SELECT 2, 'click', count(*) FROM r2
  UNION ALL SELECT 3, 'cart', count(*) FROM r3 UNION ALL SELECT 4, 'order', count(*) FROM r4)
SELECT step, type, customers, customers / nullif((SELECT customers FROM n WHERE step = 1), 0) AS share FROM n
"""
