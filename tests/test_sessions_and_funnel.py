"""Sessions, failing requests, funnels and schema-free JSON on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import common, log_store, weblog
from quarry.operators.funnel import funnel
from quarry.plans import weblog as plans
from quarry.sources import json_schema


def log_line(client, time, page="/a", status=200, referrer='"-"'):
    return f'{client} - - [{time} +0000] "GET {page} HTTP/1.1" {status} 5 {referrer} "agent"'


def test_a_session_ends_after_more_than_half_an_hour(spark):
    times = ["5/Oct/2025:23:40:00", "06/Oct/2025:00:10:00", "06/Oct/2025:00:40:01", "06/Oct/2025:00:40:01", "06/Oct/2025:01:10:02", "31/Sep/2025:00:00:00"]
    rows = [(i, log_line("c", t)) for i, t in enumerate(times)] + [(9, log_line("d", times[0])), (9, log_line("d", times[0])), (10, log_line("c", times[0], status=404))]
    lines = spark.createDataFrame(list(reversed(rows)), "line_id long, line string")
    got = {(r.remote_addr, str(r.started_at), r.hits, r.duration_s) for r in weblog.sessions(lines).select("remote_addr", F.col("started_at").cast("string"), "hits", "duration_s").collect()}
    assert got == {("c", "2025-10-05 23:40:00", 2, 1800), ("c", "2025-10-06 00:40:01", 2, 0), ("c", "2025-10-06 01:10:02", 1, 0), ("d", "2025-10-05 23:40:00", 1, 0)}


def test_the_site_that_links_to_most_failures(spark):
    sites = ['"http://b.example/x"', '"http://a.example/y"', '"https://b.example/"', '"http://a.example"', '"-"', '"-"', '"-"']
    rows = [(i, log_line(f"c{i % 3}", "5/Oct/2025:10:00:00", "/gone", 404, site)) for i, site in enumerate(sites)]
    rows += [(20, log_line("c", "badtime", "/gone", 500)), (21, log_line("c", "x", "/a", 399)), (22, log_line("c", "x", "/a", "abc")), (0, rows[0][1])]
    got = {tuple(r) for r in weblog.failed_requests(spark.createDataFrame(rows, "line_id long, line string")).collect()}
    assert got == {("/gone", 404, 7, 3, "a.example"), ("/gone", 500, 1, 1, None)}


@pytest.mark.parametrize("broadcast", [True, False])
def test_funnel_steps_follow_each_other(spark, scratch, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(common, "BROADCAST_MAX_ROWS", 0)
        monkeypatch.setattr(common, "HOT_KEY_ROWS", 3)
    at = lambda minute: dt.datetime(2025, 10, 5, 10, minute)
    paths = {
        1: "v1 c2 k3 o4",
        2: "c1 v2 c2 k4 o5",  # the click does not come after the view
        3: "v1 c5 k3 k6 o6 o2",  # no order after the cart
        4: "c1 k2 o3",
        5: "v9 v1 c3 x4 k5 o8 " + "c2 " * 9,
        None: "v1 c2",
    }
    step = {"v": "view", "c": "click", "k": "cart", "o": "order", "x": "View"}
    rows = [(cid, at(int(e[1])), step[e[0]]) for cid, path in paths.items() for e in path.split()] + [(6, None, "view")]
    events = spark.createDataFrame(rows, "cid long, ts timestamp, type string")
    got = [tuple(r) for r in funnel(events, ["view", "click", "cart", "order"], "cid", scratch).orderBy("step").collect()]
    assert got == [(1, "view", 4, 1.0), (2, "click", 3, 0.75), (3, "cart", 3, 0.75), (4, "order", 2, 0.5)]
    nobody = funnel(events.where("false"), ["view", "click"], "cid", f"{scratch}/empty").orderBy("step").collect()
    assert [tuple(r) for r in nobody] == [(1, "view", 0, None), (2, "click", 0, None)]


def test_field_types_fit_all_lines(spark, scratch, monkeypatch):
    lines = [
        '{"a":1,"b":1,"c":true,"d":[1],"e":{"x":"y"},"f":null,"g":1,"A":2.5,"it\'s \\"q\\"":7,"it\'s":8}',
        '{"a":-2,"b":1.0,"c":null,"d":["x"],"e":{},"g":"1","h":9223372036854775808,"i":1e3}',
        '{"a":3} junk', '[{"z":1}]', "", '{"a":',
    ]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/in")
    records = json_schema.read_json_records(spark, f"{scratch}/in")
    fields = json_schema.field_types(records)
    assert {tuple(r) for r in fields.collect()} == {
        ("a", "bigint", 2), ("b", "double", 2), ("c", "boolean", 1), ("d", "array", 2), ("e", "struct", 2), ("f", "string", 0),
        ("g", "string", 2), ("h", "double", 1), ("i", "double", 1), ("A", "double", 1), ('it\'s "q"', "bigint", 1), ("it's", "bigint", 1),
    }
    json_schema.register_records(records, fields, "made_up")
    row = spark.sql("SELECT b + 1, g, e:x::string, `it's \"q\"`, `it's`, d:[0]::int FROM made_up WHERE c").first()
    assert tuple(row) == (2.0, "1", "y", 7, 8, 1)
    monkeypatch.setattr(json_schema, "VIEW_COLUMNS", 3)
    json_schema.register_records(records, fields, "made_up")
    assert spark.sql("SELECT sum(record:a::int) FROM made_up").first()[0] == -1


def test_moves_follow_each_other_within_a_visit(spark):
    """Visits cross half-hour marks, other pages keep them open, ties go by id."""
    hits = [
        (5, "c", "10:29:00", "/a"), (4, "c", "10:31:00", "/b"), (3, "c", "10:31:00", "/b"), (6, "c", "10:55:00", "/other"), (7, "c", "11:20:00", "/a"),
        (8, "c", "11:50:01", "/a"), (9, "d", "10:00:00", "/other"), (10, "e", "10:00:00", "/b"), (10, "e", "10:00:00", "/b"), (2, "e", "10:00:00", "/a"),
    ]
    lines = spark.createDataFrame([(i, log_line(c, f"5/Oct/2025:{t}", p)) for i, c, t, p in hits], "line_id long, line string")
    pages = spark.createDataFrame([("/a",), ("/b",)], "page string")
    got = {tuple(r) for r in weblog.page_flow(lines, pages).collect()}
    assert got == {(None, "/a", 3), ("/a", "/b", 2), ("/b", "/b", 1), ("/b", "/a", 1), ("/a", None, 2), ("/b", None, 1)}


def test_clients_may_skip_weeks(spark):
    hits = [("a", "05/Oct/2025"), ("a", "06/Oct/2025"), ("a", "27/Oct/2025"), ("b", "29/Sep/2025"), ("c", "12/Oct/2025"), ("c", "31/Sep/2025")]
    lines = spark.createDataFrame([(i, log_line(c, f"{d}:10:00:00")) for i, (c, d) in enumerate(hits)], "line_id long, line string")
    got = {(str(r.cohort), r.week_no, r.clients, r.share) for r in weblog.retention(lines).collect()}
    assert got == {("2025-09-29", 0, 2, 1.0), ("2025-09-29", 1, 1, 0.5), ("2025-09-29", 4, 1, 0.5), ("2025-10-06", 0, 1, 1.0)}


def test_repeating_a_load_changes_nothing(spark, scratch):
    day = lambda d: dt.datetime(2025, 10, d, 12, tzinfo=dt.timezone.utc)
    rows = [
        (1, log_line("c", "5/Oct/2025:10:00:00"), day(5)), (1, log_line("c", "5/Oct/2025:10:00:00"), day(5)), (2, log_line("c", "5/Oct/2025:11:00:00"), day(7)),
        (3, log_line("c", "bad", status=500), day(7)), (4, "short line", day(7)),
    ]
    lines = spark.createDataFrame(rows, "line_id long, line string, ingested_at timestamp")
    days = log_store.arrival_days(lines)
    assert [str(d) for d in days] == ["2025-10-05", "2025-10-07"]
    # The second load breaks off after one record, then is run whole and again.
    log_store.load_day(lines, f"{scratch}/t", days[0])
    log_store.load_day(lines.where("line_id = 2"), f"{scratch}/t", days[1])
    for d in [*reversed(days), *days]:
        log_store.load_day(lines, f"{scratch}/t", d)
    records = log_store.read_records(spark, f"{scratch}/t")
    assert sorted(r.line_id for r in records.collect()) == [1, 2, 3]
    got = {tuple(r) for r in log_store.day_summary(records).collect()}
    assert got == {(dt.date(2025, 10, 5), 2, 2, 1, days[1]), (None, 1, 0, 0, days[1])}


def test_each_load_reads_its_own_day_only(spark, sf0001, scratch, monkeypatch):
    read, load = [], log_store.load_day

    def counted(lines, table, day):
        read.append(lines.count())
        load(lines, table, day)

    monkeypatch.setattr(log_store, "load_day", counted)
    plans.weblog_daily_load(spark, sf0001, out_dir=scratch)
    assert sum(read[:-1]) == spark.read.parquet(f"{sf0001}/weblog_lines.parquet").count()
