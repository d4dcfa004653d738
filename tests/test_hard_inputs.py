"""Inputs that real data holds and the sample tables do not."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.ordering import number_globally
from quarry.plans import people, warehouse
from quarry.sources.json_events import parse_events
from quarry.streaming import weblog as stream


def test_only_a_single_json_object_is_valid(spark):
    bad = ["", "   ", '{"cid":1} junk', '{"cid":1}{"cid":2}', '{"cid":1},{"cid":2}', "{'cid':1}", "NaN", "7", "[1]", "null", '{"cid":', '{"cid":1}] junk', '{"cid":1}] ,{"a":2', '{"cid":1}],"end":7} x', '{"cid":1}]}']
    good = ['{"cid":48213377059,"tags":"x"}', '{"cid":"48213377059","geo":"x"}', ' {"cid":48213377059, "tags":["a"], "geo":{"city":"b"}} ', "{}"]
    lines = spark.createDataFrame(list(enumerate(bad + good)), "line_id long, line string")
    rows = parse_events(lines).orderBy("line_id").collect()
    assert [r.corrupt for r in rows] == [True] * len(bad) + [False] * len(good)
    assert [r.cid for r in rows[len(bad) :]] == [48213377059] * 3 + [None]
    assert (rows[-2].tags, rows[-2].city) == (["a"], "b")


def test_numbering_when_a_task_writes_several_files(spark, scratch):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "7")
    try:
        for run in range(4):
            numbered = number_globally(spark.range(60), [F.col("id")], f"{scratch}/sorted{run}")
            assert sorted(r.position for r in numbered.collect()) == list(range(1, 61))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    name = spark.range(1).select(F.regexp_extract(F.lit("part-00003-12ab-c0ab-9f-c002.snappy.parquet"), r"-c(\d+)\.[^-]*$", 1))
    assert name.first()[0] == "002"


def test_warehouse_tables_keep_every_value(spark, scratch):
    values = ["two\nlines", "\\N", "", None, 'a "quote", comma', " edge "]
    rows = [(i, v, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "person_id long, fname string, lname string").write.parquet(f"{scratch}/people.parquet")
    for job in (warehouse.table_load_overwrite, warehouse.table_insert):
        got = {tuple(r) for r in job(spark, scratch).collect()}
        assert set(rows) <= got


def test_an_empty_name_stays_empty(spark, scratch):
    spark.createDataFrame([(",15",), ("ann,12",)], "value string").coalesce(1).write.text(f"{scratch}/names")
    assert {tuple(r) for r in people.read_name_age_file(spark, f"{scratch}/names").collect()} == {("", 15), ("ann", 12)}


def test_late_files_and_late_copies_in_the_page_view_stream(spark, scratch):
    line = '192.0.2.9 - - [5/Oct/2025:10:00:00 +0000] "GET /about HTTP/1.1" 200 5 "-" "curl"'
    pages = spark.createDataFrame([("/about",)], "page string")

    def arrive(ids, day):
        rows = [(i, line, dt.datetime(2025, 10, day)) for i in ids]
        spark.createDataFrame(rows, "line_id long, line string, ingested_at timestamp").coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def views():
        stream.run_page_views_stream(spark, f"{scratch}/in", pages, f"{scratch}/ck", f"{scratch}/log", state_partitions=2)
        return stream.read_page_views(spark, f"{scratch}/log").first().views

    arrive([1, 2, 3], 20)
    assert views() == 3
    arrive([4, 5], 10)
    assert views() == 5
    arrive([1, 5], 28)
    assert views() == 5
