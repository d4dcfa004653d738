"""Physical-plan properties: no Python in the hot path, no cartesian
products, filters and projections reaching the scan, and no data-sized
single-partition stage."""

from __future__ import annotations

import os

import pytest

from quarry.plans import spam, text, weblog
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    (weblog, "weblog_page_views"),
    (weblog, "weblog_unique_ips"),
    (weblog, "weblog_top_pages_per_hour"),
    (weblog, "filter_valid_requests"),
    (text, "word_count"),
    (spam, "spam_classify"),
]


@pytest.mark.parametrize("mod,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_no_python_or_cartesian(spark, mod, name):
    plan = _plan(getattr(mod, name)(spark, os.path.join(data_root(), "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scan_reads_only_needed_columns(spark):
    from quarry.operators import weblog as W
    from quarry.tables import read_table

    tables = os.path.join(data_root(), "sf0.001")
    lines = read_table(spark, tables, "weblog_lines").select("line_id", "line")
    plan = _plan(W.page_views(lines, read_table(spark, tables, "page_allowlist")))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    assert "ingested_at" not in plan


def test_cell_scan_pushes_column_filter(spark):
    from quarry.plans import cells

    plan = _plan(cells.scan_cells(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters" in plan and "EqualTo(qualifier,name)" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark):
    plan = _plan(weblog.weblog_top_pages_per_hour(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_log_is_split_once_per_line(spark):
    plan = _plan(weblog.filter_valid_requests(spark, os.path.join(data_root(), "sf0.001")))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("split(rtrim(line") == 1


def test_only_repeated_rows_are_shuffled_whole(spark, scratch):
    from quarry.operators.common import one_per_id

    rows = [(i % 990, f"line {i % 990}") for i in range(1000)]
    spark.createDataFrame(rows, "line_id long, line string").repartition(16).write.parquet(f"{scratch}/in")
    lines = spark.read.parquet(f"{scratch}/in")
    spark.conf.set("spark.sql.files.openCostInBytes", "128MB")
    try:
        kept = one_per_id(lines, "line_id", f"{scratch}/repeated")
        before, after = _plan(kept).split("Exchange hashpartitioning")
        assert "LeftAnti" in before and "LeftSemi" in after
        assert os.path.isdir(f"{scratch}/repeated") and sorted(tuple(r) for r in kept.collect()) == sorted(set(rows))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_lookup_filters_events_before_the_shuffle(spark):
    from quarry.plans import json_events

    plan = _plan(json_events.json_event_lookup(spark, os.path.join(data_root(), "sf0.001")))
    assert "48213377059" in plan.split("Exchange hashpartitioning")[-1]


def test_sequence_files_are_read_without_python(spark, scratch):
    from quarry.sources.seqfile import read_sequence_file, write_sequence_file

    write_sequence_file(spark.createDataFrame([("a", 1)], "word string, n long"), "word", "n", f"{scratch}/seq")
    back = read_sequence_file(spark, f"{scratch}/seq")
    assert back.columns == ["key", "value"] and "PythonRDD" not in back._jdf.queryExecution().toRdd().toDebugString()
