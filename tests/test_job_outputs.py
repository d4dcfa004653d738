"""The files each job writes beside its returned table."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import cells, json_events, people, records, spam, text, weblog
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables() -> str:
    return os.path.join(data_root(), "sf0.001")


def _ordered_lines(folder: str) -> list[str]:
    """Lines of the part files of ``folder`` concatenated in file-name order."""
    lines: list[str] = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8", newline="") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    return lines


def test_weblog_parse_writes_table_and_quarantine(spark, tables, scratch):
    parsed = weblog.weblog_parse(spark, tables, scratch)
    invalid = parsed.where("NOT valid").count()
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.columns == ["line_id", "line"] and quarantine.count() == invalid
    assert spark.read.parquet(f"{scratch}/parsed").count() == parsed.count()


def test_page_views_text_matches_table(spark, tables, scratch):
    result = {r.request: r.views for r in weblog.weblog_page_views(spark, tables, scratch).collect()}
    written = dict(line.split("\t") for line in _ordered_lines(f"{scratch}/text"))
    assert {k: int(v) for k, v in written.items()} == result


def test_kpi_report_writes_one_folder_per_kpi(spark, tables, scratch):
    report = weblog.weblog_kpi_report(spark, tables, scratch)
    for kpi in weblog.KPI_NAMES:
        rows = {r.name: r.value for r in report.where(F.col("kpi") == kpi).collect()}
        lines = _ordered_lines(f"{scratch}/kpis/kpi={kpi}")
        assert {k: int(v) for k, v in (line.split("\t") for line in lines)} == rows


def test_global_row_number_text_is_in_order(spark, tables, scratch):
    table = records.global_row_number(spark, tables, scratch)
    lines = _ordered_lines(f"{scratch}/text")
    pairs = [tuple(int(x) for x in line.split("\t")) for line in lines]
    assert [p for p, _ in pairs] == list(range(1, table.count() + 1))
    assert [v for _, v in pairs] == sorted(v for _, v in pairs)


def test_words_by_frequency_outputs(spark, tables, scratch):
    table = text.words_by_frequency(spark, tables, scratch)
    stored = {(r.word, r.n) for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert stored == {(r.word, r.n) for r in table.collect()}
    lines = _ordered_lines(f"{scratch}/text")
    expected = [f"{r.n}\t{r.word}" for r in table.orderBy("position").collect()]
    assert lines == expected


def test_rectangle_buckets_are_ordered(spark, tables, scratch):
    records.rectangle_sort(spark, tables, scratch)
    for bucket in (0, 1):
        areas = [r.area for r in spark.read.parquet(f"{scratch}/buckets/bucket={bucket}").collect()]
        assert areas == sorted(areas) and areas


def test_spam_classify_stores_model_and_verdicts(spark, tables, scratch):
    verdicts = spam.spam_classify(spark, tables, scratch)
    model = spark.read.parquet(f"{scratch}/model")
    assert model.columns == ["word", "ham_count", "spam_count", "ham_weight", "spam_weight"]
    assert spark.read.parquet(f"{scratch}/verdicts").count() == verdicts.count() > 0


def test_play_counts_become_rank_cells(spark, tables, scratch):
    counts = {r.name: r.play_count for r in cells.music_play_counts(spark, tables, out_dir=scratch).collect()}
    snapshot = spark.read.parquet(f"{scratch}/name_list/v=1")
    got = {r.row_key: int(r.value) for r in snapshot.where("family = 'details' AND qualifier = 'rank'").collect()}
    assert got == counts


def test_scan_json_keeps_corrupt_lines_aside(spark, tables, scratch):
    events = json_events.scan_json(spark, tables, scratch)
    corrupt = spark.read.parquet(f"{scratch}/corrupt")
    assert corrupt.count() == events.where("corrupt").count()
    assert corrupt.where(F.col("line").isNull()).count() == 0


def test_export_goes_to_its_own_folder(spark, tables, scratch):
    lines = people.sql_export_text(spark, tables, out_dir=scratch)
    assert os.path.isdir(f"{scratch}/export") and lines.count() == len(_ordered_lines(f"{scratch}/export"))


def test_existing_output_is_not_overwritten(spark, tables, scratch):
    text.word_count(spark, tables, scratch)
    with pytest.raises(Exception):
        text.word_count(spark, tables, scratch)
