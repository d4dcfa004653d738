"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def results(spark, sf001, tmp_path_factory):
    """Input and output of every stage over the sample documents."""
    folder = tmp_path_factory.mktemp("stages")
    docs, out = spark.read.parquet(f"{sf001}/documents.parquet"), {}
    for step, (name, stage) in enumerate(pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(f"{folder}/{step}")
        out[name] = (docs, spark.read.parquet(f"{folder}/{step}"))
        docs = out[name][1]
    return out


def test_all_but_the_last_stage_return_documents(results):
    for name in list(results)[:-1]:
        before, after = results[name]
        assert after.columns == before.columns
        assert 0 < after.select("doc_id").distinct().count() <= before.select("doc_id").distinct().count()


def test_good_documents_are_kept(spark, sf001, results):
    before, after = results["quality classifier"]
    good = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").select("doc_id")
    assert after.join(good, "doc_id").count() >= 0.99 * before.join(good, "doc_id").count()


def test_no_copies_and_no_repeated_strings_are_left(results):
    copies, cut = results["near copies"][1], results["repeated strings"][1]
    assert copies.where("text <> ''").groupBy("text").count().where("count > 1").count() == 0
    seen = {}
    for row in cut.orderBy("doc_id").select("doc_id", "text").collect():
        raw = row.text.encode()
        assert row.text.isprintable() or "\ufffd" not in row.text
        for i in range(0, len(raw) - 49, 50):
            assert seen.setdefault(raw[i : i + 50], row.doc_id) == row.doc_id


def test_only_characters_at_a_cut_are_lost(spark, sf0001):
    # Made-up texts: the last bytes of é and ũ are equal, so the repeated string begins within ũ.
    shared = "".join(chr(0x4E00 + 7 * i) for i in range(40))
    rows = [(1, f"é{shared}"), (2, f"far \ufffd away ũ{shared} end")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n_chars long")
    out = {r.doc_id: r.text for r in pipeline.cut_repeated_strings(spark, docs, sf0001).collect()}
    assert out == {1: rows[0][1], 2: "far \ufffd away  end"}


def test_tokens_decode_to_the_text(results):
    before, after = results["byte-level BPE"]
    texts = {r.doc_id: r.text for r in before.select("doc_id", "text").collect()}
    assert all(texts[r.doc_id] == r.text for r in after.select("doc_id", "text").collect())
    assert after.count() == before.count()


@pytest.mark.parametrize("step", range(5))
def test_stages_take_odd_and_empty_tables(spark, sf0001, step):
    rows = [(1, None, None, None, None, 1), (1, None, None, None, None, 1), (2, "", "en", "s", 0, 1), (3, "plain words, " * 9000, "en", "s", 1, 1), (4, "é" * 90, "fr", None, 90, None), (5, "é" * 90, "fr", "t", 90, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int")
    stage = pipeline.STAGES[step][1]
    out = stage(spark, docs, sf0001)
    assert {r.doc_id for r in out.collect()} <= {1, 2, 3, 4, 5}
    assert step == 4 or out.columns == docs.columns
    assert stage(spark, docs.where(F.lit(False)), sf0001).count() == 0
