"""Quality discriminant: held-out accuracy and odd inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import quality


def test_held_out_labels_are_predicted(spark, sf001):
    out = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = out.where("held_out").join(labels, "doc_id").where("quality IN (0, 1)").collect()
    right = np.mean([row.predicted == row.quality for row in rows])
    print("held-out accuracy", right, "of", len(rows), "rows")
    assert right >= 0.95
    assert out.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_odd_texts_get_scores(spark):
    good = [(i, "Some plain words stand here, and more of them follow number " + "abcdefgh"[i % 8] * (i % 5 + 1) + ".", "x") for i in range(60)]
    bad = [(100 + i, "BUY!!! NOW### $$$ " * (i % 7 + 1), "x") for i in range(60)]
    odd = [(900, None, "x"), (901, "", "x"), (902, "word " * 50_000, None), (900, None, "x")]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)] + [(100 + i, 0) for i in range(60)] + [(1, 0), (2, None), (900, 5)], "doc_id long, quality int")
    rows = quality.score_documents(docs, labels).collect()
    assert len(rows) == 124
    assert all(0 <= row.score <= 1 for row in rows)
    assert all(row.predicted == (row.doc_id < 100) for row in rows if row.doc_id < 900)
    assert {row.score for row in quality.score_documents(docs, labels.where("quality = 1")).collect()} == {1.0}
    assert {row.score for row in quality.score_documents(docs, labels.where(F.lit(False))).collect()} == {0.5}
    assert quality.score_documents(docs.where(F.lit(False)), labels).count() == 0
