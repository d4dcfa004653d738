"""Approximate queries checked against exact answers within their bounds."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import records, weblog
from tests.conftest import data_root


def test_unique_ips_estimate_within_bounds(spark):
    tables = os.path.join(data_root(), "sf0.01")
    exact = {r.request: r.unique_ips for r in weblog.weblog_unique_ips(spark, tables).collect()}
    approx = {r.request: r.unique_ips_est for r in weblog.weblog_unique_ips_approx(spark, tables).collect()}
    assert set(exact) == set(approx)
    for page, n in exact.items():
        if n < 100:
            assert abs(approx[page] - n) <= 1
        else:
            assert abs(approx[page] - n) <= 0.05 * n


def test_quantiles_rank_error(spark):
    tables = os.path.join(data_root(), "sf0.01")
    q = records.number_quantiles(spark, tables).collect()
    numbered = records.global_row_number(spark, tables)
    n = numbered.count()
    values = [r.value for r in sorted(q, key=lambda r: r.q)]
    assert values == sorted(values)
    for r in q:
        target = -(-int(r.q * n * 1_000_000) // 1_000_000)
        lo, hi = target - 0.01 * n, target + 0.01 * n
        positions = numbered.where(F.col("value") == r.value).agg(F.min("position"), F.max("position")).first()
        assert positions[0] is not None and positions[0] <= hi and positions[1] >= lo


def test_global_row_number_is_dense(spark):
    tables = os.path.join(data_root(), "sf0.01")
    numbered = records.global_row_number(spark, tables)
    stats = numbered.agg(F.min("position"), F.max("position"), F.count("*"), F.count_distinct("position")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    w = Window.orderBy("position")
    bad = numbered.withColumn("prev", F.lag("value").over(w)).where(F.col("prev") > F.col("value")).count()
    assert bad == 0
