"""Mixture budgets against a brute-force water level, and what is selected."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import mixture


def share_out(budget, children):
    """Raise a common level until the budget is used: ``{name: (weight, room)}``."""
    given, left = {}, dict(children)
    while left:
        level = budget / sum(w for w, _ in left.values())
        full = {n: r for n, (w, r) in left.items() if r <= level * w + 1e-9}
        if not full:
            return given | {n: level * w for n, (w, _) in left.items()}
        for n, room in full.items():
            given[n], budget = room, budget - room
            del left[n]
    return given


def test_shortages_go_to_siblings_before_ancestors(spark):
    tokens = {("a", "x", "1"): 10, ("a", "x", "2"): 1000, ("a", "y", "3"): 50, ("b", "x", "4"): 5, ("b", "x", "5"): 7, ("c", "z", "6"): 10_000}
    weight = {"a": 3.0, "b": 2.0, "c": 1.0}
    leaves = spark.createDataFrame([(*k, v) for k, v in tokens.items()], "d string, l string, s string, tokens long")
    by_name = F.element_at(F.create_map(*[F.lit(x) for p in weight.items() for x in p]), F.col("d"))
    out = {r[:3]: r.budget for r in mixture.budgets(leaves, ["d", "l", "s"], {"d": by_name}, F.lit(0.4), 2).collect()}
    room = defaultdict(float)
    for path, n in tokens.items():
        for i in range(3):
            room[path[: i + 1]] += 2 * n
    expected = {(): 0.4 * sum(tokens.values())}
    for depth in range(3):
        for parent in [p for p in expected if len(p) == depth]:
            children = {p: (weight.get(p[-1], 1.0), r) for p, r in room.items() if len(p) == depth + 1 and p[:depth] == parent}
            expected |= share_out(expected[parent], children)
    assert out == {p: pytest.approx(expected[p]) for p in tokens}


def test_sources_fill_their_budget_with_whole_epochs_and_a_beginning(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mixture.document_mixture(spark, sf001).collect()
    counted = docs.select("doc_id", "lang", "source", mixture.tokens_of(F.col("text")).alias("n")).collect()
    assert all(r.n == len((t or "").encode().split()) for r, t in zip(counted, [d.text for d in docs.select("text").collect()]))
    levels = docs.select(mixture.domain_of(F.col("source")).alias("d"), "lang", "source", mixture.tokens_of(F.col("text")).alias("n"))
    leaves = levels.groupBy("d", "lang", "source").agg(F.sum("n").alias("tokens"))
    budget = {(r.lang, r.source): r.budget for r in mixture.budgets(leaves, ["d", "lang", "source"], {"lang": mixture.language_weight(F.col("lang"))}, F.lit(1.0), 4).collect()}
    used, copies, longest = defaultdict(int), defaultdict(set), defaultdict(int)
    for r in rows:
        used[r.lang, r.source] += r.n_tokens * r.copies
        copies[r.lang, r.source].add(r.copies)
    for r in counted:
        longest[r.lang, r.source] = max(longest[r.lang, r.source], r.n)
    for leaf, wanted in budget.items():
        assert wanted - 1 <= used[leaf] <= wanted + longest[leaf] + 1
        assert not copies[leaf] or max(copies[leaf]) - min(copies[leaf]) <= 1
    assert len({r.doc_id for r in rows}) == len(rows)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1), (1, None, None, None, 1), (2, "", "en", "s", 1), (3, "a b", "en", "s", 1), (4, "w " * 50_000, "xx", "s", 1), (None, "a", "en", "t", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int")
    out = mixture.mix_documents(docs, mixture.tokens_of(F.col("text")))
    assert out.columns == ["doc_id", "text", "lang", "source", "copies"]
    assert {r.doc_id for r in out.collect()} <= {1, 2, 3, 4, None}
    assert mixture.mix_documents(docs.where(F.lit(False)), mixture.tokens_of(F.col("text"))).count() == 0


def test_the_plan_has_no_python(spark, sf001):
    plan = mixture.document_mixture(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
