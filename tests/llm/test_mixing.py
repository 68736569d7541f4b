"""Budgets through the tree, and token prefixes of seeded epochs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyframe.llm import mixing
from tests.llm.tables import ODD_TEXTS, save, words


def test_shortages_go_to_siblings_first():
    supply = {("a", "x"): 10.0, ("a", "y"): 1000.0, ("b", "z"): 1000.0}
    budgets = mixing.leaf_budgets(supply, {}, 400.0)
    assert budgets == {("a", "x"): 10.0, ("a", "y"): 190.0, ("b", "z"): 200.0}
    budgets = mixing.leaf_budgets({**supply, ("a", "y"): 50.0}, {}, 400.0)
    assert budgets == {("a", "x"): 10.0, ("a", "y"): 50.0, ("b", "z"): 340.0}
    assert mixing.leaf_budgets(supply, {("a",): 0.0}, 5000.0)[("b", "z")] == 1000.0
    assert mixing.leaf_budgets({}, {}, 10.0) == {}


def test_plan_takes_prefixes(spark, tmp_path):
    texts = [words(i, 5 + i % 40) for i in range(600)] + ODD_TEXTS
    sources = ["big" if i % 3 else "small" for i in range(600)] + [None] * len(ODD_TEXTS)
    docs = spark.read.parquet(save(spark, tmp_path, texts, sources=sources) + "/documents.parquet")
    levels = [F.col("source")]
    weights = {("big",): 1.0, ("small",): 4.0, ("(none)",): 0.0}
    plans = [mixing.mix_plan(docs, levels, weights, 0.1, 3, seed=5) for _ in range(2)]
    rows = [sorted(tuple(r) for r in p.collect()) for p in plans]
    assert rows[0] == rows[1] and len(rows[0]) == len(texts)
    total = sum(len((t or "").split(" ")) if (t or "").strip() else 0 for t in texts)
    taken = {k: sum(r[2] * r[3] for r in rows[0] if r[1] == [k]) for k in ("big", "small", "(none)")}
    small = sum(r[2] for r in rows[0] if r[1] == ["small"])
    assert taken["(none)"] == 0
    assert taken["small"] == pytest.approx(min(3 * small, 0.08 * total), rel=0.02)
    assert max(r[3] for r in rows[0]) <= 3


def test_whole_query(spark, tmp_path):
    got = mixing.document_mix(spark, save(spark, tmp_path, ODD_TEXTS))
    assert {r["doc_id"] for r in got.collect()} <= set(range(len(ODD_TEXTS)))
    (tmp_path / "none").mkdir()
    assert mixing.document_mix(spark, save(spark, tmp_path / "none", [])).count() == 0
