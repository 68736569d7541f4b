"""Benchmark items in documents of any length, against an exact search."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from skyframe.llm import decontamination
from tests.llm.tables import ODD_TEXTS, save, words


def folded(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").lower())


def grams(text: str | None) -> set[tuple[str, ...]]:
    w = folded(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def test_finds_what_an_exact_search_finds(spark, sf001):
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.document_leaks(spark, sf001).collect()}
    items = {r["item_id"]: grams(r["text"]) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    want = set()
    for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        own = grams(r["text"])
        want |= {(r["doc_id"], i) for i, g in items.items() if g and len(g & own) >= 0.8 * len(g)}
    assert got == want and want


def test_sizes_and_odd_rows(spark, tmp_path):
    items = [(n, words(1000 + n, n)) for n in (1, 4, 5, 6, 7, 12, 13, 20, 36, 59, 130, 700)] + [(None, None), (900, ""), (901, words(1005, 5))]
    table = spark.createDataFrame(items, "item_id long, text string")
    long_text = [words(i, 3000) for i in range(40)]
    texts = [f"{a[:900]} {t.upper()}! {a[900:]}" for a, (_, t) in zip(long_text, items[:12], strict=False)]
    edited = items[9][1].split()
    edited[3] = "changed"
    texts += [" ".join(edited), " ".join(items[9][1].split()[:30]), *ODD_TEXTS]
    docs = spark.read.parquet(save(spark, tmp_path, texts) + "/documents.parquet").withColumn("leaks", F.lit("replaced"))
    whole = decontamination.with_leaks(docs, table).collect()
    got = {r["doc_id"]: {x["item_id"] for x in r["leaks"]} for r in whole}
    for i, (n, _) in enumerate(items[:12]):
        assert got[i] == (set() if n < 5 else {5, 901} if n == 5 else {n})
    assert got[12] == {59} and not any(got[i] for i in range(13, len(texts)))
    in_blocks = decontamination.with_leaks(docs, table, block_bytes=500).collect()
    assert {r["doc_id"]: {x["item_id"] for x in r["leaks"]} for r in in_blocks} == got


def test_no_items_and_no_documents(spark, tmp_path):
    docs = spark.read.parquet(save(spark, tmp_path, ODD_TEXTS) + "/documents.parquet")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.with_leaks(docs, none).where(F.size("leaks") > 0).count() == 0
    assert decontamination.with_leaks(docs.limit(0), none).count() == 0
