"""Removal of repeated 100-byte strings against a brute-force pass over all of them."""

from __future__ import annotations

import hashlib

import pytest

from skyframe.llm import exact_substrings
from tests.llm.tables import ODD_TEXTS, by_id, save, words


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            string = hash(data[p : p + 100])
            if string in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(1 for p, g in enumerate(gone) if g and (p == 0 or not gone[p - 1]))
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def check(got: dict[int, dict], texts: dict[int, str | None]) -> None:
    for i, want in expected(texts).items():
        assert tuple(got[i][k] for k in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) == want, i


def test_all_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    check(by_id(exact_substrings.document_remains(spark, sf001)), {r["doc_id"]: r["text"] for r in rows})


@pytest.mark.parametrize("batch", [10_000, 7])
def test_borders_periods_and_odd_rows(spark, tmp_path, batch):
    base = words(1, 60)
    texts = [*ODD_TEXTS[:8], base, base[:99], base[:100], base[1:101], "é" + base[50:160] + "x", "ab" * 300, "ba" * 90, "x" + "ab" * 40, base[:130] + base[20:190]]
    texts += [f"{words(i, 30)} {base[100:230]} {words(90 + i, 30)}" for i in range(20)] + [base + base, words(2, 30_000), words(2, 30_000)]
    folder = save(spark, tmp_path, texts)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = by_id(exact_substrings.document_remains(spark, folder))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    check(got, dict(enumerate(texts)))


def test_empty_table(spark, tmp_path):
    assert exact_substrings.document_remains(spark, save(spark, tmp_path, [])).count() == 0
