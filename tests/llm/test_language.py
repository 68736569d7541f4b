"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

import zlib

from skyframe.llm import language
from tests.llm.tables import ODD_TEXTS, by_id, save, words


def test_held_out_accuracy(spark, sf001):
    got = by_id(language.document_languages(spark, sf001))
    true = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    held = [i for i in got if got[i]["held_out"]]
    assert all(got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i in got)
    assert sum(got[i]["lang_pred"] == true[i] for i in held) / len(held) > 0.98


def test_odd_rows(spark, tmp_path):
    texts = [*ODD_TEXTS, *[words(i, 20) for i in range(30)], *[words(i, 20, "uvwxyzé") for i in range(30)]]
    langs = [None] * len(ODD_TEXTS) + ["aa"] * 30 + ["zz"] * 30
    got = by_id(language.document_languages(spark, save(spark, tmp_path, texts, langs=langs)))
    for i, text in enumerate(texts):
        letters = any(c.isalpha() for c in text or "")
        assert (got[i]["lang_pred"] != "und") == letters
        assert 0 <= got[i]["score"] <= 1
        if langs[i]:
            assert got[i]["lang_pred"] == langs[i]


def test_nothing_to_learn(spark, tmp_path):
    assert {r["lang_pred"] for r in language.document_languages(spark, save(spark, tmp_path, ODD_TEXTS)).collect()} == {"und"}
    (tmp_path / "none").mkdir()
    assert language.document_languages(spark, save(spark, tmp_path / "none", [])).count() == 0
