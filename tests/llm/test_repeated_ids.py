"""Rows that repeat a doc_id, or have none, are documents of their own in every operator."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from skyframe.llm import exact_substrings, language, line_rules, mixing, near_duplicates, quality, secrets, sharding
from tests.llm.tables import DOCUMENTS, words

A, B = words(1, 80), words(2, 90)
#: The credential is made up for the test.
SECRET = "token=abcdef1 " + words(3, 70)
ROWS = [(1, A), (1, A), (1, B), (None, A), (None, SECRET), (None, None), (2, SECRET), (None, SECRET), (3, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("ids")
    rows = [(i, t, "aa", "src0", len(t or ""), 7, "p") for i, t in ROWS]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_secrets(spark, folder):
    got = secrets.document_secrets(spark, folder).collect()
    assert Counter((r["doc_id"], r["spans"]) for r in got) == Counter((i, "assign:0:13" if t == SECRET else "") for i, t in ROWS)


def test_near_duplicates(spark, folder):
    got = near_duplicates.document_classes(spark, folder).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, _ in ROWS)
    assert Counter((r["doc_id"], r["class_id"]) for r in got)[None, 2] == 2
    assert sum(r["kept"] for r in got) == len({t for _, t in ROWS})


def test_repeated_strings(spark, folder):
    got = exact_substrings.document_remains(spark, folder).collect()
    left = Counter((r["doc_id"], r["n_bytes"] - r["n_removed"]) for r in got if r["n_removed"] < r["n_bytes"])
    assert len(got) == len(ROWS) and left == Counter([(1, len(A)), (1, len(B)), (2, len(SECRET))])


def test_line_rules(spark, folder):
    got = line_rules.document_rules(spark, folder).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_words_left"]) for r in got) == Counter((i, len((t or "").split()), len((t or "").split())) for i, t in ROWS)


def test_models_hold_out_rows_without_id(spark, folder):
    for query in (language.document_languages, quality.document_quality):
        got = query(spark, folder).collect()
        assert len(got) == len(ROWS) and all(r["held_out"] for r in got if r["doc_id"] is None)


def test_mix_and_shards(spark, folder):
    assert {r["doc_id"] for r in mixing.document_mix(spark, folder).collect()} == {1, 2, 3, None}
    got = sharding.document_shards(spark, folder).collect()
    slots = Counter((r["shard"], r["slot"]) for r in got)
    assert len(got) == len(ROWS) and max(slots.values()) == 1


def test_pipeline_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unique = corpus_pipeline.unique_texts(spark, docs, folder)
    assert unique.columns == docs.columns
    assert Counter(r["text"] for r in unique.collect()) == Counter({t for _, t in ROWS})
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and 0 < mixed.count() <= len(ROWS)
