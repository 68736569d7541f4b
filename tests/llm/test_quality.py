"""Quality scores: held-out accuracy, odd rows and missing labels."""

from __future__ import annotations

from skyframe.llm import quality
from tests.llm.tables import ODD_TEXTS, by_id, save, words


def test_held_out_accuracy(spark, sf001):
    got = by_id(quality.document_quality(spark, sf001))
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held = [i for i in labels if got[i]["held_out"]]
    assert sum(got[i]["predicted"] == labels[i] for i in held) / len(held) > 0.95


def test_odd_rows_and_one_class(spark, tmp_path):
    texts = ODD_TEXTS + [words(i, 40) for i in range(40)]
    folder = save(spark, tmp_path, texts)
    spark.createDataFrame([(i, 1, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = by_id(quality.document_quality(spark, folder))
    assert len(got) == len(texts)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got.values())


def test_empty_tables(spark, tmp_path):
    folder = save(spark, tmp_path, [])
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert quality.document_quality(spark, folder).count() == 0
