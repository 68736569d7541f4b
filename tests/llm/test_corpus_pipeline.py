"""The corpus pipeline: each stage's decisions reach the end."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.tables import ODD_TEXTS, save, words


def test_stages(spark, tmp_path):
    item = words(9000, 30)
    texts = [*ODD_TEXTS, *[words(i, 120) for i in range(200)], words(0, 120), f"{words(900, 50)} {item}"]
    folder = save(spark, tmp_path, texts, langs=["aa"] * len(texts), sources=["src0"] * len(texts))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    first, last = len(ODD_TEXTS), len(texts) - 1
    assert kept[0] == set(range(len(texts))) - {0, 1, 3, 4, 6}
    assert kept[1] == kept[0] - {9, last - 1}
    assert kept[2] == kept[1] - {last}
    assert kept[3] < kept[2] and len(kept[3]) > 0.7 * len(kept[2])
    assert first in kept[1]
    done = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in done.collect()} == kept[3]
    assert done.where(F.col("shard").between(0, 39)).count() == len(kept[3])


def test_empty_tables(spark, tmp_path):
    folder = save(spark, tmp_path, [])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
