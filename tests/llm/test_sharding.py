"""Shards: laws of the hash tree, sizes, and gapless places."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from skyframe.llm.sharding import Leaf, assign_shards, document_shards, even_tree
from tests.llm.tables import ODD_TEXTS, by_id, save


def test_document_shards(spark, tmp_path):
    texts = ODD_TEXTS + [f"text {i % 50}" for i in range(1500)]
    got = by_id(document_shards(spark, save(spark, tmp_path, texts)))
    slots = defaultdict(list)
    for i, text in enumerate(texts):
        raw, row = (text or "").encode(), got[i]
        assert (row["size"], row["text_crc32"], row["law"]) == (len(raw) + 16, zlib.crc32(raw), "key")
        assert row["grown_shard"] in (row["shard"], 40)
        slots[row["shard"]].append(row["slot"])
    assert sorted(slots) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 10 < sum(r["grown_shard"] == 40 for r in got.values()) < 80


def test_empty_table(spark, tmp_path):
    assert document_shards(spark, save(spark, tmp_path, [])).count() == 0


def test_movement_stays_in_the_changed_subtree(spark):
    tree = even_tree(16)
    heavier = [Leaf(x.region, x.rack, x.shard, 3.0 if x.rack == 1 else 1.0) for x in tree]
    keys = spark.range(4000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("kept").alias("shard_note"))
    both = assign_shards(assign_shards(keys, "k", tree, "old"), "k", heavier, "new").collect()
    changed = {x.shard for x in tree if x.rack == 1}
    moved = [r for r in both if r["old"] != r["new"]]
    assert moved and all(r["new"] in changed or r["new"] in range(8) and r["old"] in range(8, 16) for r in moved)
    assert not any(r["old"] in changed for r in moved)
    weights = Counter(r["new"] for r in both)
    assert sum(weights[s] for s in changed) > 1.6 * sum(weights[s] for s in range(4))
