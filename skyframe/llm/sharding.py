"""Place keys on shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a hash of (key, child), stretched by its weight, and
the smallest draw wins.  A child's draw depends on the key, its own name and its own
weight alone, so a changed weight moves keys only into or out of that child's subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.storage import running_total, written


@dataclass(frozen=True)
class Leaf:
    """One shard and where it stands."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Leaf]:
    """Equal shards in full racks and regions.  When all regions are full, one more shard opens a new region."""
    return [Leaf(i // (per_rack * racks), i // per_rack, i) for i in range(shards)]


def _draw(key: Column, children: Column) -> Column:
    """The child with the smallest weighted draw; equal draws go to the smaller name."""

    def drawn(child: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, child["node"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(unit) / child["weight"]).alias("draw"), child["node"].alias("node"))

    return F.array_min(F.transform(children, drawn))["node"]


def _children(level: dict[str, dict[str, float]]) -> Column:
    """A map column from each parent to its children's names and weights."""
    pairs = []
    for parent, nodes in level.items():
        rows = [F.struct(F.lit(n).alias("node"), F.lit(float(w)).alias("weight")) for n, w in nodes.items()]
        pairs += [F.lit(parent), F.array(*rows)]
    return F.create_map(*pairs)


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """The shard number for `key`.  Equal keys share a shard, NULL keys too; leaves of weight 0 get nothing."""
    levels: list[dict[str, dict[str, float]]] = [{}, {}, {}]
    for leaf in (x for x in tree if x.weight > 0):
        region, rack = f"region {leaf.region}", f"region {leaf.region} rack {leaf.rack}"
        for level, parent, node in zip(levels, ("", region, rack), (region, rack, f"{rack} shard {leaf.shard}"), strict=True):
            nodes = level.setdefault(parent, {})
            nodes[node] = nodes.get(node, 0.0) + leaf.weight
    if not levels[0]:
        raise ValueError("the tree has no shard with a weight above 0")
    node = F.lit("")
    for level in levels:
        node = _draw(key, F.element_at(_children(level), node))
    return F.element_at(F.split(node, " "), -1).cast("int")


def assign_shards(df: DataFrame, key: str, tree: list[Leaf], name: str = "shard") -> DataFrame:
    """`df` with its shard in column `name`, which replaces a column of that name.  No shuffle."""
    return df.withColumn(name, shard_of(F.col(key), tree))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard, its place there, and its shard once the tree has one more.

    NULL texts count as empty.  The slot numbers each shard's rows from 0, in hash order.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    placed = assign_shards(documents, "doc_id", even_tree(shards)).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        shard_of(F.col("doc_id"), even_tree(shards + 1)).alias("grown_shard"),
    )
    placed = written(placed, "shards")
    slots = running_total(placed, ["shard"], F.xxhash64("doc_id"), "text_crc32", F.lit(1), "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
