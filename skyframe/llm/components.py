"""Connected components of link tables of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.llm.storage import written

#: Tables of up to this many links are solved in one task, which then needs some 20 MB.
ONE_TASK = 1 << 18


def _to_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with `least`: the smallest node among a and all its partners."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def solve(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links (a, b), and the least node of each one's component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    least = np.arange(len(nodes))
    while (apart := least[left] != least[right]).any():
        left, right = left[apart], right[apart]
        low, high = np.minimum(least[left], least[right]), np.maximum(least[left], least[right])
        np.minimum.at(least, high, low)
        while (further := least[least]).tobytes() != least.tobytes():
            least = further
    return nodes, nodes[least]


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(np.asarray(batch.column(0)), np.asarray(batch.column(1))) for batch in batches if batch.num_rows]
    if links:
        nodes, least = solve(*(np.concatenate(side) for side in zip(*links, strict=True)))
        other = nodes != least
        yield pa.RecordBatch.from_arrays([pa.array(nodes[other]), pa.array(least[other])], ["node", "component"])


def components(links: DataFrame) -> DataFrame:
    """For links (a, b), every linked node but the least of each component, with that one: node, component.

    Every pass hangs larger partners on the least one they know, from both sides of a
    link.  It ends when a pass changes nothing, after about the logarithm of the
    longest chain, or when so few links are left that one task can do the rest.  No
    node's partners are gathered in one place before that.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] <= ONE_TASK:
            return written(links.coalesce(1).mapInArrow(_solved, "node long, component long"), "components")
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_least(large.where("a <> b").distinct())
        pairs = F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        links = written(small.select(pairs.alias("p")).select("p.*").where("a <> b").distinct(), "links")
