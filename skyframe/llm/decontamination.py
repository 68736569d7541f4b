"""Find short benchmark items inside long documents by size-partitioned MinHash containment search.

Items are partitioned by their number of shingles.  For a partition whose items have up
to ``u`` shingles, each document is cut into windows of ``2u`` shingles that overlap by
half, so an item lies whole in one window of comparable size, however long the document
is.  Window and item are sketched by one-permutation MinHash; an equal minimum makes a
candidate, and the exact share of the item's shingles in the window decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from skyframe.llm.words import PUNCTUATION, blocks, mix, shingles, split

SHINGLE = 5
#: Bins of a sketch for items of up to this many shingles; larger partitions have a bin per shingle.
BINS = 256
#: Bytes of item text that are searched for at once; each block of items reads the documents anew.
BLOCK_BYTES = 16 << 20
_SCREEN = 1 << 22


@dataclass
class Partition:
    """Items of up to `most` shingles: their shingle sets, and their sketch minima as an index."""

    most: int
    bins: int
    sets: dict[int, np.ndarray] = field(default_factory=dict)
    minima: dict[int, list[int]] = field(default_factory=dict)
    screen: np.ndarray = field(default_factory=lambda: np.zeros(_SCREEN, bool))

    def sketch(self, hashes: np.ndarray) -> np.ndarray:
        """The least hash of each bin that has one."""
        spread = np.sort(mix(hashes))
        _, first = np.unique(spread % np.uint64(self.bins), return_index=True)
        return spread[first]

    def add(self, item: int, hashes: np.ndarray) -> None:
        self.sets[item] = hashes
        least = self.sketch(hashes)
        self.screen[least % np.uint64(_SCREEN)] = True
        for value in least.tolist():
            self.minima.setdefault(value, []).append(item)

    def search(self, hashes: np.ndarray, threshold: float, found: dict[int, float]) -> None:
        """Search one document, given the hashes of its shingles in order."""
        seeds = np.flatnonzero(self.screen[mix(hashes) % np.uint64(_SCREEN)])
        half = np.unique(seeds // self.most)
        last = max(0, -(-len(hashes) // self.most) - 2)
        for window in np.unique(np.clip(np.concatenate([half - 1, half]), 0, last)).tolist():
            inside = np.unique(hashes[window * self.most : (window + 2) * self.most])
            candidates = {item for value in self.sketch(inside).tolist() for item in self.minima.get(value, ())}
            for item in candidates:
                own = self.sets[item]
                share = np.isin(own, inside, assume_unique=True).sum() / len(own)
                if share >= threshold:
                    found[item] = max(found.get(item, 0.0), float(share))


def partitions(texts: pa.Array) -> list[Partition]:
    """Index items by size.  Items of fewer than five words have no shingle and are never found."""
    out: dict[int, Partition] = {}
    for block in blocks(texts):
        words = split(block, PUNCTUATION)
        hashes, at = shingles(words, SHINGLE)
        for i, part in enumerate(np.split(hashes, np.searchsorted(at, words.first[1:-1]))):
            if len(part):
                most = max(8, 1 << int(len(part) - 1).bit_length())
                out.setdefault(most, Partition(most, max(BINS, most))).add(block.first + i, np.unique(part))
    return list(out.values())


def _item_blocks(items: DataFrame, size: int) -> Iterator[tuple[list, list[str]]]:
    ids, texts, held = [], [], 0
    for row in items.toLocalIterator(prefetchPartitions=True):
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1])
        if held >= size:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def _searcher(shared: Broadcast, kind: T.DataType, threshold: float) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to the items found in each."""

    def search(column: pa.Array) -> pa.Array:
        ids, parts = shared.value
        sizes, which, shares = [0], [], []
        for block in blocks(column):
            words = split(block, PUNCTUATION)
            hashes, at = shingles(words, SHINGLE)
            ends = np.searchsorted(at, words.first)
            for i in range(len(block)):
                hits: dict[int, float] = {}
                for part in parts:
                    part.search(hashes[ends[i] : ends[i + 1]], threshold, hits)
                which += [ids[k] for k in sorted(hits)]
                shares += [hits[k] for k in sorted(hits)]
                sizes.append(len(which))
        values = pa.StructArray.from_arrays([pa.array(which, to_arrow_type(kind)), pa.array(shares, pa.float64())], ["item_id", "containment"])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), values)

    return search


def with_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, name: str = "leaks", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add column `name`: the items found in each text, as an array of (item_id, containment).

    `items` has item_id and text.  Case and punctuation don't count.  NULL and empty
    texts hold nothing.  Items reach the executors in blocks of bounded size.
    """
    kind = items.schema["item_id"].dataType
    result = T.ArrayType(T.StructType([T.StructField("item_id", kind), T.StructField("containment", T.DoubleType())]))
    lowered = items.select("item_id", F.lower("text")).where(F.col("text").isNotNull())
    found = F.array().cast(result)
    for ids, texts in _item_blocks(lowered.toDF("item_id", "text"), block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast((ids, partitions(pa.array(texts, pa.string()))))

        found = F.concat(found, F.arrow_udf(_searcher(shared, kind, threshold), result)(F.lower(F.coalesce(F.col(text), F.lit("")))))
    return docs.withColumn(name, found)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with the share of the item's shingles found."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    return with_leaks(documents, items).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
