"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

Improved consistent weighted sampling draws from each document's weighted shingles so
that two documents draw the same with a probability equal to their weighted Jaccard
similarity.  Bands of draws pick candidates, and the similarity itself, over all
shingles of both texts, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.components import components
from skyframe.llm.storage import given_ids, unique_ids, written
from skyframe.llm.words import PUNCTUATION, Block, blocks, mix, shingles, split

SHINGLE = 5
#: Document frequencies are counted per hash bucket, so their table has one size for every corpus.
FREQUENCY_BUCKETS = 1 << 16
#: Shingles in up to this share of the documents weigh the same.  It lies far above what the other
#: shingles of a bucket add, and above the share of most groups of copies, whose shingles should not weigh less for the group's size.
RARE = 0.2
#: These find 99.98 % of the pairs at a weighted similarity of 0.756, which is what 0.8 of all shingles come to where a third
#: of the documents are one group.
BANDS, ROWS = 22, 4
#: Bits of an outline.
OUTLINE = 2048
#: Members of a key that are compared with all others in the first round, and how many times more in each later one.
GROWTH = 16
_HASH_BITS = np.uint64(44)
_DRAW_BITS = 16


def shingle_counts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, 44-bit hash and number of each distinct shingle of each text, sorted by owner and hash.

    A text of fewer than five words has all of them as its only shingle.
    """
    words = split(block, PUNCTUATION)
    hashes, at = shingles(words, SHINGLE)
    owners = words.owners()[at]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            runs, first = shingles(words, size)
            hashes = np.append(hashes, runs[np.searchsorted(first, words.first[short])])
            owners = np.append(owners, short)
    keys = np.sort((owners.astype(np.uint64) << _HASH_BITS) | (hashes >> (np.uint64(64) - _HASH_BITS)))
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> _HASH_BITS).astype(np.int64), keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), counts


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by hash bucket, over all rows of `texts` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                _, hashes, _ = shingle_counts(block)
                total += np.bincount((hashes % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64), minlength=FREQUENCY_BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": at.astype(np.int32), "n": total[at]})

    counts = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    documents = texts.count()
    frequency = np.zeros(FREQUENCY_BUCKETS)
    frequency[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return np.log1p(1 / np.maximum(frequency / max(documents, 1), RARE)).astype(np.float32)


def _log_weights(hashes: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.log(counts * weights[(hashes % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)]).astype(np.float32)


@dataclass
class Draws:
    """Random draws shared by all tasks: r and log c from Gamma(2, 1), beta uniform, and a multiplier per sample."""

    r: np.ndarray
    log_c: np.ndarray
    beta: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def seeded(cls, seed: int = 20) -> Draws:
        pick = np.random.default_rng(seed)
        r, c = (pick.gamma(2.0, 1.0, 1 << _DRAW_BITS).astype(np.float32) for _ in range(2))
        beta = pick.random(1 << _DRAW_BITS, np.float32)
        return cls(r, np.log(c), beta, pick.integers(1, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1))

    def steps(self, log_w: np.ndarray | np.float32, at: np.ndarray | slice) -> np.ndarray:
        """The weight, rounded down on the draw's own grid."""
        return np.floor(log_w / self.r[at] + self.beta[at])

    def ranks(self, log_w: np.ndarray | np.float32, at: np.ndarray | slice) -> np.ndarray:
        """The draw's value as the top 20 bits of an integer of the same order; a shingle's hash fits below."""
        value = self.log_c[at] - self.r[at] * (self.steps(log_w, at) - self.beta[at] + 1)
        bits = value.astype(np.float32).view(np.uint32)
        ordered = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31)) >> np.uint32(12)
        return ordered.astype(np.uint64) << _HASH_BITS


def band_keys(block: Block, weights: np.ndarray, draws: Draws) -> tuple[np.ndarray, np.ndarray]:
    """The texts of the block that have a shingle, and a row of band keys for each.

    Most shingles are rare and occur once, so they share one weight, whose draws are
    computed once for the block.
    """
    owner, hashes, counts = shingle_counts(block)
    if not len(owner):
        return np.zeros(0, np.int64), np.zeros((0, BANDS), np.uint64)
    heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    texts = owner[heads].astype(np.uint64) << _HASH_BITS
    placed = (owner.astype(np.uint64) << _HASH_BITS) | hashes
    log_w = _log_weights(hashes, counts, weights)
    usual = np.log(np.float64(weights.max())).astype(np.float32)
    other = np.flatnonzero(log_w != usual)
    usual_ranks = draws.ranks(usual, slice(None))
    keys = np.zeros((len(heads), BANDS), np.uint64)
    for k, multiplier in enumerate(draws.multipliers):
        at = (hashes * multiplier) >> np.uint64(64 - _DRAW_BITS)
        drawn = usual_ranks[at]
        drawn[other] = draws.ranks(log_w[other], at[other])
        drawn |= hashes
        least = np.minimum.reduceat(drawn, heads) & ((np.uint64(1) << _HASH_BITS) - np.uint64(1))
        chosen = np.searchsorted(placed, texts | least)
        steps = draws.steps(log_w[chosen], at[chosen]).astype(np.int64).astype(np.uint64)
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + mix(least + steps * multiplier))
    return owner[heads], keys


def with_bands(docs: DataFrame, weights: Broadcast, name: str = "bands") -> DataFrame:
    """Add column `name`: the band keys of `text`; empty if it has no word."""
    shared = docs.sparkSession.sparkContext.broadcast(Draws.seeded())

    def keys(column: pa.Array) -> pa.Array:
        sizes, out = [], []
        for block in blocks(column, 1 << 19):
            at, bands = band_keys(block, weights.value, shared.value)
            size = np.zeros(len(block), np.int32)
            size[at] = BANDS
            sizes.append(size)
            out.append(bands.ravel().view(np.int64))
        offsets = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(out) if out else np.zeros(0, np.int64)))

    return docs.withColumn(name, F.arrow_udf(keys, "array<long>")("text"))


def weighted_jaccard(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Similarity of each pair of texts over their shingles; 0 if neither has one.

    The greater one of two: with TF-IDF weights, and with equal weights, so that a pair
    is as similar in a large group, whose common shingles weigh less, as in a small one.
    """
    out = []
    for block in blocks(left):
        other = next(blocks(right.slice(block.first, len(block)), 1 << 62))
        sides = []
        for side in (block, other):
            owner, hashes, counts = shingle_counts(side)
            w = np.exp(_log_weights(hashes, counts, weights)).astype(np.float64)
            sides.append(((owner.astype(np.uint64) << _HASH_BITS) | hashes, owner, (w, counts)))
        (a, owner, of_a), (b, owner_b, of_b) = sides
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        n = len(block)
        found = np.zeros(n)
        for wa, wb in zip(of_a, of_b, strict=True):
            both = np.bincount(owner[i], np.minimum(wa[i], wb[j]), n)
            either = np.bincount(owner, wa, n) + np.bincount(owner_b, wb, n) - both
            found = np.maximum(found, both / np.maximum(either, 1e-9))
        out.append(found)
    return np.concatenate(out) if out else np.zeros(0)


def _similar(pairs: DataFrame, docs: DataFrame, weights: Broadcast, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts reach the threshold."""

    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(weighted_jaccard(left, right, weights.value))

    texts = docs.select(F.col("doc_id").alias("id"), "text")
    joined = (
        pairs.join(texts, pairs["a"] == texts["id"]).select("a", "b", F.col("text").alias("left"))
        .join(texts, F.col("b") == F.col("id")).select("a", "b", "left", F.col("text").alias("right"))
    )
    return joined.where(F.arrow_udf(similarity, "double")("left", "right") >= threshold).select("a", "b")


def _with_centres(seats: DataFrame) -> DataFrame:
    """For seats (doc, key, class, rank): pairs (a, b) of each document and its key's first by rank, if their classes differ."""
    centres = (
        seats.groupBy("key")
        .agg(F.max(F.struct("rank", "doc", "class")).alias("c"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low <> high")
    )
    apart = seats.join(centres, "key").where(F.col("class") != F.col("c.class"))
    return apart.select(F.col("doc").alias("a"), F.col("c.doc").alias("b")).distinct()


def outlines(column: pa.Array, weights: np.ndarray) -> pa.StructArray:
    """For each text the number of its shingles, and a set of bits with one for each of them.

    Bits that may stand for a shingle of less than full weight stay empty.
    """
    full = weights.reshape(-1, OUTLINE).min(axis=0) == weights.max()
    numbers, bits = [np.zeros(0)], [np.zeros(0, np.int64)]
    for block in blocks(column):
        owner, hashes, counts = shingle_counts(block)
        numbers.append(np.bincount(owner, counts, len(block)))
        held = np.zeros((len(block), OUTLINE), bool)
        held[owner, (hashes % np.uint64(OUTLINE)).astype(np.int64)] = True
        bits.append(np.packbits(held & full, axis=1).view(np.int64).ravel())
    offsets = np.arange(len(column) + 1, dtype=np.int32) * (OUTLINE // 64)
    sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(bits)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(numbers)), sets], ["number", "bits"])


def greatest_similarity(left: Column, right: Column) -> Column:
    """What the similarity of two texts can't exceed, from their outlines.

    A bit that only one outline has stands for a shingle of full weight that only one text has.
    """
    differing = [F.bit_count(F.get(left["bits"], F.lit(k)).bitwiseXOR(F.get(right["bits"], F.lit(k)))) for k in range(OUTLINE // 64)]
    apart = reduce(add, differing)
    number = left["number"] + right["number"]
    return (number - apart) / (number + apart)


def _all_classes(seats: DataFrame, links: DataFrame, texts: DataFrame, weights: Broadcast, threshold: float) -> DataFrame:
    """Components of `links` and of those found by comparing all documents that share a key and are not yet in one class.

    In each round some members of every key are compared with all others of it and then
    leave it; the next round takes `GROWTH` times as many.  It ends when no key holds two
    classes.  Outlines rule out most pairs before their texts are read.
    """

    def outlined(column: pa.Array) -> pa.Array:
        return outlines(column, weights.value)

    classes, centres, known = components(links), GROWTH, None
    while True:
        seats = seats.join(classes, F.col("doc") == F.col("node"), "left").select("doc", "key", F.coalesce("component", "doc").alias("class"))
        mixed = seats.groupBy("key").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
        chosen = F.pmod(F.xxhash64("doc", "key"), F.col("n")) < centres
        seats = written(seats.join(mixed, "key").select("doc", "key", "class", chosen.alias("centre")), "mixed")
        if seats.isEmpty():
            return classes
        if known is None:
            held = texts.join(seats.select(F.col("doc").alias("doc_id")).distinct(), "doc_id")
            outline = F.arrow_udf(outlined, "struct<number:double,bits:array<long>>")("text")
            known = written(held.select(F.col("doc_id").alias("doc"), outline.alias("outline")), "outlines")
        members = seats.join(known, "doc")
        others = members.where("centre").select("key", F.col("doc").alias("other"), F.col("class").alias("other_class"), F.col("outline").alias("other_outline"))
        pairs = members.join(others, "key").where((F.col("class") != F.col("other_class")) & (~F.col("centre") | (F.col("doc") < F.col("other"))))
        pairs = pairs.where(greatest_similarity(F.col("outline"), F.col("other_outline")) >= threshold - 1e-4)
        pairs = pairs.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()
        found = written(_similar(pairs, texts, weights, threshold), "similar")
        if not found.isEmpty():
            classes = components(found.union(classes))
        seats = seats.where("not centre").select("doc", "key")
        centres *= GROWTH


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of every document (doc_id, text): doc_id, class_id, the least doc_id of its class.

    Classes join documents through chains of pairs at or above the threshold.  Copies
    of a text share a class and are compared once.  NULL counts as empty; texts without
    words have copies only, and those of fewer than five words are alike if all words are.
    Rows that repeat a doc_id or have none are documents of their own; a class of rows
    without doc_id has a NULL class_id.

    Documents that share a band are first compared with one of them: the one with the
    most company in all its bands, which is the least edited of a group.  Those that
    stay in another class than their company are then compared with all of it, so
    documents that share a band end in one class or have been compared.
    """
    docs, ids = unique_ids(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    lowered = docs.select("doc_id", F.lower("text").alias("text"), F.sha2("text", 256).alias("body"))
    weights = docs.sparkSession.sparkContext.broadcast(shingle_weights(lowered.select("text")))
    signed = written(with_bands(lowered, weights).select("doc_id", "body", "bands"), "bands")
    first = signed.groupBy("body").agg(F.min(F.struct("doc_id", "bands")).alias("f"))
    members = first.select(F.col("f.doc_id").alias("doc"), F.posexplode("f.bands").alias("band", "hash"))
    members = members.select("doc", F.xxhash64("band", "hash").alias("key"))
    crowds = members.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1")
    seats = written(members.join(crowds, "key"), "seats")
    company = written(seats.groupBy("doc").agg(F.sum("crowd").alias("rank")), "company")
    texts = written(lowered.select("doc_id", "text").join(company.select(F.col("doc").alias("doc_id")), "doc_id"), "candidates")

    ranked = seats.select("doc", "key", F.col("doc").alias("class")).join(company, "doc")
    links = _similar(_with_centres(ranked), texts, weights, threshold)
    classes = _all_classes(seats.select("doc", "key"), links, texts, weights, threshold)

    final = first.select("body", F.col("f.doc_id").alias("doc")).join(classes, F.col("doc") == F.col("node"), "left")
    found = signed.select("doc_id", "body").join(final.select("body", F.coalesce("component", "doc").alias("class_id")), "body")
    return given_ids(found.select("doc_id", "class_id"), ids, "doc_id", "class_id")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its near-duplicate class, and whether it stands for that class, which one row of each does."""
    documents, ids = unique_ids(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    classes = duplicate_classes(documents)
    return given_ids(classes.withColumn("kept", F.col("doc_id") == F.col("class_id")), ids, "doc_id", "class_id")
