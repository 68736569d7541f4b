"""Remove byte strings that occur earlier in the corpus, by sorting suffixes bucket by bucket.

Only suffixes that can repeat are sorted.  Each 100-byte string belongs to the bucket
of the anchor in it, so equal strings meet in one bucket, at equal distance from their
anchor.  Every 16th position, counted from the anchor, is a sample position.  The
ranks of the 84 bytes that follow the samples are computed first; two strings then
compare by the rank at their first sample and the 16 bytes around it.  Counting from
the anchor, equal strings always meet the same sample, so one residue covers all
differences.  A task holds one batch of a bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.anchors import by_key, repeated_keys, window_minima
from skyframe.llm.storage import given_ids, unique_ids, written
from skyframe.llm.words import Block, power_tables, blocks, mix

LENGTH = 100
GRAM = 32
PERIOD = 16
_RANKED = LENGTH - PERIOD
#: Longer texts are cut into pieces of this many bytes, which overlap by one string less a byte.
PIECE = 1 << 17


def _rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the `size` bytes from each position on."""
    power, inverse = power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    n = len(data) - size + 1
    return mix((total[size:] - total[:n]) * inverse[:n])


def anchored_runs(block: Block) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with a common anchor: owner, anchor hash, first start, number, anchor's distance."""
    out = [[np.zeros(0, np.int64)] * 5]
    for low in range(0, max(1, len(block.data) - LENGTH + 1), PIECE):
        data = block.data[low : low + PIECE + LENGTH - 1]
        if len(data) < LENGTH:
            break
        grams = _rolling(data, GRAM)
        anchor = window_minima(grams, LENGTH - GRAM + 1)
        start = np.arange(len(anchor))
        owner = np.searchsorted(block.offsets, start + low, "right") - 1
        whole = start + low + LENGTH <= block.offsets[owner + 1]
        start, anchor, owner = start[whole], anchor[whole], owner[whole]
        if len(start):
            first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
            number = np.diff(np.append(first, len(start)))
            o, s, a = owner[first], start[first], anchor[first]
            out.append([o, grams[a].view(np.int64), s + low - block.offsets[o], number, a - s])
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1), PIECE):
            owner, key, start, number, distance = anchored_runs(block)
            ids = batch.column(0).take(pa.array(owner + block.first))
            yield pa.RecordBatch.from_arrays([pa.array(key), ids, pa.array((start << 14) | (number << 7) | distance)], ["key", "doc_id", "place"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each repeated run, the bytes that its strings cover."""
    for batch in batches:
        lists = batch.column(2)
        where = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        runs = lists.flatten()
        key, place = runs.field(0), np.asarray(runs.field(1))
        for block in blocks(batch.column(1)):
            low, high = where[block.first], where[block.first + len(block)]
            owner = np.repeat(np.arange(len(block)), np.diff(where[block.first : block.first + len(block) + 1]))
            own = place[low:high]
            begin = block.offsets[owner] + (own >> 14)
            size = ((own >> 7) & 127) + LENGTH - 1
            ends = np.cumsum(size)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - size), size)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            content = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(offsets), pa.py_buffer(block.data[at].tobytes())])
            ids = batch.column(0).take(pa.array(owner + block.first))
            yield pa.RecordBatch.from_arrays([key.slice(low, high - low), ids, pa.array(own), content], ["key", "doc_id", "place", "content"])


def later_strings(data: np.ndarray, start: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which of the strings at `start` equal one listed before, given the position of each one's anchor."""
    head = (anchor - start) % PERIOD
    sample = start + head
    samples, which = np.unique(sample, return_inverse=True)
    text = np.lib.stride_tricks.sliding_window_view(data, _RANKED)[samples]
    _, rank = np.unique(np.ascontiguousarray(text).view(f"S{_RANKED}").ravel(), return_inverse=True)
    step = np.arange(PERIOD)
    around = start[:, None] + step + np.where(step >= head[:, None], _RANKED, 0)
    rest = np.ascontiguousarray(data[around]).view(np.uint64)
    first = rank[which] * PERIOD + head
    order = np.lexsort((rest[:, 1], rest[:, 0], first))
    same = (first[order[1:]] == first[order[:-1]]) & (rest[order[1:]] == rest[order[:-1]]).all(axis=1)
    later = np.zeros(len(start), bool)
    later[order[1:][same]] = True
    return later


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of strings that occur earlier.  Rows come by anchor, then document and place.

    For a bucket that goes on in the next batch, the hashes of its distinct strings are kept.
    """
    open_key, seen = None, np.zeros(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        key, place = np.asarray(batch.column(0)), np.asarray(batch.column(2))
        _, where, raw = batch.column(3).buffers()
        base = np.frombuffer(where, np.int32)[batch.column(3).offset :][: len(key)].astype(np.int64)
        data = np.frombuffer(raw, np.uint8)
        number, distance = (place >> 7) & 127, place & 127
        run = np.repeat(np.arange(len(key)), number)
        step = np.arange(len(run)) - np.repeat(np.cumsum(number) - number, number)
        start = base[run] + step
        later = later_strings(data, start, (base + distance)[run])
        hashes = _rolling(data, LENGTH)[start]
        if open_key is not None and key[0] == open_key:
            again = key[run] == open_key
            later[again] |= np.isin(hashes[again], seen)
        if key[-1] != open_key:
            open_key, seen = key[-1], np.zeros(0, np.uint64)
        seen = np.union1d(seen, hashes[(key[run] == open_key) & ~later])

        flagged = np.flatnonzero(later)
        breaks = np.concatenate([[True], (np.diff(flagged) > 1) | (np.diff(run[flagged]) > 0)]) if len(flagged) else np.zeros(0, bool)
        first = np.flatnonzero(breaks)
        last = np.append(first[1:], len(flagged)) - 1 if len(first) else first
        rows = run[flagged[first]]
        begin = (place[rows] >> 14) + step[flagged[first]]
        end = (place[rows] >> 14) + step[flagged[last]] + LENGTH
        yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(rows)), pa.array(begin), pa.array(end)], ["doc_id", "begin", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans (doc_id, begin, end) of `docs` (doc_id, text) that hold a 100-byte string found earlier.

    Earlier means in a document of smaller doc_id, or further ahead in the same one.
    Spans may overlap.  NULL counts as empty.  doc_id must be a unique integer.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    runs = by_key(texts.mapInArrow(_anchors, "key long, doc_id long, place long"))
    again = written(runs.mapInArrow(repeated_keys, runs.schema), "anchors")
    by_text = again.groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("runs"))
    contexts = texts.join(by_text, "doc_id").mapInArrow(_contexts, "key long, doc_id long, place long, content binary")
    return written(by_key(contexts, "doc_id", "place").mapInArrow(_repeats, "doc_id long, begin long, end long"), "repeats")


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(2)
        rows = []
        for block in blocks(batch.column(1)):
            for i in range(len(block)):
                data = block.data[block.offsets[i] : block.offsets[i + 1]]
                own = spans[block.first + i].values
                removed = runs = 0
                if own is not None and len(own):
                    edge = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edge, np.asarray(own.field(0)), 1)
                    np.add.at(edge, np.asarray(own.field(1)), -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    removed = int(gone.sum())
                    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    data = data[~gone]
                rows.append((int(block.offsets[i + 1] - block.offsets[i]), removed, runs, data.tobytes()))
        sizes, removed, runs, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
        columns = [pa.array(x, pa.int64()) for x in (sizes, removed, runs)] + [pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document's remaining bytes: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (binary).

    Rows that repeat a doc_id are documents of their own, one after the other; those
    without one come last.
    """
    texts, ids = unique_ids(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return given_ids(texts.join(spans, "doc_id", "left").mapInArrow(_keep_rest, schema), ids, "doc_id")


def document_remains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, what was removed as repeated, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
