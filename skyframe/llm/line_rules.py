"""Quality rules: statistics of single texts, and lines that many documents of a host share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.storage import given_ids, unique_ids, written
from skyframe.llm.words import SPACES, blocks, byte_set, mix, shingles, split

_SYMBOL = byte_set(b"#*$%&|<>")
_SPACE = byte_set(SPACES)
WINDOW = 8
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _later_equal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose key occurs twice or more, and those whose key occurs earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = order[1:][same]
    return np.union1d(later, order[:-1][same]), later


def _of_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_counts(column: pa.Array) -> pa.Array:
    """Words, their code points, symbols, repeated lines with a word, and words in repeated windows of eight."""
    out = []
    for block in blocks(column):
        n = len(block)
        words, lines = split(block, SPACES), split(block, b"\n")
        filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        line_owner = lines.owners()[filled]
        _, later = _later_equal(_of_text(lines.hashes[filled], line_owner))
        runs, at = shingles(words, WINDOW)
        owner = words.owners()
        repeated, _ = _later_equal(_of_text(runs, owner[at]))
        cover = np.zeros(len(owner) + 1, np.int64)
        np.add.at(cover, at[repeated], 1)
        np.add.at(cover, at[repeated] + WINDOW, -1)

        def per_text(flags: np.ndarray, block=block) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])

        out.append(
            [
                words.counts,
                per_text(~_SPACE[block.data] & ((block.data & 0xC0) != 0x80)),
                per_text(_SYMBOL[block.data]),
                np.bincount(line_owner[later], minlength=n),
                np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=n),
            ]
        )
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * len(_FIELDS)
    return pa.StructArray.from_arrays([pa.array(x) for x in columns], list(_FIELDS))


def normalised_lines(text: Column) -> Column:
    """Every line in lower case, with digits as 0 and single spaces; lines without a word are empty."""
    folded = F.regexp_replace(F.regexp_replace(F.lower(text), r"[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]+", " ")
    return F.transform(F.split(folded, "\n"), F.trim)


def without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Each text without its lines at the given places, and the number of words in those."""
    left, words = [], []
    for text, dropped in zip(texts.to_pylist(), places.to_pylist(), strict=True):
        gone = 0
        if dropped:
            lines = text.split("\n")
            for k in dropped:
                gone += len(lines[k].encode().split())
                lines[k] = None
            text = "\n".join(line for line in lines if line is not None)
        left.append(text)
        words.append(gone)
    return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(words, pa.int64())], ["text", "words"])


def without_common_lines(docs: DataFrame, host: str, share: float = 0.02, least: int = 10) -> DataFrame:
    """Add `text_left`, the text without the lines that are common on its host, the others as they were, and `words_gone`.

    A line is common if at least `least` documents of the host and over `share` of them
    have it; case, digits and the width of spaces don't count.  Copies of one text count
    as one document here, as they are a matter for deduplication.  NULL hosts form one
    host.  doc_id must be unique.
    """
    text = F.coalesce("text", F.lit(""))
    hosted = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64(text).alias("body"), F.posexplode(normalised_lines(text)).alias("place", "line"))
    rows = written(hosted.where("line <> ''").withColumn("line", F.xxhash64("line")), "lines")
    first = rows.groupBy("host", "body").agg(F.min("doc_id").alias("doc_id"))
    sizes = first.groupBy("host").agg(F.count("*").alias("documents"))
    common = (
        rows.groupBy("host", "line", "body").agg(F.lit(1).alias("one")).groupBy("host", "line").agg(F.count("*").alias("n"))
        .where(F.col("n") >= least)
        .join(sizes, "host")
        .where(F.col("n") > share * F.col("documents"))
        .select("host", "line")
    )
    places = rows.join(common, ["host", "line"]).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    left = F.arrow_udf(without_lines, "struct<text:string,words:bigint>")("text", "places")
    return docs.join(places, "doc_id", "left").withColumn("_left", left).select(*docs.columns, F.col("_left.text").alias("text_left"), F.col("_left.words").alias("words_gone"))


def document_rules(spark: SparkSession, data_dir: str, least_left: float = 0.5) -> DataFrame:
    """Counts, verdict and text without common lines for every document; one that loses over half of its words with them is not kept.

    Rows that repeat a doc_id or have none are judged each by itself.
    """
    documents, ids = unique_ids(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"))
    count = F.arrow_udf(text_counts, "struct<" + ",".join(f"{x}:bigint" for x in _FIELDS) + ">")
    counted = without_common_lines(documents, "source").withColumn("c", count(F.coalesce("text", F.lit("")))).select("doc_id", "c.*", "text_left", "words_gone")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    words_left = F.col("n_words") - F.col("words_gone")
    depleted = words_left < least_left * F.col("n_words")
    verdicts = counted.select("doc_id", *_FIELDS, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), words_left.alias("n_words_left"), "text_left")
    return given_ids(verdicts, ids, "doc_id")
