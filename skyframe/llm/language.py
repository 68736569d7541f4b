"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.words import Block, blocks

BUCKETS = 1 << 15
UNKNOWN = "und"
#: Languages counted side by side in a task before their counts are passed on.
OPEN_LANGUAGES = 32


def clean(text: Column) -> Column:
    """Lower-case text with valid UTF-8; NULL becomes empty."""
    return F.coalesce(F.lower(F.make_valid_utf8(text)), F.lit(""))


def gram_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 1-, 2- and 3-grams that begin at each character, and where each text's characters begin.

    A gram that would run past its text's end falls in the extra bucket ``BUCKETS``.
    """
    codes = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
    grams = np.full((3, len(codes)), BUCKETS, np.int32)
    ends = characters[1:][np.diff(characters) > 0]
    h = np.zeros(len(codes), np.uint32)
    for n in range(3):
        h = h[: len(codes) - n] * np.uint32(0x9E3779B1) + (codes[n:] + np.uint32(n + 1)) * np.uint32(0x85EBCA6B)
        grams[n, : len(h)] = (h ^ (h >> np.uint32(15))) * np.uint32(0xC2B2AE35) >> np.uint32(17)
        for back in range(1, n + 1):
            grams[n, ends[ends >= back] - back] = BUCKETS
    return grams, characters


def gram_counts(labelled: DataFrame) -> DataFrame:
    """Counts (lang, bucket, n) over all rows of `labelled` (lang, text), added up in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, n in counts.items():
                at = np.flatnonzero(n[:BUCKETS])
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(at), pa.string()), "bucket": at.astype(np.int32), "n": n[at]})
            counts.clear()

        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for block in blocks(batch.column(1)):
                grams, begins = gram_buckets(block)
                own = langs[block.first : block.first + len(block)]
                for lang in set(own):
                    if lang not in counts and len(counts) >= OPEN_LANGUAGES:
                        yield from flush()
                    mask = np.repeat(own == lang, np.diff(begins))
                    total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    total += np.bincount(grams[:, mask].ravel(), minlength=BUCKETS + 1)
        yield from flush()

    parts = labelled.select("lang", clean(F.col("text")).alias("text")).mapInArrow(count, "lang string, bucket int, n long")
    return parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Log-probabilities by bucket and language; the last row, for no gram, is 0."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def fit(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the rows of `labelled` whose lang is not NULL.

    The driver gets at most ``BUCKETS`` counts per language.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    counts = np.zeros((BUCKETS, len(languages)))
    table = gram_counts(labelled).toArrow()
    column = np.searchsorted(languages, table["lang"].to_pylist()) if len(table) else np.zeros(0, int)
    counts[table["bucket"].to_numpy(), column] = table["n"].to_numpy()
    counts += smoothing
    weights = np.vstack([np.log(counts / counts.sum(axis=0)), np.zeros(len(languages))]).astype(np.float32)
    return LanguageModel(languages, np.log([sizes[x] / sum(sizes.values()) for x in languages]), weights)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """Add column `name`: struct of lang and score, the language's share of the posterior (0 to 1).

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        m = shared.value
        best, score = [], []
        for block in blocks(column, 1 << 18):
            total = np.tile(m.prior, (len(block), 1))
            if len(block.data):
                grams, begins = gram_buckets(block)
                full = np.flatnonzero(np.diff(begins))
                for row in grams:
                    total[full] += np.add.reduceat(m.weights[row], begins[full], axis=0, dtype=np.float64)
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            best.append(total.argmax(axis=1))
            score.append(1.0 / odds.sum(axis=1))
        which = np.concatenate(best) if best else np.zeros(0, int)
        langs = pa.array(m.languages, pa.string()).take(pa.array(which))
        return pa.StructArray.from_arrays([langs, pa.array(np.concatenate(score) if score else np.zeros(0))], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn(name, unknown)
    return docs.withColumn(name, F.when(F.coalesce(F.col(text), F.lit("")).rlike(r"\p{L}"), predict(clean(F.col(text)))).otherwise(unknown))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them; held_out marks the others and rows without doc_id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(documents.where(~held_out).select("lang", "text"))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )
