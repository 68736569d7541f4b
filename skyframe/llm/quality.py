"""Quality scores from a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.storage import written
from skyframe.llm.words import SPACES, blocks, byte_set, shingles, split

STATISTICS = (
    "words", "mean_word", "upper", "digits", "marks", "symbols", "other_bytes",
    "repeated_next", "repeated_words", "repeated_triples", "lines", "repeated_lines",
)
_UPPER = byte_set(bytes(range(65, 91)))
_DIGIT = byte_set(b"0123456789")
_MARK = byte_set(b".,;:!?'\"()-")
_SYMBOL = byte_set(b"#*$%&|<>!@^~=+_{}[]\\/`")
_OTHER = np.arange(256) >= 128


def _repeats(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Per text, how many of its hashes equal an earlier one of its own."""
    keys = hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]]) + 1
    return np.bincount(owner[order[same]], minlength=texts)


def statistics(column: pa.Array) -> np.ndarray:
    """A row of transformed statistics per text: logs of sizes, square roots of shares.  Empty texts give zeros."""
    rows = []
    for block in blocks(column):
        n = len(block)
        words, lines = split(block, SPACES), split(block, b"\n")
        owner, count = words.owners(), np.maximum(words.counts, 1)
        size = np.maximum(np.diff(block.offsets), 1)

        def share(table: np.ndarray, block=block, size=size) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(table[block.data])])[block.offsets]
            return np.diff(total) / size

        follows = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
        triples, at = shingles(words, 3)
        letters = np.bincount(owner, weights=words.ends - words.starts, minlength=n)
        shares = [
            share(_UPPER), share(_DIGIT), share(_MARK), share(_SYMBOL), share(_OTHER),
            np.bincount(owner[follows], minlength=n) / count,
            _repeats(owner, words.hashes, n) / count,
            _repeats(owner[at], triples, n) / count,
            lines.counts / count,
            _repeats(lines.owners(), lines.hashes, n) / np.maximum(lines.counts, 1),
        ]
        rows.append(np.column_stack([np.log1p(words.counts), np.log1p(letters / count), *[np.sqrt(x) for x in shares]]))
    return np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add column `name`: the statistics of the text, in the order of ``STATISTICS``."""

    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        values = statistics(column)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))

    return docs.withColumn(name, measure(F.coalesce(F.col(text), F.lit(""))))


@dataclass
class Discriminant:
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and the density's constant with the log prior."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1, from the difference of the log densities."""
        logs = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def moments(examples: DataFrame) -> dict[int, np.ndarray]:
    """Per label, the sum of (1, x)(1, x)' over all rows of `examples` (label, statistics); one small matrix per task moves."""
    d = len(STATISTICS) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, d, d))
        for batch in batches:
            x = np.asarray(batch.column(1).flatten()).reshape(-1, d - 1)
            x = np.column_stack([np.ones(len(x)), x])
            label = np.asarray(batch.column(0))
            for k in (0, 1):
                sums[k] += x[label == k].T @ x[label == k]
        k, i = np.divmod(np.arange(sums.size, dtype=np.int32), d * d)
        yield pa.RecordBatch.from_pydict({"label": k, "cell": i, "value": sums.ravel()})

    parts = examples.select(F.col("label").cast("int"), "statistics").mapInArrow(add, "label int, cell int, value double")
    out = {k: np.zeros(d * d) for k in (0, 1)}
    for r in parts.groupBy("label", "cell").agg(F.sum("value").alias("value")).collect():
        out[r["label"]][r["cell"]] = r["value"]
    return {k: v.reshape(d, d) for k, v in out.items()}


def fit(examples: DataFrame, pooled: float = 0.1, spherical: float = 0.01) -> Discriminant:
    """Fit from all rows of `examples` (label 0 or 1, statistics).

    Each class covariance is shrunk towards the pooled one and a little towards a
    multiple of the identity, so it stays invertible for few or equal rows.  A class
    without rows takes the other's place in density and differs by its prior alone.
    """
    sums = moments(examples.where("label in (0, 1)"))
    counts = [sums[k][0, 0] for k in (0, 1)]
    means = [sums[k][0, 1:] / max(counts[k], 1) for k in (0, 1)]
    scatter = [sums[k][1:, 1:] - counts[k] * np.outer(means[k], means[k]) for k in (0, 1)]
    common = (scatter[0] + scatter[1]) / max(sum(counts), 1)
    d = len(STATISTICS)
    factors, constants = [], []
    for k in (0, 1):
        own = scatter[k] / counts[k] if counts[k] else common
        if not counts[k]:
            means[k] = means[1 - k]
        cov = (1 - pooled - spherical) * own + pooled * common
        cov += (spherical * np.trace(common) / d + 1e-6) * np.eye(d)
        lower = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(lower))
        constants.append(float(np.log((counts[k] + 1) / (sum(counts) + 2)) - np.log(np.diag(lower)).sum()))
    return Discriminant(means, factors, constants)


def with_score(measured: DataFrame, model: Discriminant, name: str = "score") -> DataFrame:
    """Add column `name`: the probability that a row with these `statistics` has label 1."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(np.asarray(column.flatten()).reshape(-1, len(STATISTICS))))

    return measured.withColumn(name, score("statistics"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels; held_out marks the others and rows without doc_id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    measured = written(with_statistics(documents).select("doc_id", "statistics"), "statistics")
    model = fit(measured.where(~held_out).join(labels, "doc_id"))
    return with_score(measured, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
