"""Embedding whitening: directions in which vectors vary independently, each scaled to variance 1.

Every task reduces its centred rows to a triangle R with the same products R'R, block by
block; few triangles at a time are put together and reduced again, until one is left.
Its singular values and right vectors give the variances and directions.  Rows never
leave their tasks, and nothing is squared before the triangle is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.bidiagonal import right_vectors
from skyframe.llm.storage import written

COMPONENTS = 16
#: Rows reduced at once in a task, and triangles put together in one.
ROWS, TRIANGLES = 4096, 16
#: Grid that entries are rounded down to, and what keeps them positive.
STEPS, OFFSET = 64, 1_000_000
#: Entries beyond this count as this; larger ones leave no room for sums.
LARGEST = float(1 << 40)


def grid_vector(vector: Column) -> Column:
    """Entries rounded down to a grid of whole numbers; NULL if the vector or an entry is NULL, infinite or not a number."""
    doubles = vector.cast("array<double>")
    bad = F.exists(doubles, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(doubles, lambda c: F.floor(F.greatest(F.least(c, F.lit(LARGEST)), F.lit(-LARGEST)) * STEPS) + OFFSET)
    return F.when(~bad, whole)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


@dataclass
class Centre:
    """Exact mean of `n` vectors: sums = n * low + rest, with rest below n."""

    n: int
    low: np.ndarray
    rest: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.low) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum over dimensions of (n x - sum)^2, exact; NULL where it doesn't fit 64 bits."""
        rough = ((self.n * self.centred(x)) ** 2).sum(axis=1)
        exact = ((self.n * (x - self.low) - self.rest) ** 2).sum(axis=1)
        return pa.array(exact, mask=rough > 9.2e18)


def centre(fit: DataFrame) -> Centre:
    """Mean of `fit` (x); the driver gets one sum per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column(0)).sum(axis=0)
                total, n = own if total is None else total + own, n + batch.num_rows
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array([n] * len(total))], ["dimension", "total", "n"])

    parts = fit.select("x").mapInArrow(add, "dimension long, total long, n long")
    sums = parts.groupBy("dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).orderBy("dimension").collect()
    n = sums[0]["n"] if sums else 0
    both = [divmod(int(r["total"]), n) for r in sums]
    return Centre(n, np.array([b[0] for b in both], np.int64), np.array([b[1] for b in both], np.int64))


def _reduce(batches: Iterator[pa.RecordBatch], middle: Centre | None = None) -> Iterator[pa.RecordBatch]:
    """Rows of the triangle of all rows, which are centred first if `middle` is given."""
    triangle = None
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS):
            rows = _matrix(batch.column(0).slice(low, ROWS))
            rows = middle.centred(rows) if middle else rows
            triangle = np.linalg.qr(rows if triangle is None else np.vstack([triangle, rows]), mode="r")
    if triangle is not None:
        offsets = np.arange(len(triangle) + 1, dtype=np.int32) * triangle.shape[1]
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(triangle.ravel()))], ["x"])


def triangle(fit: DataFrame, middle: Centre) -> np.ndarray:
    """Square R with R'R equal to that of all centred rows of `fit`."""
    size = len(middle.low)
    rows = written(fit.select("x").mapInArrow(partial(_reduce, middle=middle), "x array<double>"), "triangles")
    while (n := rows.count()) > TRIANGLES * size:
        rows = written(rows.repartition(-(-n // (TRIANGLES * size))).mapInArrow(_reduce, rows.schema), "triangles")
    last = np.array([r["x"] for r in rows.collect()]).reshape(-1, size)
    return np.linalg.qr(np.vstack([last, np.zeros((size, size))]), mode="r")


@dataclass
class Whitening:
    """Mean, the components' directions over their standard deviations, and each one's share of the variance."""

    middle: Centre
    matrix: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.middle.centred(x) @ self.matrix


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from the rows of `fit` (x: whole numbers, equally many in each row)."""
    middle = centre(fit)
    if not middle.n:
        return Whitening(middle, np.zeros((0, 0)), np.zeros(0))
    values, vectors = right_vectors(triangle(fit, middle), components)
    own = values[: vectors.shape[1]]
    return Whitening(middle, vectors / np.sqrt(own / middle.n), own / values.sum() if len(own) else own)


def identity_error(fit: DataFrame, model: Whitening) -> float | None:
    """Largest entry, in size, of the whitened rows' covariance minus the identity; None without components."""
    k = model.matrix.shape[1] if model.matrix.size else 0
    if not k:
        return None

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            if batch.num_rows:
                white = model.apply(_matrix(batch.column(0)))
                total += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    parts = fit.select("x").mapInArrow(products, "place long, total double")
    sums = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    total = np.array([r["total"] for r in sums]).reshape(k + 1, k) / model.middle.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whiten(rows: DataFrame, model: Whitening, vector: str = "x", name: str = "white") -> DataFrame:
    """Add column `name` to `rows`: deviation, and the whitened components."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<deviation:long,components:array<double>>")
    def project(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        white = shared.value.apply(x)
        offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))
        return pa.StructArray.from_arrays([shared.value.middle.deviation(x), lists], ["deviation", "components"])

    return rows.withColumn(name, project(vector))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each embedding and component: its whitened value, with the quality of the whole whitening.

    Embeddings that are NULL, or hold NULL or non-finite entries, are left out.  The
    directions are learned from each distinct vector once.  Shorter vectors count as
    ending in zeros.  A component without variance has NULL for whitened, and an
    explained share of 0, or NULL if nothing varies at all.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    rows = embeddings.select("vec_id", grid_vector(F.col("embedding")).alias("x")).where("x is not null")
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(size) - F.size("x")))
    rows = rows.select("vec_id", padded.alias("x"))
    fit = written(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit)
    k = min(COMPONENTS, size)
    shares = [float(s) for s in model.explained] + [0.0 if len(model.explained) else None] * (k - len(model.explained))
    each = F.explode(F.sequence(F.lit(1), F.lit(k))) if k else F.explode(F.array().cast("array<int>"))
    return whiten(rows, model).select("vec_id", "white", each.alias("component")).select(
        "vec_id",
        "component",
        F.lit(model.middle.n).cast("long").alias("n"),
        "white.deviation",
        F.get("white.components", F.col("component") - 1).alias("whitened"),
        F.get(F.lit(shares).cast("array<double>"), F.col("component") - 1).alias("explained"),
        F.lit(identity_error(fit, model)).cast("double").alias("identity_error"),
    )
