"""Whitening against numpy's own decompositions, on random, repeated and degenerate vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from skyframe.llm.bidiagonal import right_vectors
from skyframe.llm.whitening import whitened_embeddings

RANDOM = np.random.default_rng(3)


def orthogonal(n: int) -> np.ndarray:
    return np.linalg.qr(RANDOM.normal(size=(n, n)))[0]


MATRICES = {
    "one entry": np.array([[3.0]]),
    "random": RANDOM.normal(size=(40, 40)),
    "identity": np.eye(12),
    "zero": np.zeros((4, 4)),
    "repeated diagonal": np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]),
    "repeated, turned": orthogonal(30) @ np.diag([5.0] * 10 + [4.0] * 10 + [1.0] * 10) @ orthogonal(30),
    "low rank": np.vstack([RANDOM.normal(size=(6, 20)), np.zeros((14, 20))]),
    "graded": np.diag(10.0 ** -np.arange(12)) @ orthogonal(12),
}


@pytest.mark.parametrize("name", MATRICES)
def test_right_vectors(name):
    a = MATRICES[name]
    values, vectors = right_vectors(a, 16)
    assert np.allclose(np.sqrt(values), np.linalg.svd(a, compute_uv=False), atol=1e-13 * max(1.0, np.abs(a).max()))
    k = vectors.shape[1]
    assert k == min(16, np.linalg.matrix_rank(a, tol=1e-13))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-11)
    assert np.allclose(a.T @ (a @ vectors), vectors * values[:k], atol=1e-12 * max(values[0], 1.0))


def save(spark, folder, vectors) -> str:
    rows = [(i, v, i % 3, "x") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int, x string").repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_whitened_embeddings(spark, tmp_path):
    made = (RANDOM.normal(size=(900, 24)) @ np.diag(np.linspace(0.3, 3, 24))).astype(np.float32)
    odd = [None, [None] + [0.0] * 23, [math.nan] * 24, [math.inf] + [0.0] * 23, [0.5], []]
    vectors = made.tolist() + made[:300].tolist() + odd
    got = whitened_embeddings(spark, save(spark, tmp_path, vectors)).collect()

    kept = {i: v + [0.0] * (24 - len(v)) for i, v in enumerate(vectors) if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in kept.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(got) == 16 * len(kept) and {r["component"] for r in got} == set(range(1, 17))
    turned = {}
    for r in got:
        own, c = np.array(x[r["vec_id"]]), r["component"] - 1
        want = (own - sums / n) @ directions[:, c] / math.sqrt(values[c])
        turned.setdefault(c, math.copysign(1.0, want * r["whitened"]))
        assert r["whitened"] == pytest.approx(turned[c] * want, abs=1e-8)
        assert (r["n"], r["deviation"]) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums)))
        assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert 0 <= r["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3, [[1.0, 2.0], [1.0, 3.0]], [[3e38, 1.0], [-3e38, 1.0]]])
def test_few_or_extreme_vectors(spark, tmp_path, vectors):
    got = whitened_embeddings(spark, save(spark, tmp_path, vectors)).collect()
    assert len(got) == sum(len(v or []) for v in vectors)
    varied = len({str(v) for v in vectors}) > 1
    for r in got:
        assert (r["whitened"] is not None) == (varied and r["component"] == 1)
        assert r["explained"] == ((1.0 if r["component"] == 1 else 0.0) if varied else None)
        if varied:
            assert abs(r["whitened"] or 1.0) == pytest.approx(1.0)
