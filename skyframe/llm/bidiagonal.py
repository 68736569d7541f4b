"""Singular values and right singular vectors of a small square matrix, by its bidiagonal form.

Householder reflections make the matrix bidiagonal.  The differential quotient-difference
algorithm with shifts (dqds) gives its singular values with high relative accuracy, and
twisted factorisations give each value's vector without solving for the others.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """A unit vector v, or zeros, so that x - 2 v (v x) is `length` times the first unit vector."""
    length = -np.copysign(np.linalg.norm(x), x[0])
    v = x.copy()
    v[0] -= length
    size = np.linalg.norm(v)
    return (v / size if size > 0 else v), (length if size > 0 else x[0])


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper neighbour of the bidiagonal form of square `a`, and the reflections from its right side."""
    a, n = a.copy(), len(a)
    diagonal, upper, right = np.zeros(n), np.zeros(max(n - 1, 0)), []
    for k in range(n):
        v, diagonal[k] = _reflector(a[k:, k])
        a[k:, k + 1 :] -= 2.0 * np.outer(v, v @ a[k:, k + 1 :])
        if k < n - 1:
            w, upper[k] = _reflector(a[k, k + 1 :])
            a[k + 1 :, k + 1 :] -= 2.0 * np.outer(a[k + 1 :, k + 1 :] @ w, w)
            right.append(w)
    return diagonal, upper, right


def _shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds step; None if the shift exceeds the least value."""
    n = len(q)
    new_q, new_e = np.empty(n), np.empty(n - 1)
    d = q[0] - shift
    for i in range(n - 1):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        if new_q[i] == 0:
            new_e[i], d = 0.0, q[i + 1] - shift
        else:
            ratio = q[i + 1] / new_q[i]
            new_e[i], d = e[i] * ratio, d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    scale = max(np.abs(diagonal).max(initial=0.0), np.abs(upper).max(initial=0.0))
    if scale == 0:
        return np.zeros(len(diagonal))
    q, e = (diagonal / scale) ** 2, (upper / scale) ** 2
    values, total = [], 0.0
    while len(q) > 1:
        if e[-1] <= (10 * EPS) ** 2 * (total + q[-1]) or e[-1] <= (10 * EPS) ** 2 * q[-2]:
            values.append(total + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        if q[0] < q[-1]:  # small values leave at the end soonest
            q, e = q[::-1], e[::-1]
        # The least value of the last two rows bounds the least one of all from above.
        half = (q[-2] + q[-1] + e[-1]) / 2
        shift = max(q[-2] * q[-1] / (half + np.sqrt(max(half * half - q[-2] * q[-1], 0.0))) - (e[-2] if len(e) > 1 else 0.0), 0.0)
        step = _shifted(q, e, shift)
        while step is None:
            shift = shift / 4 if shift > EPS * q[-1] else 0.0
            step = _shifted(q, e, shift)
        q, e = step
        total += shift
    return np.sort(np.array([*values, total + q[0]]))[::-1] * scale**2


def _twisted(d: np.ndarray, low: np.ndarray, value: float) -> np.ndarray:
    """Vector of L D L' for one of its values, from the factorisation twisted where it is nearest to singular."""
    n, tiny = len(d), EPS**2 * max(d.max(), value)
    down, s = np.empty(n - 1), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = s[i] + d[i]
        pivot = pivot if abs(pivot) > tiny else tiny
        down[i] = d[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - value
    up, p = np.empty(n - 1), np.empty(n)
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * low[i] ** 2 + p[i + 1]
        if abs(pivot) <= tiny:
            p[i + 1] += tiny - pivot
            pivot = tiny
        up[i] = low[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def _repeated(diagonal: np.ndarray, upper: np.ndarray, value: float, m: int) -> np.ndarray:
    """`m` orthogonal vectors of a value that occurs several times, by inverse iteration on all of them together."""
    n = len(diagonal)
    b = np.diag(diagonal) + np.diag(upper, 1)
    near = b.T @ b - value * (1 + 8 * n * EPS) * np.eye(n)
    z = np.random.default_rng(0).normal(size=(n, m))
    for _ in range(4):
        z = np.linalg.qr(np.linalg.solve(near, z))[0]
    return z


def right_vectors(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of square `a`, largest first, and the right singular vectors of the first `k` as columns.

    Values that are zero but for rounding have no vectors.  Vectors of values that are
    nearly equal are made orthogonal to each other.
    """
    diagonal, upper, right = bidiagonalise(a)
    values = squared_values(diagonal, upper)
    n = len(values)
    k = min(k, int((values > (n * EPS) ** 2 * values.max(initial=0.0)).sum()))
    if not k:
        return values, np.zeros((n, 0))
    least = EPS**2 * np.sqrt(values[0])
    pivots = np.where(np.abs(diagonal) > least, diagonal, least)
    vectors = np.zeros((n, k))
    j = 0
    while j < k:
        m = int((values[j:k] >= values[j] * (1 - 1e3 * n * EPS)).sum())
        z = _repeated(diagonal, upper, values[j], m) if m > 1 else _twisted(pivots**2, upper / pivots[:-1], values[j])[:, None]
        near = vectors[:, :j][:, values[:j] - values[j] <= 1e-3 * values[:j]]
        for _ in range(2):
            z = np.linalg.qr(z - near @ (near.T @ z))[0]
        vectors[:, j : j + m] = z
        j += m
    for i in range(len(right) - 1, -1, -1):
        vectors[i + 1 :] -= 2.0 * np.outer(right[i], right[i] @ vectors[i + 1 :])
    return values, vectors
