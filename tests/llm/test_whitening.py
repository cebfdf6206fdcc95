"""Whitened embeddings against a full eigendecomposition of the same vectors."""

import math

import numpy as np
import pytest

from ledgerlake.llm.contour import Inertia, leading_eigenvectors
from ledgerlake.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int, component string"


def spectrum(kind: str) -> np.ndarray:
    values = np.sort(np.random.default_rng(2).random(40))[::-1]
    return {
        "any": values, "equal": np.ones(40), "tied": np.where(np.arange(40) // 5 == 0, 1.0, values / 2), "flat": np.where(np.arange(40) < 2, values, 0),
        "steep": 10.0 ** -np.minimum(np.arange(40), 14), "near": 1 + 1e-7 * values,
    }[kind]


@pytest.mark.parametrize("kind", ["any", "equal", "tied", "flat", "steep", "near"])
def test_contours_find_the_leading_eigenvectors(kind):
    turn, values = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0], spectrum(kind)
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert [Inertia(matrix).above(s) for s in (0.3, 0.7, 2.0)] == [int((values > s).sum()) for s in (0.3, 0.7, 2.0)]
    found, vectors = leading_eigenvectors(matrix, 4)
    assert len(found) == min(4, (values > 0).sum()) and np.allclose(found, values[:len(found)], rtol=1e-12, atol=1e-14)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12


def test_whitened_vectors(spark):
    draw = np.random.default_rng(6)
    points = draw.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]
    rows = [(k, [float(c) for c in p]) for k, p in enumerate(points)] + [(1000 + k, [float(c) for c in points[0]]) for k in range(200)]
    odd = [(1, None), (2, [1.0, None] * 3), (3, [math.nan] * 6), (4, [math.inf] * 6), (5, []), (6, [1.0]), (None, [0.0] * 6)]
    got = whiten(spark.createDataFrame([(i, v, 0, "x") for i, v in rows + odd], SCHEMA)).collect()
    kept = rows + odd[-1:]
    x = np.floor(256 * np.array([v for _, v in kept], np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True))
    whitened = (x - sums / n) @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    want = {(i, c): (int(((n * row - sums) ** 2).sum()), abs(w[c - 1])) for (i, _), row, w in zip(kept, x, whitened) for c in range(1, 5)}
    assert len(got) == 4 * len(kept)
    for r in got:
        deviation, size = want[r.vec_id, r.component]
        assert r.n == n and r.deviation == deviation and math.isclose(abs(r.whitened), size, abs_tol=1e-9)
        assert math.isclose(r.explained, values[::-1][r.component - 1] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9


def test_few_vectors(spark):
    frame = lambda *vectors: spark.createDataFrame([(k, list(v), 0, "x") for k, v in enumerate(vectors)], SCHEMA)
    assert whiten(frame()).count() == 0
    assert whiten(frame((1.0, 2.0), (1.0, 2.0))).count() == 0
    assert [abs(round(r.whitened, 9)) for r in whiten(frame((1.0, 2.0), (3.0, 2.0))).collect()] == [1, 1]
