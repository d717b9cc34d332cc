"""Whitened vectors against a full eigendecomposition, on small vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flightdeck.llm.whitening import eigenvalues_above, leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, id string, x int"


def expected(vectors):
    x = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    return x, fit, mean, values[::-1], axes[:, ::-1]


def test_vectors_are_whitened_by_all_distinct_ones(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((90, 12)) @ rng.standard_normal((12, 12))).astype(np.float32).tolist()
    vectors += [vectors[0]] * 40
    odd = [None, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11]
    rows = [(i, v, "extra", 1) for i, v in enumerate(vectors + odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    x, fit, mean, values, axes = expected(vectors)
    assert len(got) == 4 * len(vectors)
    table = np.zeros((len(vectors), 4))
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(fit) == 90
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.deviation == sum((90 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(axis=0)))
        assert r.identity_error < 1e-9
    want = (x - mean) @ axes[:, :4] / np.sqrt(values[:4])
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-8)
    assert np.allclose(np.abs((table * want).sum(axis=0)), (want ** 2).sum(axis=0))


def test_few_or_equal_vectors_give_fewer_components(spark):
    def rows(*vectors):
        return whiten(spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert rows() == [] and rows([1.0, 2.0]) == [] and rows([1.0, 2.0], [1.0, 2.0]) == [] and rows([], None) == []
    got = rows([1.0, 1.0], [3.0], [5.0, -1.0])
    assert sorted((r.vec_id, r.component) for r in got) == [(0, 1), (1, 1), (2, 1)]
    assert got[0].explained == pytest.approx(1)


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, .5, .1], [5, 5, 5, 5, 5, 5, 1], [1, 1e-3, 1e-6, 1e-8, 0, 0, 0], [3, 3, 2, 2, 2, 2, 2], [1, .99, .98, .97, .96, .95, .94]])
def test_components_of_close_equal_and_missing_eigenvalues(values):
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((7, 7)))[0]
    matrix = axes * np.array(values, dtype=float) @ axes.T
    got, vectors = leading_components(matrix, 4)
    assert np.allclose(got, sorted(values, reverse=True)[:4], rtol=1e-6, atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * got, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    for shift in (.05, .945, 1.5, 2.5, 4.5, 6):
        assert eigenvalues_above(matrix, shift) == sum(v > shift for v in values)


def test_pivots_off_the_diagonal():
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1
