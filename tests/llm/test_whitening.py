"""Whitened embeddings against NumPy's own eigenvectors.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from etlsmith.llm.whitening import components, polar_factor, whitened

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("spectrum", [
    np.arange(1.0, 25), np.geomspace(1e-9, 1, 24), np.repeat([1.0, 2.0, 3.0], 8), np.ones(24), np.append(np.zeros(20), [1, 1, 5, 9]), np.append(np.ones(23), 1e6), [4.0],
], ids=["even", "steep", "groups", "equal", "singular", "one great", "single"])
def test_components_are_those_of_a_full_decomposition(spectrum):
    size = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]
    matrix = turn * spectrum @ turn.T
    values, vectors = components((matrix + matrix.T) / 2, 10)
    greatest = max(spectrum)
    assert np.allclose(values, np.sort(spectrum)[::-1][:10], rtol=0, atol=1e-13 * greatest)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * greatest)


def test_polar_factor_has_unit_eigenvalues():
    a = np.diag([3.0, 1e-9, -1e-7, -5.0])
    assert np.allclose(polar_factor(a), np.diag([1.0, 1.0, -1.0, -1.0]), atol=1e-12)


def test_whitened_rows_equal_a_direct_computation(spark):
    draw = np.random.default_rng(5)
    vectors = [list(v) for v in draw.normal(size=(60, 6)) @ draw.normal(size=(6, 6))]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    got = whitened(table(spark, vectors + vectors[:3] + odd), most=4).collect()
    x = np.floor(64 * np.array(vectors + vectors[:3], np.float32).astype(float)).astype(np.int64) + 1_000_000
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    values, turn = values[::-1], turn[:, ::-1]
    expected = (x - x.mean(0)) @ turn[:, :4] / np.sqrt(values[:4])
    assert len(got) == 4 * 63
    for r in got:
        assert r.n == 63 and r.deviation == int(((63 * x[r.vec_id if r.vec_id < 63 else 0] - x.sum(0)) ** 2).sum())
        assert abs(r.whitened) == pytest.approx(abs(expected[r.vec_id, r.component - 1]), abs=1e-9)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_constant_directions_have_no_component(spark):
    vectors = [[i, 7.0, 2.0 * i] for i in range(9)]
    assert {r.component for r in whitened(table(spark, vectors)).collect()} == {1}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5], ids=["empty", "null", "single", "equal"])
def test_tables_without_variance_give_no_rows(spark, vectors):
    got = whitened(table(spark, vectors))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"] and got.collect() == []
