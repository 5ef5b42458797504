"""Whitening against numpy's own eigenvectors over the distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest

from eventlens.llm.whitening import leading_components, whiten_embeddings

VECTORS = "vec_id long, embedding array<double>, component int"


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_components_solve_the_eigenvalue_problem(size):
    rng = np.random.default_rng(size)
    turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
    spectra = [rng.uniform(0, 9, size), np.full(size, 3.0), np.eye(size)[0], np.where(np.arange(size) < 3, 5.0, 1.0)]
    for spectrum in spectra:
        matrix = turn * spectrum @ turn.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = leading_components(matrix, 4)
        assert np.allclose(values, np.sort(spectrum)[::-1][:4], atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_rows_equal_a_dense_calculation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(2, 0.1, 12)).tolist()
    vectors += [vectors[0], vectors[0], [-0.0] * 12]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*vectors, *odd])], VECTORS).repartition(5)
    rows = np.floor(np.array(vectors) * 256).astype(int)
    distinct = np.unique(rows, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    got = {(r.vec_id, r.component): r for r in whiten_embeddings(table).collect()}
    assert set(got) == {(i, c) for i in range(len(rows)) for c in (1, 2, 3, 4)}
    for c in (1, 2, 3, 4):
        white = np.array([got[i, c].whitened for i in range(len(rows))])
        expected = (rows - sums / n) @ axes[:, -c] / np.sqrt(values[-c])
        assert np.allclose(white * np.sign(white[0]), expected * np.sign(expected[0]), atol=1e-9)
        assert np.isclose(got[0, c].explained, values[-c] / values.sum())
    for i, row in enumerate(rows):
        assert int(got[i, 1].deviation) == int(((n * row - sums) ** 2).sum())
        assert got[i, 1].n == n and got[i, 1].identity_error < 1e-10


def test_large_numbers_stay_exact(spark):
    rows = [[float(1 << 30), 3.0], [-float(1 << 31), 1.0], [0.5, 9.0]]
    got = whiten_embeddings(spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], VECTORS)).collect()
    whole = [[int(x * 256) for x in row] for row in rows]
    sums = [sum(x) for x in zip(*whole, strict=True)]
    for r in got:
        assert int(r.deviation) == sum((3 * x - s) ** 2 for x, s in zip(whole[r.vec_id], sums, strict=True))
    assert {r.component for r in got} == {1}


def test_tables_that_do_not_vary(spark):
    alike = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], VECTORS)
    assert whiten_embeddings(alike).collect() == []
    assert whiten_embeddings(alike.limit(0)).collect() == []
