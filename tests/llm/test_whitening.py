"""Whitening against a plain eigendecomposition of all rows."""

from __future__ import annotations

import numpy as np

from gbhours.llm import whitening

SCHEMA = "vec_id long, embedding array<long>, n int, value string"  # extra columns bear names used inside the job


def test_added_rows_give_the_spectrum_of_the_scatter():
    rng = np.random.default_rng(3)
    for rows in (rng.normal(size=(40, 9)), rng.integers(-2, 3, (60, 7)).astype(float), np.ones((5, 4)), np.eye(6)[[0, 0, 3, 1, 3]], np.zeros((2, 3))):
        values, vectors = np.zeros(rows.shape[1]), np.eye(rows.shape[1])
        for row in rows:
            values, vectors = whitening.add_row(values, vectors, row)
        scatter = rows.T @ rows
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose((vectors * values) @ vectors.T, scatter, atol=1e-12 * max(1, np.abs(scatter).max()))
        assert (np.diff(values) >= 0).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    data = np.floor(64 * rng.normal(size=(700, 12)) @ np.diag(2.0 ** -np.arange(12)) @ rng.normal(size=(12, 12))).astype(int) + 1_000_000
    data[:, 5] = 7  # no variance
    data[600:] = data[3]  # one vector many times
    rows = [(k, v.tolist(), 0, "x") for k, v in enumerate(data)]
    odd = [(1000, None, 0, None), (1001, [], 0, None), (1002, [None, *[1] * 11], 0, None), (1003, [1, 2], 0, None), (None, data[0].tolist(), 0, None)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(40)).collect()
    every = np.vstack([data, data[:1]])
    n, sums = len(every), every.sum(axis=0)
    centred = every - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:11], vectors[:, ::-1][:, :11]
    assert len(found) == n and {r.vec_id for r in found} == {None, *range(700)}
    signs = None
    for r in found:
        x = data[r.vec_id or 0]
        expected = (x - sums / n) @ vectors / np.sqrt(values)
        signs = np.sign(expected * r.whitened) if signs is None else signs
        assert np.allclose(expected * signs, r.whitened, atol=1e-8)
        assert r.n == n and int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        assert np.allclose(r.explained, values / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    one = spark.createDataFrame([(1, [5, 6], 0, None), (2, [5, 6], 0, None)], SCHEMA)
    assert [(r.n, int(r.deviation), r.whitened, r.explained) for r in whitening.whiten(one).collect()] == [(2, 0, [], [])] * 2
    assert whitening.whiten(one.limit(0)).count() == 0
