"""Whitening against NumPy's eigenvectors and exact whole-number sums."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import data_dir

from labspark.llm.whitening import fit_whitening, leading_eigenvectors, whiten
from labspark.session import table


@pytest.mark.parametrize("n", [1, 2, 3, 8, 40])
def test_eigenvectors_of_separate_and_equal_eigenvalues(n):
    draw = np.random.default_rng(n)
    q, _ = np.linalg.qr(draw.standard_normal((n, n)))
    for values in (draw.random(n), np.repeat([5.0, 1.0], [n - n // 2, n // 2]), np.zeros(n), np.ones(n), 10.0 ** -np.arange(n)):
        matrix = (q * values) @ q.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = leading_eigenvectors(matrix, min(n, 16))
        assert np.allclose(found, np.sort(values)[::-1][: len(found)], atol=1e-14 * n * max(values.max(), 1))
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-13 * n * max(values.max(), 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equal_to_numpy(spark, scale):
    vectors = table(spark, data_dir(scale), "embeddings")
    found = whiten(vectors, fit_whitening(vectors)).toPandas()
    rows = {r["vec_id"]: r["embedding"] for r in vectors.collect()}
    rows = {i: v for i, v in rows.items() if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    whole = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in rows.items()}
    fit = sorted({tuple(x) for x in whole.values()})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[n * a - s for a, s in zip(x, sums)] for x in fit], float) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:16], directions.T[::-1][:16]
    assert len(found) == 16 * len(rows) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    x = np.array([[n * a - s for a, s in zip(whole[i], sums)] for i in wide.index], float) / n
    expected = x @ directions.T / np.sqrt(values)
    signs = np.sign((expected * wide.to_numpy()).sum(0))
    assert np.allclose(wide.to_numpy() * signs, expected, atol=1e-8)
    one = found[found["component"] == 1].set_index("vec_id")["deviation"]
    assert all(one[i] == sum((n * a - s) ** 2 for a, s in zip(whole[i], sums)) for i in one.index)
    explained = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, values / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_odd_tables(spark):
    kind = "vec_id long, embedding array<double>, component string, n int"
    rows = [(1, [1.0, 2.0], "a", 1), (1, [1.0, 2.0], "a", 1), (2, [3.0], "b", 2), (3, None, "c", 3), (4, [None, 1.0], "d", 4), (5, [float("inf"), 0.0], "e", 5)]
    vectors = spark.createDataFrame(rows, kind)
    found = whiten(vectors, fit_whitening(vectors)).collect()
    # two distinct vectors differ along one line, so there is one component
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in found) == [(1, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0)]
    for some in (vectors.limit(0), vectors.where("vec_id = 1"), vectors.where("vec_id = 3")):
        assert whiten(some, fit_whitening(some)).collect() == []
