"""Whitening against numpy's eigenvectors, on small made-up vectors."""

import math

import numpy as np
import pytest

from corpdata.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n string, component string, x string"


def _rows(vectors):
    return [(i, v, "a", "b", "c") for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    spread = rng.normal(size=(20, 20)) * np.geomspace(10, 0.01, 20)
    some = (rng.normal(size=(200, 20)) @ spread).astype(np.float32).tolist()
    return some + some[:5] * 3 + [None, [None] + some[0][1:], [math.nan] + some[0][1:], [math.inf] + some[0][1:], [1.0], []]


def test_components_equal_eigenvectors(spark, vectors):
    found = whitening.whiten(spark.createDataFrame(_rows(vectors), VECTORS)).toPandas().sort_values(["vec_id", "component"])
    kept = [i for i, v in enumerate(vectors) if v and len(v) == 20 and all(c is not None and math.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([vectors[i] for i in kept])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - sums / n) @ directions[:, :16] / np.sqrt(values[:16])
    assert found.vec_id.tolist() == np.repeat(kept, 16).tolist()
    assert found.component.tolist() == list(range(1, 17)) * len(kept)
    assert set(found.n) == {n}
    assert found.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 16).tolist()
    got = found.whitened.to_numpy().reshape(-1, 16)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-6)
    assert np.allclose(found.explained[:16], values[:16] / values.sum(), rtol=1e-9)
    assert found.identity_error.max() < 1e-9


def test_fewer_directions_than_components(spark):
    flat = [[float(i), 2.0 * i, 5.0] for i in range(10)]
    found = whitening.whiten(spark.createDataFrame(_rows(flat), VECTORS)).toPandas()
    assert set(found.component) == {1} and found.explained[0] == 1 and len(found) == 10


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[]]])
def test_nothing_to_fit(spark, vectors):
    assert whitening.whiten(spark.createDataFrame(_rows(vectors), VECTORS)).count() == 0


def test_small_eigenvalues_stay_precise():
    rng = np.random.default_rng(0)
    factor = rng.integers(-9, 9, (6, 6)) * np.array([10 ** 7, 10 ** 5, 10 ** 3, 100, 10, 1])
    values, directions = whitening.principal_components((factor.T @ factor).astype(object))
    exact = abs(round(np.linalg.det(factor / np.array([10 ** 7, 10 ** 5, 10 ** 3, 100, 10, 1])))) * 10 ** 18
    assert float(np.prod(values)) == pytest.approx(float(exact) ** 2, rel=1e-9)
    assert np.allclose((directions.T @ directions).astype(float), np.eye(6), atol=1e-12)


def test_large_entries_are_added_exactly():
    y = np.array([[2 ** 40, 3], [2 ** 40 - 1, -5]])
    assert whitening._exact_products(y)[0, 0] == 2 ** 80 + (2 ** 40 - 1) ** 2
    assert whitening._deviations(y, 1, np.array([0, 0], object)) == [None, None]
