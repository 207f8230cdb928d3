"""Whitening against a direct eigenvalue decomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from ferrolink.llm import queries
from ferrolink.llm.whitening import whiten


def on_grid(vectors: list[list[float]]) -> np.ndarray:
    return np.floor(np.array(vectors, dtype=np.float64) * 64).astype(np.int64) + 1_000_000


def check(rows, ids: list, x: np.ndarray, components: int) -> None:
    """Compares result rows with the covariance, eigenvectors and exact sums of ``x``."""
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    expected = centred @ vectors / np.sqrt(values)
    found = np.full((n, components), np.nan)
    place = {i: k for k, i in enumerate(ids)}
    for r in rows:
        found[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[place[r.vec_id]], sums, strict=True))
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-8
    signs = np.sign((found * expected).sum(axis=0))
    assert len(rows) == n * components
    np.testing.assert_allclose(found * signs, expected, atol=1e-6)


def test_equals_eigenvectors_of_embeddings(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = queries.whitened_embeddings(spark, sf0001).collect()
    check(rows, [r.vec_id for r in table], on_grid([r.embedding for r in table]), 32)


def test_nearly_dependent_and_constant_entries(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(300, 4)) * [100, 10, 1, 0.5]
    vectors = np.column_stack([base, base[:, 0], np.full(300, 3.0), base[:, 0] + 0.02 * rng.normal(size=300)])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(5)
    check(whiten(frame).collect(), list(range(300)), on_grid(vectors.tolist()), 5)


def test_unusable_vectors_are_left_out(spark):
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1e300, 1.0], [1.0, 2.0, 3.0]]
    good = [[0.5, 1.0], [1.5, -1.0], [0.0, 0.25], [0.5, 1.0]]
    rows = [(i, v, i) for i, v in enumerate(good + odd)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int")).collect()
    check(found, [0, 1, 2, 3], on_grid(good), 2)


def test_tables_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(same).collect() == []
    assert whiten(same.limit(0)).collect() == []
    assert whiten(same).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
