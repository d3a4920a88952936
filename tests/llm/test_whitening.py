"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillstar.llm.whitening import fit_whitening, leading_eigenvectors, usable_vectors, whiten


def symmetric(values: list[float], seed: int) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    [5.0], [2.0, 1.0], [3.0, 3.0, 3.0], list(range(1, 65)), [1.0] * 20 + [2.0] * 12,
    [1 + 1e-9 * i for i in range(10)] + [7.0] * 3, [0.0] * 9 + [4.0], [1e-8, 1e8, 3.0, 3.0 + 1e-7], [0.0] * 4])
def test_eigenvectors(values):
    matrix = symmetric(values, len(values))
    number = min(16, len(values))
    found, vectors = leading_eigenvectors(matrix, number)
    scale = max(max(values), 1e-300)
    assert np.allclose(found, sorted(values, reverse=True)[:number], atol=1e-13 * scale * len(values), rtol=0)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * scale * len(values) + 1e-300
    assert np.abs(vectors.T @ vectors - np.eye(number)).max() < 1e-10


@pytest.mark.parametrize("kind", ["long", "double", "float"])
def test_whitened_rows(spark, kind):
    random = np.random.default_rng(4)
    base = random.normal(size=(500, 6)) @ random.normal(size=(6, 6)) * 30
    values = np.floor(base) + 1_000_000 if kind == "long" else base.astype("f4")
    cast = int if kind == "long" else float
    rows = [(i, [cast(v) for v in vector]) for i, vector in enumerate(values)]
    # Copies count once; the last rows are not usable.
    rows += [(900 + i, rows[0][1]) for i in range(300)]
    odd = [(2000, None), (2001, []), (2002, [None] * 6), (2003, [cast(1)] * 5)]
    if kind != "long":
        odd += [(2004, [math.nan] * 6), (2005, [0.0] * 5 + [math.inf])]
    table = spark.createDataFrame(rows + odd, f"id long, v array<{kind}>").repartition(5)
    good, length = usable_vectors(table, "v")
    assert length == 6
    model, error = fit_whitening(good, "v", 4)
    assert model.vectors == 500 and error < 1e-9
    spread = np.cov(values.astype(float).T, bias=True)
    wanted, axes = np.linalg.eigh(spread)
    assert np.allclose(model.variances, wanted[::-1][:4], rtol=1e-9)
    assert math.isclose(model.total_variance, np.trace(spread), rel_tol=1e-9)
    found = {row.id: np.array(row.whitened) for row in whiten(good, model, "v", "id").collect()}
    assert found.keys() == {key for key, _ in rows}
    direct = (values - values.mean(axis=0, dtype=float)) @ axes[:, ::-1][:, :4] / np.sqrt(wanted[::-1][:4])
    for i in range(500):
        assert np.allclose(np.abs(found[i]), np.abs(direct[i]), atol=1e-6)


def test_tables_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        good, _ = usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "v")
        assert fit_whitening(good, "v") == (None, 0.0)
    # All on one line: one component.
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], "id long, v array<double>")
    model, error = fit_whitening(line, "v")
    assert len(model.variances) == 1 and error < 1e-9
