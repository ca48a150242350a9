"""Whitening against a direct eigendecomposition."""

import numpy as np
import pytest

from catlogit.llm.whitening import leading_axes, whiten

SCHEMA = "vec_id long, vector array<long>, component string"


@pytest.mark.parametrize("width, wanted", [(64, 32), (200, 10), (5, 8), (300, 32)])
def test_leading_axes_of_a_matrix(width, wanted):
    draw = np.random.default_rng(width)
    basis = np.linalg.qr(draw.standard_normal((width, width)))[0]
    true = np.sort(draw.random(width) ** 3)[::-1] * 50
    true[1] = true[2]  # a tie
    matrix = basis * true @ basis.T
    values, axes = leading_axes(lambda block: matrix @ block, width, wanted)
    assert values == pytest.approx(true[:wanted], rel=1e-12)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-12 * true[0]
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-13


def _vectors(rows, width):
    draw = np.random.default_rng(3)
    spread = draw.standard_normal((width, width))
    return (1_000_000 + np.floor(20 * draw.standard_normal((rows, width)) @ spread)).astype(int)


def test_whitened_vectors(spark):
    x = _vectors(400, 12)
    x[7] = x[8]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(900, None, ""), (901, [1, None] + [0] * 10, ""), (902, [1, 2], ""), (903, [], "")]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), 5).toPandas().sort_values(["vec_id", "component"])
    n = len(x)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    result = found.whitened.to_numpy().reshape(n, 5)
    signs = np.sign((expected * result).sum(axis=0))
    assert result * signs == pytest.approx(expected, abs=1e-9)
    assert found.explained.to_numpy()[:5] == pytest.approx(values[::-1][:5] / values.sum())
    assert found.deviation.tolist()[::5] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert found.identity_error.max() < 1e-12 and set(found.n) == {n}


def test_vectors_that_vary_little(spark):
    flat = [(i, [5, i % 2, 7], None) for i in range(6)]
    assert whiten(spark.createDataFrame(flat, SCHEMA)).select("component").distinct().count() == 1
    assert whiten(spark.createDataFrame([(1, [3, 4], None)] * 2, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
