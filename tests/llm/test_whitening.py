"""Whitening against a dense eigenvalue routine, with odd rows among random ones."""

import numpy as np
import pytest

from shoplens.llm.vectors import fixed_point
from shoplens.llm.whitening import leading_eigenpairs, whiten_vectors
from pyspark.sql import functions as F


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 50).astype(int) + 1_000_000
    x[5] = x[4]
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(x)]
    odd = [(9000, None, ""), (9001, [], ""), (9002, [None] + [1] * 11, "")]
    short = [(9100 + i, v, "") for i, v in enumerate([[1, 2], [3, 5], [8, 1]])]
    got = whiten_vectors(spark.createDataFrame(rows + odd + short, "vec_id long, vector array<long>, n string"), 5).toPandas()
    assert sorted(got.columns) == ["component", "deviation", "explained", "identity_error", "n", "vec_id", "whitened"]
    assert set(got[got.vec_id >= 9000].vec_id) == {9100, 9101, 9102} and set(got[got.vec_id >= 9000].n) == {3}
    got = got[got.vec_id < 9000].sort_values(["vec_id", "component"])
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    want, mine = centred @ axes / np.sqrt(values), got.whitened.to_numpy().reshape(n, 5)
    assert np.allclose(mine, want * np.sign((mine * want).sum(0)), atol=1e-9)
    assert got.deviation.to_numpy().reshape(n, 5)[:, 0].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(got.explained[:5], values / np.trace(centred.T @ centred / n)) and got.identity_error.max() < 1e-9


def test_without_rows_or_variance(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert whiten_vectors(same).count() == 0 and whiten_vectors(same.limit(0)).count() == 0


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1], [1, 1 - 1e-13, 1e-3, 0, 0], [2, 1, 0.5, 0.25, 0.125], [7, 0, 0, 0, 0]])
def test_equal_and_close_eigenvalues(values):
    q, _ = np.linalg.qr(np.random.default_rng(8).normal(size=(5, 5)))
    v = q @ np.diag(values) @ q.T
    got, axes = leading_eigenpairs((v + v.T) / 2, 5)
    assert np.allclose(got, [x for x in values if x], rtol=1e-10)
    assert np.allclose(axes.T @ axes, np.eye(len(got)), atol=1e-12) and np.allclose(v @ axes, axes * got, atol=1e-12)


def test_fixed_point(spark):
    rows = [([0.5, -0.3],), ([float("nan"), 1.0],), ([None, 1.0],), (None,), ([1e300, -1.0],), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<double>").select(fixed_point(F.col("v"), 64, 7)).collect()]
    assert got[:4] == [[39, -13], None, None, None] and got[4][1] == -57 and got[5] == []
