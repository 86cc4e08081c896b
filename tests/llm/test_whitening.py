"""Whitened vectors against a dense eigenvalue solution."""

import numpy as np
import pytest

from portolan.llm import eigen, whitening


@pytest.mark.parametrize("spread", [np.ones(90), np.geomspace(100, 1, 90), np.r_[3, 2, 1, np.zeros(87)]])
def test_leading_eigenpairs(spread):
    rows = np.random.default_rng(1).normal(size=(500, len(spread))) * spread
    matrix = rows.T @ rows
    values, axes = eigen.leading_eigenpairs(lambda u: matrix @ u, len(matrix), 6)
    want = np.linalg.eigvalsh(matrix)[::-1][:6]
    assert np.allclose(values, want, rtol=0, atol=1e-13 * want[0])
    assert np.linalg.norm(matrix @ axes - axes * values, axis=0).max() <= 1e-13 * want[0]
    assert np.allclose(axes.T @ axes, np.eye(6), atol=1e-13)


def test_whitened_values(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(300, 12)) * np.linspace(2, 0.5, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, 1), (904, [1.0], 1), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, x int").repartition(3)
    got = whitening.whiten(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    n, y = len(x), x - x.mean(axis=0)
    values, axes = (m[..., ::-1][..., :8] for m in np.linalg.eigh(y.T @ y / n))
    want = y @ axes / np.sqrt(values)
    white = got["whitened"].to_numpy().reshape(n, 8)
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)
    assert got["vec_id"].tolist() == np.repeat(np.arange(n), 8).tolist() and got["component"].tolist() == [*range(1, 9)] * n
    assert set(got["n"]) == {n} and [int(d) for d in got["deviation"][::8]] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(got["explained"][:8], values / np.trace(y.T @ y / n), rtol=1e-12)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-10


def test_large_deviations_stay_exact(spark):
    table = spark.createDataFrame([(i, [float(i * 4_000_000), 1.0]) for i in range(4)], "vec_id int, embedding array<double>")
    x = [(i * 4_000_000 * 1024 + 100_000, 1024 + 100_000) for i in range(4)]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(table).collect()}
    assert got == {i: sum((4 * v - sum(column)) ** 2 for v, column in zip(x[i], zip(*x))) for i in range(4)} and max(got.values()) > 2**63


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = whitening.whiten(table).collect()
    assert len(got) == 6 and all(r.deviation == 0 and r.whitened is None and r.explained is None and r.identity_error is None for r in got)
    assert whitening.whiten(table.where("false")).count() == 0
    line = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert [(r.component, r.whitened is None, r.explained) for r in whitening.whiten(line).where("vec_id = 0").orderBy("component").collect()] == [
        (1, False, pytest.approx(1)), (2, True, pytest.approx(0))]
