"""Whitening against NumPy's full eigendecomposition."""

import math

import numpy as np
import pytest

from strata.llm.whitening import corrections, leading_components, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA)


@pytest.mark.parametrize("size, k", [(6, 6), (64, 32), (300, 5), (300, 12)])
def test_components_match_a_full_decomposition(size, k):
    rng = np.random.default_rng(size + k)
    a = rng.standard_normal((size, size)) * np.linspace(3, 1, size)
    a = a @ a.T
    calls = []
    values, vectors = leading_components(lambda y: calls.append(1) or a @ y, size, k)
    wanted, basis = np.linalg.eigh(a)
    assert np.allclose(values, wanted[::-1][:k], rtol=1e-12)
    assert np.allclose(np.abs((vectors * basis[:, ::-1][:, :k]).sum(axis=0)), 1, atol=1e-10)
    assert len(calls) < 150


def test_corrections_solve_the_projected_equation():
    rng = np.random.default_rng(1)
    a = rng.standard_normal((12, 12))
    a = a + a.T
    ritz = np.linalg.qr(rng.standard_normal((12, 3)))[0]
    values, right = np.array([9.0, 7.0]), rng.standard_normal((12, 2))
    p = np.eye(12) - ritz @ ritz.T
    t = corrections(lambda y: a @ y, ritz, values, right, steps=12)
    for j in range(2):
        assert np.allclose(p @ (a - values[j] * np.eye(12)) @ p @ t[:, j], -p @ right[:, j], atol=1e-8)


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(2)
    c = (rng.standard_normal((900, 40)) * np.linspace(4, 1, 40)).astype(np.float32)
    vectors = list(enumerate(c.tolist()))
    odd = [(None, None), (1000, None), (1001, []), (1002, [1.0]), (1003, [math.nan] * 40), (1004, [math.inf] * 40), (1005, [None] * 40), (1006, [3e38] * 40)]
    got = whitened_vectors(table(spark, vectors + odd + [vectors[0], (None, vectors[1][1])])).toPandas()
    x = np.floor(64 * c.astype(float)).astype(np.int64) + 1_000_000
    fit = np.r_[x, x[:2]]
    n = len(fit)
    away = (n * fit - fit.sum(axis=0)) / n
    values, basis = np.linalg.eigh(away.T @ away / n)
    values, basis = values[::-1], basis[:, ::-1]
    assert len(got) == n * 32 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert got["vec_id"].isna().sum() == 32 and (got["vec_id"] == 0).sum() == 64
    one = got[got["vec_id"] == 7].sort_values("component")
    assert one["component"].tolist() == list(range(1, 33))
    assert {int(v) for v in one["deviation"]} == {int(np.square(n * fit[7] - fit.sum(axis=0)).sum())}
    assert np.allclose(np.abs(one["whitened"]), np.abs(away[7] @ basis[:, :32] / np.sqrt(values[:32])), atol=1e-9)
    assert np.allclose(one["explained"], values[:32] / values.sum())


def test_vectors_without_variance_give_no_rows(spark):
    assert whitened_vectors(table(spark, [])).count() == 0
    assert whitened_vectors(table(spark, [(1, [1.0, 2.0])])).count() == 0
    assert whitened_vectors(table(spark, [(1, None)])).count() == 0
    line = whitened_vectors(table(spark, [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)])).toPandas()
    assert set(line["component"]) == {1} and np.allclose(line["whitened"].abs().max(), 4 / math.sqrt(60 / 9))


def test_deviations_beyond_64_bits_are_exact(spark):
    got = whitened_vectors(table(spark, [(0, [2.0 ** 36]), (1, [0.0]), (2, [0.0])])).toPandas()
    assert {r.vec_id: int(r.deviation) for r in got.itertuples()} == {0: 2 ** 86, 1: 2 ** 84, 2: 2 ** 84}
