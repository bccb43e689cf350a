"""Demand regression: the day table against DuckDB, fits against NumPy least squares."""

import numpy as np
import pytest

from strata.plans import demand, demand_sql
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def days(spark, medium_dir):
    return demand.load_days(spark, medium_dir).cache()


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_days_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(demand.load_days(spark, data_dir), data_dir, demand_sql.DEMAND_DAYS_SQL)


def _design(days):
    rows = demand.demand_design_matrix(days).orderBy("dteday").collect()
    names = rows[0]["feature_names"]
    x = np.array([r["features"] for r in rows])
    y = np.array([r["y"] for r in rows])
    keep = [i for i in range(x.shape[1]) if x[:, i].max() != x[:, i].min()]
    return [names[i] for i in keep], x[:, keep], y


def test_design_matrix_scaled_and_dummies(days):
    names, x, y = _design(days)
    assert names[:5] == demand.NUMERIC
    assert y.min() == 0.0 and y.max() == 1.0
    assert not any(n in names for n in ("season_fall", "mnth_Apr", "weekday_Fri"))  # first levels dropped


def test_ols_matches_numpy(days):
    names, x, y = _design(days)
    centred = x - x.mean(axis=0)
    inverse, rank = np.linalg.pinv(centred, rcond=1e-9), np.linalg.matrix_rank(centred, 1e-6)
    assert rank < len(names)  # season follows from month, so the least-norm fit is the one meant
    beta = inverse @ (y - y.mean())
    resid = y - y.mean() - centred @ beta
    got = {r["term"]: r for r in demand.demand_ols(days).collect()}
    assert list(got) == names + ["const"]
    assert np.allclose([got[n]["coef"] for n in names], beta, atol=1e-7)
    assert abs(got["const"]["coef"] - (y.mean() - x.mean(axis=0) @ beta)) < 1e-7
    sigma = np.sqrt((resid ** 2).sum() / (len(y) - rank - 1))
    assert np.allclose([got[n]["std_err"] for n in names], sigma * np.sqrt((inverse ** 2).sum(axis=1)), rtol=1e-5)
    r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert abs(got["const"]["r2"] - r2) < 1e-9
    m = demand.demand_fit_metrics(days).first()
    assert abs(m["r2"] - r2) < 1e-9 and abs(m["mse"] - (resid ** 2).mean()) < 1e-12
    assert demand.demand_residual_histogram(days).count() == 20


def test_vif_matches_numpy(days):
    names, x, _ = _design(days)
    got = {r["feature"]: r["vif"] for r in demand.demand_vif(days).collect()}
    for i, n in enumerate(names):
        others = np.delete(x, i, axis=1)
        coef, *_ = np.linalg.lstsq(others, x[:, i], rcond=None)
        rss = ((x[:, i] - others @ coef) ** 2).sum()
        r2 = 1 - rss / (x[:, i] ** 2).sum()
        assert got[n] is None or abs(got[n] - round(1 / (1 - r2), 2)) <= 0.011


def test_rfe_matches_numpy(days):
    names, x, y = _design(days)
    left, expected = list(range(len(names))), {}
    while len(left) > 16:
        part = x[:, left] - x[:, left].mean(axis=0)
        size = np.abs(np.linalg.pinv(part, rcond=1e-9) @ (y - y.mean()))
        expected[names[left.pop(int(np.flatnonzero(size < size.min() + 1e-9)[-1]))]] = len(left) - 15
    got = {r["feature"]: r["ranking"] for r in demand.demand_rfe(days).collect()}
    assert got == {n: expected.get(n, 1) for n in names}


def test_regression_laws(days):
    r = demand.demand_regression(days).first()
    assert abs(r["test_rmse"] - r["test_mse"] ** 0.5) < 1e-12
    assert 0 <= r["train_r2"] <= 1


def test_ols_on_a_full_rank_design(spark):
    from strata.operators.linear import gram, ols
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    y = x @ np.array([1.5, -2.0, 0.3]) + 0.7 + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)], "a double, b double, c double, y double")
    fit = ols(gram(df, ["a", "b", "c"], ["a", "b", "c"], "y"))
    xd = np.column_stack([x, np.ones(200)])
    beta, *_ = np.linalg.lstsq(xd, y, rcond=None)
    assert np.allclose(fit.coef, beta, atol=1e-9)
    resid = y - xd @ beta
    sigma2 = (resid ** 2).sum() / (200 - 4)
    se = np.sqrt(np.diag(np.linalg.inv(xd.T @ xd)) * sigma2)
    assert np.allclose(fit.std_err, se, rtol=1e-6)
    assert fit.p[0] < 1e-10
