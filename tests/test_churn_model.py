"""Churn modelling against brute force: neighbour imputation, over-sampling, PCA and the models."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.logit import fit_logit
from strata.plans import churn


def _brute_impute(frame, cols, k=3):
    ids = frame["mobile_number"].to_numpy()
    x = frame[cols].to_numpy(dtype=float)
    lo, hi = np.nanmin(x, 0), np.nanmax(x, 0)
    s = np.where(np.isnan(x), np.nan, np.where(hi > lo, (x - lo) / np.where(hi > lo, hi - lo, 1), 0.0))
    out = {}
    for i in range(len(x)):
        present = ~np.isnan(s[i])
        both = present[None, :] & ~np.isnan(s)
        cnt = both.sum(1)
        sq = (np.where(both, s - s[i], 0.0) ** 2).sum(1)
        with np.errstate(divide="ignore", invalid="ignore"):
            dist = np.where(cnt > 0, np.sqrt(sq * len(cols) / cnt), np.nan)
        for c in np.where(np.isnan(x[i]))[0]:
            ok = np.where(~np.isnan(x[:, c]) & ~np.isnan(dist))[0]
            if len(ok) == 0:
                out[(int(ids[i]), cols[c])] = float(np.nanmean(x[:, c]))
            else:
                best = ok[np.lexsort((ids[ok], dist[ok]))][:k]
                out[(int(ids[i]), cols[c])] = float(x[best, c].mean())
    return out


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_knn_impute_matches_brute_force(spark, request, which):
    subs = churn.load_subscribers(spark, request.getfixturevalue(which))
    got = {(r[0], r[1]): r[2] for r in churn.knn_impute(subs).collect()}
    frame = (churn.cohort(subs).select("mobile_number", *[F.col(c).cast("double") for c in churn.IMPUTE_COLUMNS])
             .toPandas())
    want = _brute_impute(frame, churn.IMPUTE_COLUMNS)
    assert set(got) == set(want)
    for key, v in want.items():
        assert math.isclose(got[key], v, rel_tol=1e-9, abs_tol=1e-9), key


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up subscribers, a fifth of whom churn, mostly those with a low first feature."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 6)) * [1, 10, 1, 1, 0.1, 1]
    churn = x[:, 0] + rng.normal(scale=0.7, size=400) < -1
    rows = [(i, int(c), [float(v) for v in r], [f"f{j}" for j in range(6)]) for i, (c, r) in enumerate(zip(churn, x))]
    return spark.createDataFrame(rows, "mobile_number long, churn int, features array<double>, feature_names array<string>").cache()


def _jobs(spark, name, action):
    """What ``action`` returns and the number of Spark jobs it took."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        return action(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_newton_fit_matches_numpy(made_up):
    fit = fit_logit(made_up, [0, 2, 3])
    rows = made_up.collect()
    x, y = np.c_[np.array([r["features"] for r in rows])[:, [0, 2, 3]], np.ones(400)], np.array([r["churn"] for r in rows])
    fitted = 1 / (1 + np.exp(-x @ fit.coef))
    assert np.allclose(x.T @ (fitted - y), 0, atol=1e-6)
    assert np.allclose(fit.std_err, np.sqrt(np.diag(np.linalg.inv((x * (fitted * (1 - fitted))[:, None]).T @ x))), rtol=1e-6)
    near, refit = fit.without(2), fit_logit(made_up, [0, 3])
    assert near.columns == (0, 3) and np.allclose(near.coef, refit.coef, atol=0.1)


def test_no_finite_fit(made_up):
    separated = made_up.withColumn("churn", (F.element_at("features", 1) > 0).cast("int"))
    assert fit_logit(separated, [0, 1]) is None and fit_logit(made_up.limit(0), [0]) is None
    assert fit_logit(made_up.withColumn("churn", F.lit(0)), [0]) is None
    assert fit_logit(separated, [0, 1], penalty=1.0).coef[0] > 1
