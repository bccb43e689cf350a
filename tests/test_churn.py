"""Churn preparation against DuckDB statements, and density against NumPy."""

import math

import numpy as np
import pytest

from strata.plans import churn, churn_sql
from tests.oracle import assert_same

CASES = ["drop_constant_columns", "null_profile", "impute_by_rule", "high_value_cohort",
         "label_inactivity", "churn_by_tenure_band", "value_histogram"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    subs = churn.load_subscribers(spark, data_dir)
    assert_same(getattr(churn, name)(subs), data_dir, getattr(churn_sql, name.upper() + "_SQL"))


def test_density_matches_numpy(spark, medium_dir):
    subs = churn.load_subscribers(spark, medium_dir)
    got = churn.density_curve(subs).orderBy("i").collect()
    x = np.array([r[0] for r in subs.distinct().select("arpu_6").collect() if r[0] is not None])
    h = x.std(ddof=1) * len(x) ** (-1 / 5)
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    dens = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    assert np.allclose([r["x"] for r in got], grid)
    assert np.allclose([r["density"] for r in got], dens, rtol=1e-9)


def test_approx_threshold_rank(spark, medium_dir):
    from pyspark.sql import functions as F
    subs = churn.load_subscribers(spark, medium_dir)
    t = churn.approx_spend_threshold(subs).first()["threshold"]
    ruled = churn.apply_recharge_rules(subs.distinct()).withColumn("s", churn.mean_spend_col())
    vals = np.array([r[0] for r in ruled.filter(F.col("s").isNotNull()).select("s").collect()])
    rank = (vals < t).sum()
    assert abs(rank - 0.7 * len(vals)) <= 0.01 * len(vals) + 1


def test_quantile_of_one_to_four(spark):
    from strata.operators.stats import exact_quantile_value
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert math.isclose(exact_quantile_value(df, "v", 0.7), 3.1)
