"""Weather jobs against DuckDB statements, and split/fold properties."""

import math

import pytest
from pyspark.sql import functions as F

from strata.plans import weather as W
from strata.plans import weather_sql
from tests.oracle import assert_same

CASES = {
    "rainfall_inputs": W.rainfall_inputs,
    "rain_share_by_location": W.rain_share_by_location,
    "weather_describe": W.weather_describe,
    "weather_correlation": W.weather_correlation,
    "minmax_scale": W.minmax_scale,
    "standard_scale": W.standard_scale,
    "one_hot_fitted": W.one_hot_fitted,
    "impute_mean": W.impute_mean,
    "box_stats": W.box_stats,
    "rain_confusion_matrix": lambda w: W.confusion_counts(W.scored_rain(W.rainfall_inputs(w))),
    "rain_classification_report": lambda w: W.classification_report(W.scored_rain(W.rainfall_inputs(w))),
    "rain_roc_curve": lambda w: W.roc_curve(W.scored_rain(W.rainfall_inputs(w))),
    "rain_roc_auc": lambda w: W.roc_auc(W.scored_rain(W.rainfall_inputs(w))),
    "rain_threshold_sweep": lambda w: W.threshold_sweep(W.scored_rain(W.rainfall_inputs(w))),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    w = W.load_weather(spark, data_dir)
    assert_same(CASES[name](w), data_dir, getattr(weather_sql, name.upper() + "_SQL"))


def test_stratified_split_and_folds(spark, medium_dir):
    rows = W.rainfall_inputs(W.load_weather(spark, medium_dir))
    split = W.stratified_split(rows, ["obs_date", "location"], "raintoday", 0.2, 42)
    n = rows.count()
    counts = {(r["raintoday"], r["split"]): r["count"] for r in split.groupBy("raintoday", "split").count().collect()}
    assert sum(v for (c, s), v in counts.items() if s == "test") == math.ceil(n * 0.2)
    for c in {c for c, _ in counts}:
        total = counts.get((c, "test"), 0) + counts.get((c, "train"), 0)
        assert abs(counts.get((c, "test"), 0) - total * 0.2) <= 1
    again = W.stratified_split(rows.repartition(3), ["obs_date", "location"], "raintoday", 0.2, 42)
    assert sorted(map(tuple, split.select("obs_date", "location", "split").collect())) == \
        sorted(map(tuple, again.select("obs_date", "location", "split").collect()))
    folds = W.stratified_folds(rows, ["obs_date", "location"], "raintoday", 5, 42)
    sizes = folds.groupBy("raintoday", "fold").count().collect()
    for c in {r["raintoday"] for r in sizes}:
        s = [r["count"] for r in sizes if r["raintoday"] == c]
        assert max(s) - min(s) <= 1


def test_train_test_split_exact_count(spark, medium_dir):
    from strata.sources.tables import read_table
    subs = read_table(spark, medium_dir, "subscribers").select("mobile_number").distinct()
    split = W.train_test_split(subs, ["mobile_number"], 0.3, 100)
    n = subs.count()
    assert split.filter(F.col("split") == "test").count() == math.ceil(n * 0.3)
    assert split.count() == n


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_first_readings_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(W.station_first_readings_job(spark, data_dir), data_dir, weather_sql.STATION_FIRST_READINGS_SQL)
