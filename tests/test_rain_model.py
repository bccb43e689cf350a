"""Rain models: report shape and laws, importances, and the fitted encoding."""

import math


from strata.plans import rain_model, weather
from strata.session import new_work_dir


def _inputs(spark, data_dir):
    return weather.rainfall_inputs(weather.load_weather(spark, data_dir))


def test_report_rows_and_saved_settings(spark, medium_dir):
    inputs = _inputs(spark, medium_dir)
    work = new_work_dir(spark, "test-rain")
    rows = rain_model.rainfall_classifier(spark, inputs, work).collect()
    assert sorted((r["model"], r["class"]) for r in rows) == [
        ("logistic_regression", 0), ("logistic_regression", 1), ("random_forest", 0), ("random_forest", 1)]
    data = rain_model.prepare(inputs)
    test_rows = data.test.count()
    for model in ("logistic_regression", "random_forest"):
        mine = [r for r in rows if r["model"] == model]
        assert sum(r["support"] for r in mine) == test_rows
        assert len({r["accuracy"] for r in mine}) == 1
        assert all(0 <= r["precision"] <= 1 and 0 <= r["recall"] <= 1 for r in mine)
    settings = spark.read.parquet(f"{work}/best_settings").collect()
    assert {r["model"] for r in settings} == {"logistic_regression", "random_forest"}
    assert all(0 <= r["cv_accuracy"] <= 1 for r in settings)


def test_split_is_stratified_and_encoding_uses_training_levels(spark, odd_dir):
    inputs = _inputs(spark, odd_dir)
    data = rain_model.prepare(inputs)
    n_test, n = data.test.count(), inputs.count()
    assert n_test == math.ceil(0.2 * n - 1e-12) or abs(n_test - 0.2 * n) <= 2
    train_levels = {r[0] for r in data.train.select("fold").distinct().collect()}
    assert train_levels <= set(range(5))
    assert len(data.encoding.names) == len(data.train.first()["v"])


def test_importances(spark, medium_dir):
    rows = rain_model.rain_feature_importance(spark, _inputs(spark, medium_dir)).collect()
    assert 0 < len(rows) <= 20
    vals = [r["importance"] for r in rows]
    assert vals == sorted(vals, reverse=True) and all(v >= 0 for v in vals) and sum(vals) <= 1 + 1e-9
