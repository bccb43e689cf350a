"""Forecasts: later results stay unseen, odd rows are scored, and the ranking beats its floor."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from strata.plans import forecasts
from strata.sources.tables import read_table


def _auc(rows, score, label):
    known = rows.filter(label.isNotNull()).select(F.col(score).alias("s"), label.cast("double").alias("y"))
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y").evaluate(known)


def test_rankings_beat_their_floors(spark, data_root):
    large = os.path.join(data_root, "sf0.1")
    rain = forecasts.rain_forecast_job(spark, large)
    assert _auc(rain, "rain_probability", F.when(F.col("raintomorrow").isNotNull(), (F.col("raintomorrow") == "Yes").cast("int"))) >= 0.8
    assert _auc(forecasts.landing_forecast_job(spark, large), "landing_probability", F.col("class")) >= 0.75


def _chances(forecast):
    return {(r["obs_date"], r["location"]): r["rain_probability"] for r in forecast.collect()}


def test_later_rain_changes_no_chance(spark, small_dir):
    obs = read_table(spark, small_dir, "weather_obs").checkpoint()
    later = F.col("obs_date") >= F.lit("2016-01-01").cast("date")
    turned = obs.withColumn("raintomorrow", F.when(later, "Yes").otherwise(F.col("raintomorrow")))
    found, again = _chances(forecasts.rain_forecast(obs)), _chances(forecasts.rain_forecast(turned))
    assert len(found) == obs.filter(later).select("obs_date", "location").distinct().count() > 0
    assert found == pytest.approx(again) and all(0 <= p <= 1 for p in found.values())


def test_one_class_and_no_training_rows(spark, odd_dir):
    obs = read_table(spark, odd_dir, "weather_obs")
    early = F.col("obs_date") < F.lit("2016-01-01").cast("date")
    for rain, chance in (("Yes", 1.0), ("No", 0.0)):
        rows = forecasts.rain_forecast(obs.withColumn("raintomorrow", F.when(early, rain)))
        assert {tuple(r) for r in rows.select("rain_probability", "predicted").distinct().collect()} == {(chance, rain)}
    rows = forecasts.rain_forecast(obs.filter(~early))
    assert {tuple(r) for r in rows.select("rain_probability", "predicted").distinct().collect()} == {(None, None)}


def test_unknown_levels_and_missing_values_are_scored(spark):
    rows = spark.createDataFrame([(i, i < 90, int(i % 3 == 0), float(i % 3), "ab"[i % 2]) for i in range(90)]
                                 + [(90, False, None, None, None), (91, False, None, 0.0, "new")],
                                 "id int, past boolean, y int, x double, kind string")
    found = forecasts.with_probability(rows, F.col("past"), F.col("y"), ["x"], ["kind"], "p").orderBy("id").collect()
    assert len(found) == 2 and all(0 < r["p"] < 1 for r in found) and found[1]["p"] > 0.7
