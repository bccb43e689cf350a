"""Forecasts by a model of the past: next-day rain per station, landings per launch.

Rows before a cutoff train a logistic regression; rows after it are scored. A
missing value stands at the training mean and sets an indicator of its own, so
no row is left out, and a level that training never saw sets no indicator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedupe import keep_first
from strata.operators.logit import fit_logit
from strata.plans.launches import LaunchDocuments, label_landing_outcomes, picked_launches
from strata.plans.weather import DIRECTIONS, NUMERIC
from strata.sources.tables import nan_to_null, read_table

PENALTY = 1.0


def fitted_features(train: DataFrame, numeric: Sequence[str], levels: Sequence[str]) -> list[Column]:
    """Standardised numbers with missing-value indicators, and an indicator per level that ``train`` holds.

    The ``levels`` columns have few distinct values, such as compass points or launch sites.
    """
    stats = train.agg(*[f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in numeric for name, f in (("m", F.avg), ("s", F.stddev_pop))],
                      *[F.collect_set(c).alias(f"l_{c}") for c in levels]).first()
    parts = []
    for c in numeric:
        mean, spread = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 1.0
        parts += [F.coalesce((F.col(c).cast("double") - mean) / spread, F.lit(0.0)), F.col(c).isNull().cast("double")]
    return parts + [F.coalesce((F.col(c) == level).cast("double"), F.lit(0.0)) for c in levels for level in sorted(stats[f"l_{c}"])]


def with_probability(rows: DataFrame, is_past: Column, label: Column, numeric: Sequence[str], levels: Sequence[str], out: str) -> DataFrame:
    """The rows that aren't past, with the probability that ``label`` (0 or 1) is 1.

    Past rows without a label train nothing. If all have one class, its label is
    the probability; without any, the probability is null.
    """
    past = rows.filter(is_past & label.isNotNull())
    later = rows.filter(~is_past)
    classes = [r[0] for r in past.select(label.cast("double")).distinct().collect()]
    if len(classes) < 2:
        return later.withColumn(out, F.lit(classes[0] if classes else None).cast("double"))
    features = F.array(*fitted_features(past, numeric, levels))
    train = past.select(features.alias("features"), label.cast("double").alias("label")).checkpoint()
    width = len(train.select("features").first()[0])
    fit = fit_logit(train, range(width), PENALTY, label="label")
    if fit is None:
        raise RuntimeError("the logistic regression did not converge")
    return later.withColumn("_features", features).withColumn(out, fit.probability("_features")).drop("_features")


def rain_forecast(obs: DataFrame, start: str = "2016-01-01") -> DataFrame:
    """The chance of rain tomorrow for each station and day from ``start`` on."""
    days = keep_first(nan_to_null(obs), ["obs_date", "location"], [])
    turn = F.dayofyear("obs_date") * (2 * 3.141592653589793 / 365.25)
    rows = (days.withColumn("_sin", F.sin(turn)).withColumn("_cos", F.cos(turn))
            .withColumn("_fall", F.col("pressure3pm") - F.col("pressure9am")).checkpoint())
    rain = F.when(F.col("raintomorrow") == "Yes", 1).when(F.col("raintomorrow") == "No", 0)
    scored = with_probability(rows, F.col("obs_date") < F.lit(start).cast("date"), rain, [*NUMERIC, "_sin", "_cos", "_fall"],
                              [*DIRECTIONS, "raintoday"], "rain_probability")
    return scored.select("obs_date", "location", "rain_probability",
                         F.when(F.col("rain_probability") > 0.5, "Yes").when(F.col("rain_probability").isNotNull(), "No").alias("predicted"),
                         "raintomorrow")


def landing_forecast(docs: LaunchDocuments, cutoff: str = "2020-11-13") -> DataFrame:
    """The chance of a landing for each launch after ``cutoff``, from what is known before it starts.

    How often a core was reused in the end would give its landings away, so it is no input.
    """
    launches = label_landing_outcomes(picked_launches(docs)).checkpoint()
    scored = with_probability(launches, F.col("date") <= F.lit(cutoff).cast("date"), F.col("class"),
                              ["payloadmass", "flights", "gridfins", "reused", "legs", "block"],
                              ["orbit", "launchsite", "boosterversion", "landingpad"], "landing_probability")
    return scored.select(F.col("doc_id").alias("launch_id"), "date", "landing_probability",
                         F.when(F.col("landing_probability").isNotNull(), (F.col("landing_probability") > 0.5).cast("int")).alias("predicted"),
                         "class")


# ---------------------------------------------------------------- jobs

def rain_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain_forecast(read_table(spark, data_dir, "weather_obs"))


def landing_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_forecast(LaunchDocuments.load(spark, data_dir))
