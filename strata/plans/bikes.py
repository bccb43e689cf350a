"""Daily bike hires: one regression per city on calendar and weather.

A city's rows are never gathered. One aggregate sums the products of all
columns by city, apart for training and held-out days; scaling, fit and scores
follow from these sums, whose size does not depend on the number of days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.linear import Gram, least_norm_fit, ols
from strata.session import new_work_dir
from strata.sources.tables import read_table

LEVELS = [("season", 1), ("season", 2), ("season", 4), ("weathersit", 2), ("weathersit", 3), ("weathersit", 4)]
FEATURES = ["yr", "holiday", "atemp", "hum", "windspeed", *(f"{c}_{level}" for c, level in LEVELS)]
SCALED = {"atemp", "hum", "windspeed", "cnt"}
USED = ["city_id", "dteday", "season", "weathersit", "yr", "holiday", "atemp", "hum", "windspeed", "cnt"]
TERMS = "city_id long, term string, coef double, std_err double, p_value double, train_r2 double, test_r2 double, reason string"


def city_sums(days: DataFrame) -> DataFrame:
    """Per city and part (``held`` out or not): sums of products, and each column's bounds.

    Copies count once, and days with a missing value not at all. Every third
    day of a month is held out.
    """
    rows = days.distinct().dropna(subset=USED).select(
        "city_id", (F.dayofmonth("dteday") % 3 == 0).alias("held"), F.lit(1.0).alias("const"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES[:5]],
        *[(F.col(c) == level).cast("double").alias(f"{c}_{level}") for c, level in LEVELS], F.col("cnt").cast("double").alias("cnt"))
    names = ["const", *FEATURES, "cnt"]
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    return rows.groupBy("city_id", "held").agg(F.array(*products).alias("products"), F.array(*map(F.min, names)).alias("low"),
                                               F.array(*map(F.max, names)).alias("high"))


def _symmetric(products: np.ndarray) -> np.ndarray:
    size = len(FEATURES) + 2
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = products
    return matrix + np.triu(matrix, 1).T


def city_terms(city: int, parts: dict[bool, dict]) -> list[tuple]:
    """The rows of TERMS for one city; a single one with a ``reason`` if it has no model."""
    none = lambda reason: [(city, None, None, None, None, None, None, reason)]
    if False not in parts:
        return none("no training days")
    low, high = (np.array(parts[False][bound]) for bound in ("low", "high"))
    if low[-1] == high[-1]:
        return none("constant hires")
    # Scaling to the training bounds, as a linear map of (1, features, hires).
    scale = np.eye(len(low))
    for i, name in enumerate([*FEATURES, "cnt"], 1):
        if name in SCALED and high[i] > low[i]:
            scale[i, i] = 1 / (high[i] - low[i])
            scale[i, 0] = -low[i] * scale[i, i]
    sums = {held: scale @ _symmetric(np.array(part["products"])) @ scale.T for held, part in parts.items()}
    train = Gram(FEATURES, sums[False], int(round(sums[False][0, 0])))
    train = train.sub([name for i, name in enumerate(FEATURES, 1) if high[i] > low[i]])
    if train.n <= len(train.names) + 1:
        return none("too few training days")
    if least_norm_fit(train)[3] < len(train.names):
        return none("linearly dependent features")
    fit, test_r2 = ols(train), None
    if True in parts and parts[True]["low"][-1] < parts[True]["high"][-1]:
        used = [0, *(1 + FEATURES.index(name) for name in train.names), len(FEATURES) + 1]
        test, error = sums[True][np.ix_(used, used)], np.array([fit.coef[-1], *fit.coef[:-1], -1.0])
        test_r2 = float(1 - error @ test @ error / (test[-1, -1] - test[0, -1] ** 2 / test[0, 0]))
    return [(city, term, float(c), float(s), None if np.isnan(p) else float(p), float(fit.r2), test_r2, None)
            for term, c, s, p in zip(fit.terms, fit.coef, fit.std_err, fit.p)]


def city_demand_models(days: DataFrame, folder: str) -> DataFrame:
    """Coefficients and fit of every city's model, written to ``folder``/models.

    Cities without a model are listed with the reason in ``folder``/without_model.
    """
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for city, parts in zip(batch["city_id"], batch["parts"])
                    for row in city_terms(city, {part["held"]: part for part in parts})]
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in TERMS.split(", ")])

    # Two parts at most for each city.
    parts = city_sums(days).groupBy("city_id").agg(F.collect_list(F.struct("held", "products", "low", "high")).alias("parts"))
    terms = parts.mapInPandas(solve, TERMS).checkpoint()
    terms.filter("reason is not null").select("city_id", "reason").write.parquet(f"{folder}/without_model")
    terms.filter("reason is null").drop("reason").write.parquet(f"{folder}/models")
    return days.sparkSession.read.parquet(f"{folder}/models")


def city_demand_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_demand_models(read_table(spark, data_dir, "bike_days"), new_work_dir(spark, "city-demand"))
