"""Predicting the day's rain: a tuned random forest against a tuned logistic regression.

The model input is ``rainfall_inputs`` with label ``raintoday = 'Yes'``. A
seeded stratified 80/20 split keeps each class's test share; numeric columns
are standardised with the training mean and population deviation, categorical
columns one-hot encoded over the training levels (unseen levels give zeros).
Both searches run Spark ML's ``CrossValidator`` over five stratified folds
fixed by a fold column, pick the best mean accuracy and refit it on all
training rows. Encoding statistics are a handful of numbers per column, read
once and applied as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.weather import (DIRECTIONS, NUMERIC, classification_report, load_weather, rainfall_inputs,
                                  stratified_folds, stratified_split)
from strata.session import new_work_dir

CATEGORICAL = ["location", "season", *DIRECTIONS, "rainyesterday"]
KEYS = ["obs_date", "location"]
SEED = 42
# Spark trees stop at depth 30, so "no depth limit" is the deepest tree Spark grows.
UNLIMITED_DEPTH = 30


@dataclass
class Encoding:
    names: list[str]
    column: Column


def fit_encoding(train: DataFrame) -> Encoding:
    """Standardised numeric columns followed by one-hot indicators, named as encoded."""
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC]).first()
    parts: list[Column] = []
    names: list[str] = []
    for c in NUMERIC:
        m, s = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"]
        parts.append(F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s))
        names.append(c)
    # Distinct training levels per categorical column: a short list each.
    levels = {c: [r[0] for r in train.select(c).distinct().orderBy(c).collect() if r[0] is not None]
              for c in CATEGORICAL}
    for c in CATEGORICAL:
        for lv in levels[c]:
            parts.append(F.when(F.col(c) == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)))
            names.append(f"{c}_{lv}")
    return Encoding(names, array_to_vector(F.array(*[p.cast("double") for p in parts])))


@dataclass
class RainData:
    train: DataFrame
    test: DataFrame
    encoding: Encoding


def prepare(inputs: DataFrame, seed: int = SEED) -> RainData:
    # The inputs are read many times by the searches: cut their lineage once.
    labelled = inputs.withColumn("label", (F.col("raintoday") == "Yes").cast("int")).checkpoint()
    split = stratified_split(labelled, KEYS, "label", 0.2, seed).checkpoint()
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    enc = fit_encoding(train)
    n = train.count()
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    balanced = F.lit(1.0)
    for c, k in counts.items():
        balanced = F.when(F.col("label") == c, F.lit(n / (len(counts) * k))).otherwise(balanced)
    folds = stratified_folds(train, KEYS, "label", 5, seed)
    train_rows = folds.select(enc.column.alias("v"), F.col("label").cast("double").alias("label"), "fold",
                              F.lit(1.0).alias("w_none"), balanced.alias("w_balanced")).checkpoint()
    test_rows = test.select(*KEYS, enc.column.alias("v"), F.col("label").cast("double").alias("label"))
    return RainData(train_rows, test_rows, enc)


def _search(estimator, grid, data: RainData):
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid,
                        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
                        foldCol="fold", numFolds=5, parallelism=4, seed=SEED)
    model = cv.fit(data.train)
    best = max(range(len(grid)), key=lambda i: model.avgMetrics[i])
    settings = ", ".join(f"{p.name}={v}" for p, v in sorted(grid[best].items(), key=lambda kv: kv[0].name))
    return model.bestModel, settings, float(model.avgMetrics[best])


def tune_forest(data: RainData):
    rf = RandomForestClassifier(featuresCol="v", labelCol="label", seed=SEED)
    # Minimum split sizes 2 and 5 expressed as Spark's minimum rows per child (ceil(split / 2)).
    grid = (ParamGridBuilder().addGrid(rf.numTrees, [50, 100])
            .addGrid(rf.maxDepth, [UNLIMITED_DEPTH, 10, 20])
            .addGrid(rf.minInstancesPerNode, [1, 3]).build())
    return _search(rf, grid, data)


def tune_logistic(data: RainData):
    n = data.train.count()
    # C = 1 in the usual (sum of losses) scale is a penalty of 1 / n on the mean loss.
    lr = LogisticRegression(featuresCol="v", labelCol="label", regParam=1.0 / n, maxIter=200,
                            standardization=False)
    grid = (ParamGridBuilder().addGrid(lr.elasticNetParam, [1.0, 0.0])
            .addGrid(lr.weightCol, ["w_none", "w_balanced"]).build())
    return _search(lr, grid, data)


def _report(model, name: str, data: RainData) -> DataFrame:
    scored = model.transform(data.test).select(F.col("label").cast("int").alias("label"),
                                               F.col("prediction").alias("score"))
    rep = classification_report(scored, 0.5)
    acc = rep.filter(F.col("row") == "accuracy").select(F.col("precision").alias("accuracy"))
    return (rep.filter(F.col("row").isin("0", "1")).crossJoin(acc)
            .select(F.lit(name).alias("model"), F.col("row").cast("int").alias("class"), "precision", "recall",
                    "f1", "support", "accuracy"))


def rainfall_classifier(spark: SparkSession, inputs: DataFrame, work_dir: str) -> DataFrame:
    data = prepare(inputs)
    forest, f_settings, f_cv = tune_forest(data)
    logit, l_settings, l_cv = tune_logistic(data)
    (spark.createDataFrame([("random_forest", f_settings, f_cv), ("logistic_regression", l_settings, l_cv)],
                           "model string, best_params string, cv_accuracy double")
     .write.mode("overwrite").parquet(f"{work_dir}/best_settings"))
    return _report(forest, "random_forest", data).unionByName(_report(logit, "logistic_regression", data))


def rain_feature_importance(spark: SparkSession, inputs: DataFrame, top: int = 20) -> DataFrame:
    data = prepare(inputs)
    forest, _, _ = tune_forest(data)
    weights = forest.featureImportances.toArray()
    rows = sorted(zip(data.encoding.names, map(float, weights)), key=lambda kv: (-kv[1], kv[0]))[:top]
    return spark.createDataFrame(rows, "feature string, importance double")


def rainfall_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = rainfall_inputs(load_weather(spark, data_dir))
    return rainfall_classifier(spark, inputs, new_work_dir(spark, "rain-models"))


def rain_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain_feature_importance(spark, rainfall_inputs(load_weather(spark, data_dir)))
