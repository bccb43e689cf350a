"""Daily demand regression on the retail rental lines.

A day's demand is its number of rental lines; its calendar codes, same-day
sales and rental mix are the features. The design matrix is built with
native expressions; every fit is solved from one Gram-matrix aggregate
(``strata.operators.linear``), so the rows are read once per design and the
solver works on a matrix sized by the feature count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.linear import Gram, gram, ols, predictions, rfe, uncentred_vif
from strata.operators.stats import equal_width_histogram
from strata.sources.tables import read_tables

SEASONS = {1: "spring", 2: "summer", 3: "fall", 4: "winter"}
MONTHS = {i + 1: m for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug",
                                          "Sep", "Oct", "Nov", "Dec"])}
WEEKDAYS = {i: d for i, d in enumerate(["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"])}
NUMERIC = ["yr", "workingday", "sale_lines", "avg_duration", "weekly_share"]
CODED = [("season", SEASONS), ("mnth", MONTHS), ("weekday", WEEKDAYS)]


def demand_days(transactions: DataFrame, lines: DataFrame, base_year: int = 2023) -> DataFrame:
    """One row per date with a rental line: calendar codes, sales, rental mix and count."""
    tx = transactions.select("tid", "kind", "tdate").distinct()
    dated = lines.distinct().join(tx, ["tid", "kind"])
    rental = F.col("kind") == "rental"
    per_day = dated.groupBy("tdate").agg(
        F.count_if(F.col("kind") == "sale").alias("sale_lines"),
        F.avg(F.when(rental, F.col("duration"))).alias("avg_duration"),
        F.try_divide(F.count_if(rental & (F.col("rentaltype") == "W")).cast("double"),
                     F.count_if(rental & F.col("rentaltype").isNotNull())).alias("weekly_share"),
        F.count_if(rental).alias("cnt"))
    m = F.month("tdate")
    dow = F.dayofweek("tdate") - 1
    return per_day.filter(F.col("cnt") > 0).select(
        F.col("tdate").alias("dteday"),
        F.when(m.isin(3, 4, 5), 1).when(m.isin(6, 7, 8), 2).when(m.isin(9, 10, 11), 3).otherwise(4).alias("season"),
        (F.year("tdate") - base_year).alias("yr"), m.alias("mnth"), dow.cast("int").alias("weekday"),
        F.when(dow.between(1, 5), 1).otherwise(0).alias("workingday"),
        F.col("sale_lines").cast("long"), "avg_duration", "weekly_share", F.col("cnt").cast("long"))


def load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "transactions", "transaction_lines")
    return demand_days(t["transactions"], t["transaction_lines"])


def _recoded(days: DataFrame) -> DataFrame:
    out = days.dropna()
    for col, mapping in CODED:
        pairs = []
        for k, v in mapping.items():
            pairs += [F.lit(k), F.lit(v)]
        out = out.withColumn(col, F.element_at(F.create_map(*pairs), F.col(col)))
    return out


class DesignSpec:
    """Min-max ranges and dummy levels fitted on some rows, applied to any rows."""

    def __init__(self, fit_rows: DataFrame):
        rec = _recoded(fit_rows)
        stats = rec.agg(*[F.min(c).alias(f"mn_{c}") for c in NUMERIC + ["cnt"]],
                        *[F.max(c).alias(f"mx_{c}") for c in NUMERIC + ["cnt"]]).first()
        self.ranges = {c: (stats[f"mn_{c}"], stats[f"mx_{c}"]) for c in NUMERIC + ["cnt"]}
        self.levels = {}
        for col, _ in CODED:
            levels = sorted(r[0] for r in rec.select(col).distinct().collect())
            self.levels[col] = levels[1:]

    def scaled(self, c: str) -> Column:
        mn, mx = self.ranges[c]
        if mn is None or mx == mn:
            return F.lit(0.0)
        return (F.col(c).cast("double") - F.lit(float(mn))) / F.lit(float(mx - mn))

    @property
    def names(self) -> list[str]:
        return NUMERIC + [f"{col}_{lv}" for col, _ in CODED for lv in self.levels[col]]

    def columns(self) -> list[Column]:
        cols = [self.scaled(c) for c in NUMERIC]
        for col, _ in CODED:
            cols += [F.when(F.col(col) == lv, 1.0).otherwise(0.0) for lv in self.levels[col]]
        return cols

    def apply(self, days: DataFrame) -> DataFrame:
        """One row per day: dteday, one column per feature (by name) and y."""
        rec = _recoded(days)
        return rec.select("dteday", *[c.alias(n) for c, n in zip(self.columns(), self.names)],
                          self.scaled("cnt").alias("y"))


def demand_design_matrix(days: DataFrame) -> DataFrame:
    spec = DesignSpec(days)
    wide = spec.apply(days)
    return wide.select("dteday", F.array(*[F.col(n) for n in spec.names]).alias("features"),
                       F.array(*[F.lit(n) for n in spec.names]).alias("feature_names"), "y")


def _design_gram(days: DataFrame) -> tuple[DataFrame, Gram]:
    """Design rows and their Gram matrix, leaving out features constant across the rows."""
    spec = DesignSpec(days)
    wide = spec.apply(days)
    spread = wide.agg(*[(F.max(n) - F.min(n)).alias(n) for n in spec.names]).first()
    kept = [n for n in spec.names if spread[n] is not None and spread[n] != 0]
    return wide, gram(wide, kept, kept, "y")


def _number(x: float) -> float | None:
    """``x`` for a nullable column: NaN is null."""
    return None if math.isnan(x) else float(x)


def _fit_rows(fit, spark: SparkSession) -> DataFrame:
    schema = "term string, coef double, std_err double, t double, p_value double, r2 double, adj_r2 double"
    if fit is None:
        return spark.createDataFrame([], schema)
    rows = [(term, *map(_number, (c, s, t, p, fit.r2, fit.adj_r2)))
            for term, c, s, t, p in zip(fit.terms, fit.coef, fit.std_err, fit.t, fit.p)]
    return spark.createDataFrame(rows, schema)


def demand_ols(days: DataFrame) -> DataFrame:
    _, g = _design_gram(days)
    return _fit_rows(ols(g), days.sparkSession)


def demand_vif(days: DataFrame) -> DataFrame:
    _, g = _design_gram(days)
    vif = uncentred_vif(g)
    rows = [(f, None if v is None else _half_up_2(v)) for f, v in vif.items()]
    return days.sparkSession.createDataFrame(rows, "feature string, vif double")


def _half_up_2(x: float) -> float:
    from decimal import ROUND_HALF_UP, Decimal
    x = float(x)
    if not math.isfinite(x):
        return x  # an exactly collinear feature has an infinite VIF
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def demand_rfe(days: DataFrame, keep: int = 16) -> DataFrame:
    _, g = _design_gram(days)
    ranking = rfe(g, keep)
    return days.sparkSession.createDataFrame(
        [(f, r == 1, r) for f, r in ranking.items()], "feature string, selected boolean, ranking int")


def _residual_pass(wide: DataFrame, fit) -> DataFrame:
    return wide.select((F.col("y") - predictions(fit, fit.terms[:-1])).alias("residual"), "y")


def demand_fit_metrics(days: DataFrame) -> DataFrame:
    wide, g = _design_gram(days)
    fit = ols(g)
    spark = days.sparkSession
    if fit is None:
        return spark.createDataFrame([], "mse double, rmse double, r2 double")
    res = _residual_pass(wide, fit)
    s = res.agg(F.avg(F.col("residual") ** 2).alias("mse"), F.sum(F.col("residual") ** 2).alias("sse"),
                F.var_pop("y").alias("vy"), F.count(F.lit(1)).alias("n")).first()
    r2 = 1 - s["sse"] / (s["vy"] * s["n"]) if s["vy"] else None
    return spark.createDataFrame([(s["mse"], math.sqrt(s["mse"]), r2)], "mse double, rmse double, r2 double")


def demand_residual_histogram(days: DataFrame, bins: int = 20) -> DataFrame:
    wide, g = _design_gram(days)
    fit = ols(g)
    if fit is None:
        return days.sparkSession.createDataFrame([], "bin int, lo double, hi double, rows long, density double")
    return equal_width_histogram(_residual_pass(wide, fit), "residual", bins)


def demand_regression(days: DataFrame, test_size: float = 0.3, seed: int = 100, keep: int = 16,
                      out_dir: str | None = None) -> DataFrame:
    """Split, scale on training days only, eliminate to ``keep`` features, fit, score held-out days."""
    from strata.plans.weather import train_test_split
    spark = days.sparkSession
    split = train_test_split(days, ["dteday"], test_size, seed)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    spec = DesignSpec(train)
    wide_train = spec.apply(train)
    spread = wide_train.agg(*[(F.max(n) - F.min(n)).alias(n) for n in spec.names]).first()
    usable = [n for n in spec.names if spread[n] not in (None, 0)]
    g = gram(wide_train, usable, usable, "y")
    ranking = rfe(g, keep)
    chosen = [f for f in usable if ranking[f] == 1]
    fit = ols(g.sub(chosen))
    schema = "train_r2 double, train_adj_r2 double, test_r2 double, test_mse double, test_rmse double"
    if fit is None:
        return spark.createDataFrame([], schema)
    scored = spec.apply(test).select("dteday", "y", predictions(fit, chosen).alias("pred"))
    s = scored.agg(F.avg((F.col("y") - F.col("pred")) ** 2).alias("mse"),
                   F.sum((F.col("y") - F.col("pred")) ** 2).alias("sse"),
                   F.var_pop("y").alias("vy"), F.count(F.lit(1)).alias("n")).first()
    if out_dir:
        _fit_rows(fit, spark).write.mode("errorifexists").parquet(f"{out_dir}/coefficients")
        (scored.withColumn("residual", F.col("y") - F.col("pred"))
         .write.mode("errorifexists").parquet(f"{out_dir}/test_residuals"))
    test_r2 = 1 - s["sse"] / (s["vy"] * s["n"]) if s["vy"] else None
    mse = s["mse"]
    return spark.createDataFrame(
        [(_number(fit.r2), _number(fit.adj_r2), test_r2, mse, None if mse is None else math.sqrt(mse))], schema)


def compare_feature_sets(days: DataFrame, keep: int = 16, fits: int = 10) -> DataFrame:
    """Ten fits: the eliminated set, then each time without the least significant feature.

    Every fit reports its coefficients, p-values, uncentred VIF, R2 and
    adjusted R2; all ten are solved from the same Gram matrix.
    """
    _, g = _design_gram(days)
    ranking = rfe(g, keep)
    current = [f for f in g.names if ranking[f] == 1]
    rows = []
    for step in range(1, fits + 1):
        if not current:
            break
        sub = g.sub(current)
        fit = ols(sub)
        if fit is None:
            break
        vif = uncentred_vif(sub)
        for term, c, p in zip(fit.terms, fit.coef, fit.p):
            v = vif.get(term)
            rows.append((step, term, float(c), _number(p), None if v is None else _half_up_2(v),
                         _number(fit.r2), _number(fit.adj_r2)))
        worst = max(range(len(current)), key=lambda i: (_number(fit.p[i]) or 0.0, i))
        current = current[:worst] + current[worst + 1:]
    return days.sparkSession.createDataFrame(
        rows, "fit int, term string, coef double, p_value double, vif double, r2 double, adj_r2 double")


# ---------------------------------------------------------------- jobs

def demand_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_days(spark, data_dir)


def demand_design_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_design_matrix(load_days(spark, data_dir).checkpoint())


def demand_ols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_ols(load_days(spark, data_dir).checkpoint())


def demand_vif_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_vif(load_days(spark, data_dir).checkpoint())


def demand_rfe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_rfe(load_days(spark, data_dir).checkpoint())


def demand_fit_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_fit_metrics(load_days(spark, data_dir).checkpoint())


def demand_residual_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_residual_histogram(load_days(spark, data_dir).checkpoint())


def demand_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.session import new_work_dir
    return demand_regression(load_days(spark, data_dir).checkpoint(), out_dir=new_work_dir(spark, "demand"))


def compare_feature_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_feature_sets(load_days(spark, data_dir).checkpoint())
