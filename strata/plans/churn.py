"""Telecom churn preparation: profiling, rule imputation, the high-value cohort,
the inactivity label, tenure bands and the feature table.

Subscribers come as one row per subscriber and extract; exact copies count
once, after which ``mobile_number`` identifies a row. Month suffixes 6-9 are
four consecutive months; month 9 only defines the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import cut_right_closed, round_half_even, row_sum
from strata.operators.dedupe import keep_first
from strata.operators.neighbours import k_nearest_for_gaps
from strata.operators.stats import equal_width_histogram, exact_quantile_value, gaussian_kde
from strata.sources.tables import read_table

MONTHS = (6, 7, 8, 9)
MONTHLY = ["arpu", "total_rech_num", "total_rech_amt", "total_rech_data", "max_rech_data",
           "av_rech_amt_data", "total_ic_mou", "total_og_mou", "vol_2g_mb", "vol_3g_mb"]
RECHARGE_DATES = ["date_of_last_rech", "date_of_last_rech_data"]
USAGE = ["total_ic_mou", "total_og_mou", "vol_2g_mb", "vol_3g_mb"]
TENURE_EDGES = [0, 6, 12, 24, 60, float("inf")]
TENURE_LABELS = ["0-6 Months", "6-12 Months", "1-2 Yrs", "2-5 Yrs", "5 Yrs and above"]
RECHARGE_EDGES = [-1, 0, 10, 25, float("inf")]
RECHARGE_LABELS = ["No_Recharge", "<=10_Recharges", "10-25_Recharges", ">25_Recharges"]


def load_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def distinct_subscribers(subs: DataFrame) -> DataFrame:
    return subs.distinct()


def subscriber_months(subs: DataFrame) -> DataFrame:
    """One row per subscriber and month, with the month's measures and real dates.

    Text that is no date of the form month/day/year becomes null.
    """
    def value(name, month):
        c = F.col(f"{name}_{month}")
        return (F.try_to_timestamp(c, F.lit("M/d/yyyy")).cast("date") if name in RECHARGE_DATES else c).alias(name)

    names = [*MONTHLY, *RECHARGE_DATES]
    months = F.array(*[F.struct(F.lit(m).alias("month"), *[value(c, m) for c in names]) for m in MONTHS])
    wide = subs.select("mobile_number", *[f"{c}_{m}" for c in names for m in MONTHS])
    return keep_first(wide, ["mobile_number"], []).select("mobile_number", F.inline(months))


def drop_constant_columns(subs: DataFrame) -> DataFrame:
    """Columns whose non-null values are all equal (entirely null columns stay)."""
    cols = subs.columns
    one = subs.agg(*[((F.count(c) > 0) & (F.min(c) == F.max(c))).alias(c) for c in cols])
    return (one.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("k"))
                                           for c in cols])).alias("x"))
            .filter(F.col("x.k")).select("x.column_name"))


def null_profile(subs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Null count and share of every column over all rows; NaN counts as null."""
    def missing(c: str) -> Column:
        dtype = subs.schema[c].dataType.typeName()
        m = F.col(c).isNull()
        return m | F.isnan(c) if dtype in ("double", "float") else m

    cols = subs.columns
    one = subs.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(missing(c)).alias(c) for c in cols])
    long = one.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls")) for c in cols])).alias("x"))
    return long.select("x.column_name", "x.nulls",
                       (F.lit(100.0) * F.col("x.nulls") / F.col("_rows")).alias("null_pct"),
                       (F.col("x.nulls") / F.col("_rows") > threshold).alias("flagged"))


RULE_COLUMNS = [f"{c}_{m}" for m in MONTHS for c in ("total_rech_data", "max_rech_data", "av_rech_amt_data")]


def apply_recharge_rules(subs: DataFrame) -> DataFrame:
    """Months without a data recharge get zero data counts; then a missing
    average is zero where the count is zero. The two steps run in order."""
    out = subs
    for m in MONTHS:
        no_recharge = F.col(f"date_of_last_rech_data_{m}").isNull() & F.col(f"total_rech_data_{m}").isNull()
        out = out.withColumns({
            f"total_rech_data_{m}": F.when(no_recharge, F.lit(0.0)).otherwise(F.col(f"total_rech_data_{m}")),
            f"max_rech_data_{m}": F.when(no_recharge, F.lit(0.0)).otherwise(F.col(f"max_rech_data_{m}")),
        })
        out = out.withColumn(
            f"av_rech_amt_data_{m}",
            F.when((F.col(f"total_rech_data_{m}") == 0) & F.col(f"av_rech_amt_data_{m}").isNull(), F.lit(0.0))
             .otherwise(F.col(f"av_rech_amt_data_{m}")))
    return out


def impute_by_rule(subs: DataFrame) -> DataFrame:
    ruled = apply_recharge_rules(distinct_subscribers(subs))
    return ruled.select("mobile_number", *[F.col(c).cast("double") for c in RULE_COLUMNS])


def mean_spend_col() -> Column:
    """Mean of June and July spend (data average x data count + recharge amount)."""
    spend = [F.col(f"av_rech_amt_data_{m}") * F.col(f"total_rech_data_{m}") + F.col(f"total_rech_amt_{m}")
             for m in (6, 7)]
    return (spend[0] + spend[1]) / 2


def cohort(subs: DataFrame, q: float = 0.7) -> DataFrame:
    """Ruled subscribers whose mean spend is at or above its ``q`` quantile."""
    ruled = apply_recharge_rules(distinct_subscribers(subs)).withColumn("avg_spend", mean_spend_col())
    cut = exact_quantile_value(ruled.select("avg_spend"), "avg_spend", q)
    if cut is None:
        return ruled.limit(0)
    return ruled.filter(F.col("avg_spend") >= F.lit(cut))


def high_value_cohort(subs: DataFrame, q: float = 0.7) -> DataFrame:
    return cohort(subs, q).select("mobile_number", "avg_spend")


def approx_spend_threshold(subs: DataFrame, q: float = 0.7, accuracy: int = 10000) -> DataFrame:
    """Approximate cohort cut: a bounded sketch per task, merged, instead of an exact rank."""
    ruled = apply_recharge_rules(distinct_subscribers(subs)).withColumn("avg_spend", mean_spend_col())
    return ruled.agg(F.lit(q).alias("q"),
                     F.percentile_approx("avg_spend", q, accuracy).cast("double").alias("threshold"))


def churn_label() -> Column:
    return F.when(row_sum([f"{c}_9" for c in USAGE]) == 0, 1).otherwise(0).cast("int")


def label_inactivity(subs: DataFrame) -> DataFrame:
    return cohort(subs).select("mobile_number", churn_label().alias("churn"))


def tenure() -> Column:
    return round_half_even(F.col("aon") / 30, 0)


def tenure_band() -> Column:
    return cut_right_closed(tenure(), TENURE_EDGES, TENURE_LABELS)


def churn_by_tenure_band(subs: DataFrame) -> DataFrame:
    rows = cohort(subs).select(tenure_band().alias("tenure_range"), churn_label().alias("churn"))
    return (rows.groupBy("tenure_range")
            .agg(F.count(F.lit(1)).alias("subscribers"), F.sum("churn").cast("long").alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("subscribers")))


def value_histogram(subs: DataFrame, column: str = "arpu_6", bins: int = 20) -> DataFrame:
    return equal_width_histogram(distinct_subscribers(subs).select(column), column, bins)


def density_curve(subs: DataFrame, column: str = "arpu_6", points: int = 200) -> DataFrame:
    return gaussian_kde(distinct_subscribers(subs).select(column), column, points)


def train_test_assignment(subs: DataFrame, test_size: float = 0.3, seed: int = 100) -> DataFrame:
    from strata.plans.weather import train_test_split
    keys = distinct_subscribers(subs).select("mobile_number").distinct()
    return train_test_split(keys, ["mobile_number"], test_size, seed).select("mobile_number", "split")


# ---------------------------------------------------------------- jobs

def _subs(spark, data_dir):
    return load_subscribers(spark, data_dir)


def drop_constant_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_constant_columns(_subs(spark, data_dir))


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(_subs(spark, data_dir))


def impute_by_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_by_rule(_subs(spark, data_dir))


def high_value_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_value_cohort(_subs(spark, data_dir))


def approx_spend_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_spend_threshold(_subs(spark, data_dir))


def label_inactivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_inactivity(_subs(spark, data_dir))


def churn_by_tenure_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_by_tenure_band(_subs(spark, data_dir))


def value_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_histogram(_subs(spark, data_dir))


def density_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_curve(_subs(spark, data_dir))


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_assignment(_subs(spark, data_dir))


# ---------------------------------------------------------------- neighbour imputation

IMPUTE_COLUMNS = [f"{c}_{m}" for m in (6, 7, 8) for c in MONTHLY] + ["aon", "sep_vbc_3g"]


def knn_impute(subs: DataFrame, k: int = 3) -> DataFrame:
    """Fill the cohort's remaining gaps from the ``k`` nearest subscribers that have the value.

    Distances are NaN-aware Euclidean over the min-max scaled columns two rows
    share, weighted by (columns / shared columns). Returns one row per filled cell.
    """
    co = cohort(subs).select("mobile_number", *[F.col(c).cast("double") for c in IMPUTE_COLUMNS])
    return _knn_fill(co, IMPUTE_COLUMNS, k)


def _knn_fill(rows: DataFrame, cols: list[str], k: int) -> DataFrame:
    n_cols = len(cols)
    # Column minima, maxima and means: one row.
    agg = rows.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                   *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)],
                   *[F.avg(c).alias(f"mu{i}") for i, c in enumerate(cols)]).first()

    def scaled(i: int, c: str):
        lo, hi = agg[f"lo{i}"], agg[f"hi{i}"]
        if lo is None or hi is None or hi == lo:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c) - F.lit(lo)) / F.lit(hi - lo)

    base = rows.select(F.col("mobile_number").cast("long").alias("id"),
                       F.array(*[scaled(i, c) for i, c in enumerate(cols)]).alias("vec"),
                       F.array(*[F.col(c) for c in cols]).alias("raw")).persist()
    near = k_nearest_for_gaps(base.select("id", "vec"), k)
    filled = (near.join(base.select(F.col("id").alias("rid"), "raw"), "rid")
              .groupBy("qid", "at").agg(F.avg(F.get("raw", F.col("at"))).alias("value")))
    gaps = (base.select(F.col("id").alias("qid"), F.posexplode("raw").alias("at", "held"))
            .filter(F.col("held").isNull()).select("qid", "at"))
    means = F.array(*[F.lit(agg[f"mu{i}"]).cast("double") for i in range(n_cols)])
    names = F.array(*[F.lit(c) for c in cols])
    return (gaps.join(filled, ["qid", "at"], "left")
            .select(F.col("qid").alias("mobile_number"),
                    F.get(names, F.col("at")).alias("column_name"),
                    F.coalesce(F.col("value"), F.get(means, F.col("at"))).alias("value")))


def knn_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn_impute(_subs(spark, data_dir))


def subscriber_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriber_months(load_subscribers(spark, data_dir))
