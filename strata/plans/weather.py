"""Weather observations: model input, summaries, fitted transforms, splits and
the evaluation of a rain score.

Exact repeated rows count once and NaN means missing, so every job starts
from ``clean_weather``. Fitted transforms learn their statistics from the
early rows (2015 and before) and apply them to every row; the statistics are
a handful of numbers, read once and applied as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import australian_season
from strata.operators.numbering import number_by_buckets, running_sums, unsigned_top_bits
from strata.operators.stats import exact_quantiles, pearson
from strata.sources.tables import nan_to_null, read_table

NUMERIC = ["mintemp", "maxtemp", "rainfall", "evaporation", "sunshine", "windgustspeed",
           "windspeed9am", "windspeed3pm", "humidity9am", "humidity3pm", "pressure9am",
           "pressure3pm", "cloud9am", "cloud3pm", "temp9am", "temp3pm"]
DIRECTIONS = ["windgustdir", "winddir9am", "winddir3pm"]
STATIONS = ["Coolabri", "Marrindale", "Tarwick Bay"]
FIT_END = "2015-12-31"

INPUT_COLUMNS = ["obs_date", "location", "season", *NUMERIC, *DIRECTIONS, "rainyesterday", "raintoday"]


def clean_weather(obs: DataFrame) -> DataFrame:
    """Observations with exact copies removed and NaN turned into null."""
    return nan_to_null(obs.distinct())


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_weather(read_table(spark, data_dir, "weather_obs"))


def rainfall_inputs(weather: DataFrame, locations=tuple(STATIONS)) -> DataFrame:
    """Complete rows of the chosen stations with a season; rain columns renamed.

    ``raintoday`` becomes ``rainyesterday`` and ``raintomorrow`` becomes
    ``raintoday``: the model predicts the day's rain from the day's weather.
    """
    rows = weather.filter(F.col("location").isin(*locations)).dropna()
    return rows.select(
        "obs_date", "location", australian_season("obs_date").alias("season"), *NUMERIC, *DIRECTIONS,
        F.col("raintoday").alias("rainyesterday"), F.col("raintomorrow").alias("raintoday"))


def rain_share_by_location(weather: DataFrame) -> DataFrame:
    counts = (weather.filter(F.col("raintomorrow").isNotNull())
              .groupBy("location", "raintomorrow").agg(F.count(F.lit(1)).alias("days")))
    per_location = Window.partitionBy("location")
    return counts.withColumn("share", F.col("days") / F.sum("days").over(per_location))


def station_first_readings(obs: DataFrame) -> DataFrame:
    """Per station the first known value of every measure, each column on its own.

    Values of one row may thus come from several days. Where rows of one day
    differ, the smallest value counts.
    """
    first = lambda c: F.min(F.when(F.col(c).isNotNull() & F.col("obs_date").isNotNull(), F.struct("obs_date", c)))[c].alias(c)
    return nan_to_null(obs).groupBy("location").agg(*map(first, [*NUMERIC, *DIRECTIONS, "raintoday", "raintomorrow"]))


def weather_describe(weather: DataFrame, cols=tuple(NUMERIC)) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column."""
    cols = list(cols)
    long = weather.select(*cols).unpivot([], cols, "column_name", "value")
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"], ["q25", "q50", "q75"])
    names = weather.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(basic, "column_name", "left").join(quarts, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
                    F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
                    "min", "q25", "q50", "q75", "max"))


def weather_correlation(weather: DataFrame, cols=tuple(NUMERIC)) -> DataFrame:
    """Pearson correlation of every ordered pair, on pairwise-complete rows, in one pass."""
    cols = list(cols)
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            k = len(pairs)
            pairs.append((a, b))
            aggs.append(F.regr_count(b, a).alias(f"n{k}"))
            aggs.append(pearson(a, b).alias(f"c{k}"))
    one = weather.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.col(f"n{k}").cast("long").alias("rows"), F.col(f"c{k}").alias("corr")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                 F.col(f"n{k}").cast("long").alias("rows"), F.col(f"c{k}").alias("corr")))
    out = one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
    return out.withColumn("corr", F.when(F.col("rows") >= 2, F.col("corr")))


def _fit_rows(weather: DataFrame) -> DataFrame:
    return weather.filter(F.col("obs_date") <= F.lit(FIT_END).cast("date"))


SCALED = ["maxtemp", "humidity3pm", "pressure3pm"]


def minmax_scale(weather: DataFrame, cols=tuple(SCALED)) -> DataFrame:
    """(v - min) / (max - min) with min and max of the fit rows; not clipped."""
    cols = list(cols)
    stats = _fit_rows(weather).agg(*[F.min(c).alias(f"mn_{c}") for c in cols],
                                   *[F.max(c).alias(f"mx_{c}") for c in cols]).first()
    out = []
    for c in cols:
        mn, mx = stats[f"mn_{c}"], stats[f"mx_{c}"]
        if mn is None:
            out.append(F.lit(None).cast("double").alias(c))
        elif mx == mn:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mn)) / F.lit(mx - mn)).alias(c))
    return weather.select("obs_date", "location", *out)


def standard_scale(weather: DataFrame, cols=tuple(SCALED)) -> DataFrame:
    """(v - mean) / population deviation of the fit rows; a zero deviation gives 0."""
    cols = list(cols)
    stats = _fit_rows(weather).agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None:
            out.append(F.lit(None).cast("double").alias(c))
        elif not s:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return weather.select("obs_date", "location", *out)


def one_hot_fitted(weather: DataFrame, col: str = "windgustdir") -> DataFrame:
    """Indicators over the fit rows' levels; null or unseen values give all zeros."""
    levels = [r[0] for r in _fit_rows(weather).select(col).filter(F.col(col).isNotNull())
              .distinct().orderBy(col).collect()]
    arr = F.array(*[F.lit(x) for x in levels]).cast("array<string>")
    onehot = F.transform(arr, lambda lv: F.when(lv == F.col(col), 1.0).otherwise(0.0))
    return weather.select("obs_date", "location", arr.alias("levels"), onehot.alias("onehot"))


def impute_mean(weather: DataFrame, col: str = "pressure3pm") -> DataFrame:
    mean = weather.agg(F.avg(col)).first()[0]
    return weather.select("obs_date", "location", F.coalesce(F.col(col), F.lit(mean).cast("double")).alias(col))


def box_stats(weather: DataFrame, value: str = "maxtemp", by: str = "location") -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier counts."""
    rows = weather.filter(F.col(value).isNotNull()).select(by, value)
    q = exact_quantiles(rows, value, [0.25, 0.5, 0.75], [by], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(value)
    whiskers = (rows.join(q, by)
                .groupBy(by, "q1", "median", "q3")
                .agg(F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
                     F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
                     F.count_if((v < lo_fence) | (v > hi_fence)).cast("long").alias("outliers")))
    return whiskers.select(by, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


# ---------------------------------------------------------------- splits

def _seeded_hash(seed: int, keys: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def _class_test_counts(counts: dict, test_size: float) -> dict:
    """Per-class test counts summing to ceil(n x test_size), each within 1 of its share."""
    import math
    n = sum(counts.values())
    total = math.ceil(n * test_size - 1e-12)
    base = {c: math.floor(k * test_size) for c, k in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(counts[c] * test_size - base[c]), str(c)))
    for c in order[:left]:
        base[c] += 1
    return base


def hashed_rank(df: DataFrame, keys: list[str], seed: int, partition_by: list[str] = ()) -> DataFrame:
    """1-based rank of each row in a seeded hash order, within ``partition_by``.

    The order depends only on the seed and the key values, so the same input
    gives the same ranks however it is partitioned.
    """
    h = _seeded_hash(seed, keys)
    tagged = df.withColumn("_h", h)
    return number_by_buckets(tagged, unsigned_top_bits(F.col("_h"), 10), ["_h", *keys], "_rank",
                             partition_by=list(partition_by)).drop("_h")


def train_test_split(df: DataFrame, keys: list[str], test_size: float, seed: int) -> DataFrame:
    """``split`` is 'test' for exactly ceil(n x test_size) rows chosen by seeded hash."""
    import math
    n = df.count()
    m = math.ceil(n * test_size - 1e-12)
    ranked = hashed_rank(df, keys, seed)
    return ranked.withColumn("split", F.when(F.col("_rank") <= m, "test").otherwise("train")).drop("_rank")


def stratified_split(df: DataFrame, keys: list[str], label: str, test_size: float, seed: int) -> DataFrame:
    """Seeded split with each class's test count within 1 of its share."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quota = _class_test_counts(counts, test_size)
    ranked = hashed_rank(df, keys, seed, [label])
    limit = F.lit(None)
    for c, q in quota.items():
        cond = F.col(label).isNull() if c is None else (F.col(label) == F.lit(c))
        limit = F.when(cond, F.lit(q)).otherwise(limit)
    return ranked.withColumn("split", F.when(F.col("_rank") <= limit, "test").otherwise("train")).drop("_rank")


def stratified_folds(df: DataFrame, keys: list[str], label: str, k: int, seed: int) -> DataFrame:
    """Fold 0..k-1 by rank within class, so fold sizes in a class differ by at most 1."""
    ranked = hashed_rank(df, keys, seed, [label])
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


# ---------------------------------------------------------------- rain score evaluation

def scored_rain(inputs: DataFrame) -> DataFrame:
    """Stand-in scores: label 1 on a rainy day, score = afternoon humidity / 100."""
    return inputs.select((F.col("raintoday") == "Yes").cast("int").alias("label"),
                         (F.col("humidity3pm") / 100).alias("score"))


def confusion_counts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    pred = (F.col("score") > threshold).cast("int")
    one = scored.agg(*[F.count_if((F.col("label") == a) & (pred == p)).cast("long").alias(f"c{a}{p}")
                       for a in (0, 1) for p in (0, 1)])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("rows"))
        for a in (0, 1) for p in (0, 1)])).alias("c")).select("c.*")


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    pred = (F.col("score") > threshold).cast("int")
    c = scored.agg(*[F.count_if((F.col("label") == a) & (pred == p)).cast("long").alias(f"c{a}{p}")
                     for a in (0, 1) for p in (0, 1)])

    def ratio(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp = {0: F.col("c00"), 1: F.col("c11")}
    pred_n = {0: F.col("c00") + F.col("c10"), 1: F.col("c01") + F.col("c11")}
    support = {0: F.col("c00") + F.col("c01"), 1: F.col("c10") + F.col("c11")}
    prec = {k: ratio(tp[k], pred_n[k]) for k in (0, 1)}
    rec = {k: ratio(tp[k], support[k]) for k in (0, 1)}
    f1 = {k: ratio(2 * prec[k] * rec[k], prec[k] + rec[k]) for k in (0, 1)}
    total = support[0] + support[1]
    acc = ratio(tp[0] + tp[1], total)

    def weighted(m):
        return ratio(m[0] * support[0] + m[1] * support[1], total)

    rows = [F.struct(F.lit(str(k)).alias("row"), prec[k].alias("precision"), rec[k].alias("recall"),
                     f1[k].alias("f1"), support[k].cast("long").alias("support")) for k in (0, 1)]
    rows.append(F.struct(F.lit("macro avg").alias("row"), ((prec[0] + prec[1]) / 2).alias("precision"),
                         ((rec[0] + rec[1]) / 2).alias("recall"), ((f1[0] + f1[1]) / 2).alias("f1"),
                         total.cast("long").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("row"), weighted(prec).alias("precision"),
                         weighted(rec).alias("recall"), weighted(f1).alias("f1"),
                         total.cast("long").alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("row"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), total.cast("long").alias("support")))
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _score_counts(scored: DataFrame) -> DataFrame:
    return (scored.filter(F.col("score").isNotNull()).groupBy("score")
            .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))


def roc_curve(scored: DataFrame) -> DataFrame:
    """FPR and TPR of predicting 1 at score >= s for every distinct score s.

    Scores are first reduced to one row per distinct value; the running
    totals over that reduced table run per score range (``running_sums``).
    """
    per = _score_counts(scored)
    totals = scored.agg(F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") == 0).alias("N")).first()
    p, n = totals["P"], totals["N"]
    cum = running_sums(per, "score", ["neg", "pos"], descending=True)
    rates = cum.select(F.col("score").alias("threshold"),
                       F.try_divide(F.col("cum_neg").cast("double"), F.lit(n)).alias("fpr"),
                       F.try_divide(F.col("cum_pos").cast("double"), F.lit(p)).alias("tpr"))
    start = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(rates)


def roc_auc(scored: DataFrame) -> DataFrame:
    """P(score of a positive > score of a negative), ties counting half."""
    per = _score_counts(scored)
    parts = running_sums(per, "score", ["neg"], inclusive=False).withColumnRenamed("cum_neg", "neg_below")
    return parts.agg(F.try_divide(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)),
                                  F.sum("pos").cast("double") * F.sum("neg")).alias("roc_auc"))


def threshold_sweep(scored: DataFrame, cutoffs=None) -> DataFrame:
    cutoffs = cutoffs or [round(0.50 + i / 100, 2) for i in range(10)]
    rows = scored.select("label", "score", F.explode(F.array(*[F.lit(c) for c in cutoffs])).alias("cutoff"))
    pred = (F.col("score") > F.col("cutoff")).cast("int")
    agg = rows.groupBy("cutoff").agg(
        F.count_if(pred == F.col("label")).alias("ok"), F.count(F.lit(1)).alias("n"),
        F.count_if((pred == 1) & (F.col("label") == 1)).alias("tp"), F.count_if(F.col("label") == 1).alias("p"),
        F.count_if((pred == 0) & (F.col("label") == 0)).alias("tn"), F.count_if(F.col("label") == 0).alias("q"))
    return agg.select("cutoff", F.try_divide(F.col("ok").cast("double"), F.col("n")).alias("accuracy"),
                      F.try_divide(F.col("tp").cast("double"), F.col("p")).alias("sensitivity"),
                      F.try_divide(F.col("tn").cast("double"), F.col("q")).alias("specificity"))


# ---------------------------------------------------------------- jobs

def rainfall_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rainfall_inputs(load_weather(spark, data_dir))


def rain_share_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain_share_by_location(load_weather(spark, data_dir))


def weather_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_describe(load_weather(spark, data_dir))


def weather_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_correlation(load_weather(spark, data_dir))


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return minmax_scale(load_weather(spark, data_dir))


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard_scale(load_weather(spark, data_dir))


def one_hot_fitted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_fitted(load_weather(spark, data_dir))


def impute_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_mean(load_weather(spark, data_dir))


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(load_weather(spark, data_dir))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rainfall_inputs(load_weather(spark, data_dir))
    return stratified_split(rows, ["obs_date", "location"], "raintoday", 0.2, 42).select(
        "obs_date", "location", "split")


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rainfall_inputs(load_weather(spark, data_dir))
    return stratified_folds(rows, ["obs_date", "location"], "raintoday", 5, 42).select(
        "obs_date", "location", "fold")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rain(rainfall_inputs(load_weather(spark, data_dir)))


def rain_confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(_scored(spark, data_dir))


def rain_classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(_scored(spark, data_dir))


def rain_roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve(_scored(spark, data_dir))


def rain_roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(_scored(spark, data_dir))


def rain_threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_sweep(_scored(spark, data_dir))


def station_first_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_first_readings(read_table(spark, data_dir, "weather_obs"))
