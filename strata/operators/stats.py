"""Exact quantiles, summaries, correlations, histograms and densities.

Exact quantiles never gather a group into one task: values are first
counted (so a value repeated by a third of the rows becomes one row), then
cut into approximately equal ranges; only the ranges that contain a wanted
order statistic are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner",
                   extra: Column | None = None) -> DataFrame:
    """Join on ``cols`` treating nulls as equal; the right copies of ``cols`` are dropped.

    The right side's key columns are renamed first, so frames derived from
    the same source can be joined without ambiguity.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols]
    if extra is not None:
        cond.append(extra)
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def exact_quantiles(df: DataFrame, value_col: str, qs: Sequence[float],
                    group_cols: Sequence[str] = (), names: Sequence[str] | None = None,
                    ranges: int = RANGES) -> DataFrame:
    """Linearly interpolated quantiles of ``value_col`` per group (nulls skipped).

    For ``n`` values and quantile ``q`` the result is the value at 0-based rank
    ``q (n - 1)``, interpolated between its two neighbouring order statistics.
    One row per group holding a value; one column per quantile.
    """
    groups = list(group_cols)
    names = list(names or [f"q{i}" for i in range(len(qs))])
    whole = not groups
    if whole:
        df = df.withColumn("_all", F.lit(0))
        groups = ["_all"]
    v = F.col(value_col).cast("double")
    counted = (df.filter(F.col(value_col).isNotNull())
               .groupBy(*groups, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    fracs = [i / ranges for i in range(1, ranges)]
    cuts = counted.groupBy(*groups).agg(F.percentile_approx("_v", fracs, 10000).alias("_cuts"),
                                        F.sum("_c").alias("_n"))
    cut_join = join_null_safe(counted, cuts, groups)
    bucketed = (cut_join.select(*groups, "_v", "_c", "_n",
                                F.aggregate("_cuts", F.lit(0),
                                            lambda acc, c: acc + F.when(F.col("_v") > c, 1).otherwise(0))
                                .alias("_b")))
    part = Window.partitionBy(*groups)
    before = part.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (bucketed.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bc"), F.first("_n").alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_bc").over(before), F.lit(0))))
    targets = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(pos)
        targets.append(F.struct(F.lit(i).alias("i"), F.lit("lo").alias("k"), lo.cast("long").alias("r"),
                                (pos - lo).alias("f")))
        targets.append(F.struct(F.lit(i).alias("i"), F.lit("hi").alias("k"),
                                F.least(lo + 1, F.col("_n") - 1).cast("long").alias("r"),
                                (pos - lo).alias("f")))
    wanted = (buckets.filter((F.col("_before") <= (F.col("_n") - 1)))
              .select(*groups, "_b", "_bc", "_before", F.explode(F.array(*targets)).alias("t"))
              .filter((F.col("t.r") >= F.col("_before")) & (F.col("t.r") < F.col("_before") + F.col("_bc")))
              .select(*groups, "_b", "_before", "t.i", "t.k", "t.r", "t.f"))
    located = wanted.select(*groups, "_b", "_before").distinct()
    cands = join_null_safe(bucketed, located, [*groups, "_b"]).select(*groups, "_b", "_v", "_c", "_before")
    run = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cands = (cands.withColumn("_hi", F.col("_before") + F.sum("_c").over(run))
             .withColumn("_lo", F.col("_hi") - F.col("_c")))
    cands = cands.select(*groups, "_b", "_v", "_lo", "_hi")
    picked = join_null_safe(wanted, cands, [*groups, "_b"],
                            extra=(F.col("r") >= F.col("_lo")) & (F.col("r") < F.col("_hi")))
    picked = picked.select(*groups, "i", "k", "f", "_v")
    aggs = []
    for i, name in enumerate(names):
        lo_v = F.max(F.when((F.col("i") == i) & (F.col("k") == "lo"), F.col("_v")))
        hi_v = F.max(F.when((F.col("i") == i) & (F.col("k") == "hi"), F.col("_v")))
        f = F.max(F.when(F.col("i") == i, F.col("f")))
        aggs.append((lo_v + (hi_v - lo_v) * f).alias(name))
    out = picked.groupBy(*groups).agg(*aggs)
    return out.drop("_all") if whole else out


def exact_quantile_value(df: DataFrame, value_col: str, q: float) -> float | None:
    """One quantile of a whole column, as a Python number."""
    row = exact_quantiles(df, value_col, [q]).first()
    return None if row is None else row[0]


def pearson(a: str, b: str) -> Column:
    """Pearson correlation on rows where both are present; null when undefined."""
    return F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))


def equal_width_histogram(values: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, the last closed on both sides.

    Output: bin (1-based), lo, hi, rows, density = rows / (values x width).
    """
    stats = values.agg(F.min(value_col).alias("mn"), F.max(value_col).alias("mx"),
                       F.count(value_col).alias("n")).first()
    mn, mx, n = stats["mn"], stats["mx"], stats["n"]
    spark = values.sparkSession
    if n == 0 or mn is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, rows long, density double")
    width = (mx - mn) / bins
    x = F.col(value_col)
    if width > 0:
        b = F.least(F.floor((x - F.lit(mn)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = values.filter(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lo = F.lit(mn) + (F.col("bin") - 1) * F.lit(width)
    hi = F.when(F.col("bin") == bins, F.lit(mx)).otherwise(F.lit(mn) + F.col("bin") * F.lit(width))
    dens = F.col("rows") / (F.lit(n) * F.lit(width)) if width > 0 else F.lit(None).cast("double")
    return (grid.join(counts, "bin", "left").fillna(0, ["rows"])
            .select("bin", lo.alias("lo"), hi.alias("hi"), F.col("rows").cast("long"), dens.alias("density")))


def gaussian_kde(values: DataFrame, value_col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid with Scott's bandwidth.

    Each task sums the kernel of its values at every grid point (a fixed
    ``points`` columns), and partial sums merge map-side.
    """
    spark = values.sparkSession
    s = values.agg(F.count(value_col).alias("n"), F.stddev_samp(value_col).alias("s"),
                   F.min(value_col).alias("mn"), F.max(value_col).alias("mx")).first()
    n, sd = s["n"], s["s"]
    if not n or sd is None or sd == 0 or (isinstance(sd, float) and math.isnan(sd)):
        return spark.createDataFrame([], "i int, x double, density double")
    h = sd * n ** (-1 / 5)
    lo, hi = s["mn"] - 3 * h, s["mx"] + 3 * h
    grid = [lo + (hi - lo) * k / (points - 1) for k in range(points)]
    x = F.col(value_col)
    norm = 1.0 / (h * math.sqrt(2 * math.pi) * n)
    sums = values.filter(x.isNotNull()).agg(*[
        F.sum(F.exp(-F.pow((F.lit(g) - x) / F.lit(h), 2) / 2)).alias(f"d{k}") for k, g in enumerate(grid)]).first()
    rows = [(k + 1, float(g), float(sums[f"d{k}"]) * norm) for k, g in enumerate(grid)]
    return spark.createDataFrame(rows, "i int, x double, density double")
