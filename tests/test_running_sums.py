"""Range-bucketed running totals against a plain cumulative sum."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from strata.operators.numbering import range_bucket, running_sums, with_next


@pytest.mark.parametrize("descending,inclusive", [(False, True), (False, False), (True, True)])
def test_matches_cumsum(spark, descending, inclusive):
    rng = np.random.default_rng(11)
    keys = rng.permutation(2000).astype(float) / 7.0
    vals = rng.integers(0, 5, 2000)
    df = spark.createDataFrame([(float(k), int(v)) for k, v in zip(keys, vals)], "s double, v long")
    got = {r["s"]: r["cum_v"] for r in running_sums(df, "s", ["v"], descending, inclusive, buckets=16).collect()}
    order = np.argsort(-keys if descending else keys)
    run = np.cumsum(vals[order])
    if not inclusive:
        run = run - vals[order]
    for i, idx in enumerate(order):
        assert got[float(keys[idx])] == run[i]


def test_next_value_with_one_dominant_key(spark):
    rng = np.random.default_rng(4)
    rows = [("big" if i % 10 else f"k{i % 70}", int(rng.integers(0, 900)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, at int, id int")
    got = {r["id"]: r["after"] for r in with_next(df, ["k"], ["at", "id"], "after", F.col("at"), buckets=16).collect()}
    rows.sort()
    assert got == {row[2]: after[1] if after[0] == row[0] else None for row, after in zip(rows, rows[1:] + [("", 0, 0)])}


def test_range_bucket_counts_the_cuts_below(spark):
    cuts = [-1.5, 0.0, 2.0, 2.5, 7.0]
    values = [None, -9.0, -1.5, -1.0, 0.0, 1.0, 2.0, 2.2, 2.5, 6.9, 7.0, 7.1, float("inf"), float("nan")]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for n in range(len(cuts) + 1):
        found = rows.select("v", range_bucket("v", cuts[:n]).alias("b")).collect()
        assert [r["b"] for r in found] == [0 if v is None else n if v != v else sum(c < v for c in cuts[:n]) for v in values]


def test_range_bucket_computes_the_value_once(spark):
    # A random number that was drawn again for every cut would hardly ever be below them all.
    buckets = spark.range(1000).select(range_bucket(F.rand(1), [i / 10 for i in range(1, 10)]).alias("b"))
    assert buckets.filter("b = 0").count() > 50
