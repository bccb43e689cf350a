"""Retail warehouse queries against DuckDB statements of the same results."""

import pytest

from strata.plans import retail, retail_sql
from tests.oracle import assert_same

CASES = [
    ("extract_retail_lines", retail_sql.EXTRACT_RETAIL_LINES_SQL),
    ("customer_dimension", retail_sql.CUSTOMER_DIMENSION_SQL),
    ("store_dimension", retail_sql.STORE_DIMENSION_SQL),
    ("product_dimension", retail_sql.PRODUCT_DIMENSION_SQL),
    ("calendar_dimension", retail_sql.CALENDAR_DIMENSION_SQL),
    ("category_dimension", retail_sql.CATEGORY_DIMENSION_SQL),
    ("revenue_fact", retail_sql.REVENUE_FACT_SQL),
    ("revenue_by_category", retail_sql.REVENUE_BY_CATEGORY_SQL),
    ("daily_store_snapshot", retail_sql.DAILY_STORE_SNAPSHOT_SQL),
    ("key_integrity_report", retail_sql.KEY_INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    src = retail.RetailSource.load(spark, data_dir)
    assert_same(getattr(retail, name)(src), data_dir, sql)


def test_approx_distinct_within_bounds(spark, small_dir):
    from pyspark.sql import functions as F
    src = retail.RetailSource.load(spark, small_dir)
    est = retail.approx_store_day_transactions(src)
    exact = (src.transactions.select("storeid", "tdate", "tid", "kind").distinct()
             .groupBy("storeid", "tdate").agg(F.count(F.lit(1)).alias("exact")))
    rows = est.join(exact, ["storeid", "tdate"], "full").collect()
    for r in rows:
        assert r["transactions"] is not None and r["exact"] is not None
        tol = 2 if r["exact"] < 40 else 0.05 * r["exact"]
        assert abs(r["transactions"] - r["exact"]) <= tol


def test_snapshot_totals_agree_with_fact(spark, small_dir):
    from pyspark.sql import functions as F
    src = retail.RetailSource.load(spark, small_dir)
    dims = retail.Dimensions.build(src)
    fact_total = retail.revenue_fact(src, dims).agg(F.sum("revenuegenerated")).first()[0]
    snap_total = retail.daily_store_snapshot(src, dims).agg(F.sum("totalrevenuegenerated")).first()[0]
    cat_total = retail.revenue_by_category(src, dims).agg(F.sum("totalrevenuegenerated")).first()[0]
    assert fact_total == snap_total == cat_total
