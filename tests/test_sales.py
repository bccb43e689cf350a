"""Sales queries against DuckDB statements, and laws of the results."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import churn, churn_sql, retail, sales, sales_sql
from tests.oracle import assert_same

CASES = [
    (sales.customer_retention_job, sales_sql.CUSTOMER_RETENTION_SQL),
    (sales.products_bought_together_job, sales_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (sales.restated_revenue_job, sales_sql.RESTATED_REVENUE_SQL),
    (churn.subscriber_months_job, churn_sql.SUBSCRIBER_MONTHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_first_revenue_is_the_revenue_of_all_lines(spark, small_dir):
    src = retail.RetailSource.load(spark, small_dir)
    total = retail.extract_retail_lines(src).agg(F.sum("revenuegenerated")).first()[0]
    assert sales.restated_revenue(src).agg(F.sum("first_revenue")).first()[0] == total


def test_last_price_of_a_day_counts_for_the_day(spark):
    at = lambda day, hour: dt.datetime(2023, 1, day, hour)
    rows = [("p", "Sales", at(1, 8), "1.00"), ("p", "Sales", at(3, 8), "2.00"), ("p", "Sales", at(3, 20), "3.00"), ("p", "Sales", at(5, 8), None)]
    catalog = spark.createDataFrame([(p, t, u, c and Decimal(c), None, None) for p, t, u, c in rows],
                                    "productid string, producttype string, updated_at timestamp_ntz, productprice decimal(9,2), "
                                    "productpricedaily decimal(9,2), productpriceweekly decimal(9,2)")
    found = sales.price_periods(catalog).orderBy("since").select("since", "until", "valid_price").collect()
    assert [tuple(r) for r in found] == [(dt.date(2023, 1, 1), dt.date(2023, 1, 3), Decimal("1.00")), (dt.date(2023, 1, 3), None, Decimal("3.00"))]


def test_no_date_becomes_null(spark, small_dir):
    subs = churn.load_subscribers(spark, small_dir).limit(1)
    for text, day in (("2/30/2014", None), ("soon", None), ("", None), ("6/05/2014", dt.date(2014, 6, 5)), (None, None)):
        months = churn.subscriber_months(subs.withColumn("date_of_last_rech_6", F.lit(text).cast("string"))).filter("month = 6")
        assert months.first()["date_of_last_rech"] == day
