"""What the store chain learns from its sales: returning customers, products bought
together, and revenue at the prices that were valid on the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.retail import MONEY, RetailSource, priced_quantities
from strata.sources.tables import read_table


def _months(day: Column) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day)


def customer_retention(transactions: DataFrame) -> DataFrame:
    """Per month of first purchase and later month, the share of those customers who bought then.

    A customer is reduced to the set of months with a purchase, which partial
    aggregation builds before the shuffle, so busy customers cost no more than others.
    """
    used = transactions.filter(F.col("customerid").isNotNull() & F.col("tdate").isNotNull())
    month = F.trunc("tdate", "month")
    customers = used.groupBy("customerid").agg(F.min(month).alias("first_month"), F.collect_set(month).alias("months"))
    active = (customers.select("first_month", F.explode("months").alias("month"))
              .groupBy("first_month", "month").agg(F.count(F.lit(1)).alias("active_customers")))
    # From here on there is one row per pair of months.
    later = (_months(F.col("month")) - _months(F.col("first_month"))).alias("months_later")
    counted = (active.groupBy("first_month")
               .agg(F.map_from_entries(F.collect_list(F.struct(later, "active_customers"))).alias("active"), F.max("month").alias("_last")))
    last = counted.agg(F.max("_last").alias("last_month"))
    grid = (counted.crossJoin(F.broadcast(last))
            .withColumn("months_later", F.explode(F.sequence(F.lit(0), _months(F.col("last_month")) - _months(F.col("first_month"))))))
    customers_then = F.col("active")[F.lit(0)]
    rows = grid.select("first_month", "months_later", customers_then.alias("customers"),
                       F.coalesce(F.try_element_at("active", F.col("months_later")), F.lit(0)).cast("long").alias("active_customers"))
    return rows.withColumn("retention", F.col("active_customers") / F.col("customers"))


def products_bought_together(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Ordered pairs of products that share at least ``min_baskets`` sales, with confidence and lift.

    A pair can't be more frequent than its rarer product, so rare products leave
    before baskets are joined with themselves. Each pair is counted in one
    direction and turned round afterwards.
    """
    items = (lines.filter((F.col("kind") == "sale") & (F.col("noofitems") > 0))
             .select("tid", "productid").distinct().checkpoint())
    baskets = items.agg(F.count_distinct("tid")).first()[0]
    held = items.groupBy("productid").agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") >= min_baskets)
    frequent = items.join(held, "productid")
    other = frequent.select("tid", F.col("productid").alias("other"), F.col("held").alias("other_held"))
    together = (frequent.join(other, "tid").filter(F.col("productid") < F.col("other"))
                .groupBy("productid", "other").agg(F.count(F.lit(1)).alias("baskets_together"),
                                                   F.first("held").alias("held"), F.first("other_held").alias("other_held"))
                .filter(F.col("baskets_together") >= min_baskets))
    directions = F.array(F.struct(F.col("productid").alias("a"), F.col("other").alias("b"), F.col("held").alias("n")),
                         F.struct(F.col("other").alias("a"), F.col("productid").alias("b"), F.col("other_held").alias("n")))
    lift = F.col("baskets_together") * F.lit(float(baskets)) / (F.col("held").cast("double") * F.col("other_held"))
    return (together.withColumn("lift", lift).withColumn("pair", F.explode(directions))
            .select(F.col("pair.a").alias("productid"), F.col("pair.b").alias("also_bought"), "baskets_together",
                    (F.col("baskets_together") / F.col("pair.n")).alias("confidence"), "lift"))


def price_periods(catalog: DataFrame) -> DataFrame:
    """Each product's known prices with the days from ``since`` to before ``until`` on which they were the latest.

    ``revenuetype`` tells the kind of price: Sales, RentalDaily or RentalWeekly.
    """
    def kind(producttype, revenuetype, price):
        return F.when(F.col("producttype") == producttype, F.struct(F.lit(revenuetype).alias("revenuetype"), F.col(price).cast(MONEY).alias("price")))

    kinds = F.array(kind("Sales", "Sales", "productprice"), kind("Rental", "RentalDaily", "productpricedaily"),
                    kind("Rental", "RentalWeekly", "productpriceweekly"))
    known = catalog.select("productid", "updated_at", F.explode(kinds).alias("k")).filter(F.col("k.price").isNotNull())
    # Of several prices of one day the last one counts for the day.
    daily = (known.groupBy("productid", F.col("k.revenuetype").alias("revenuetype"), F.to_date("updated_at").alias("since"))
             .agg(F.max_by(F.col("k.price"), F.struct("updated_at", "k.price")).alias("valid_price")))
    periods = daily.groupBy("productid", "revenuetype").agg(F.sort_array(F.collect_list(F.struct("since", "valid_price"))).alias("days"))
    return (periods.select("productid", "revenuetype", "days", F.posexplode("days").alias("at", "day"))
            .select("productid", "revenuetype", "day.since", F.get("days", F.col("at") + 1)["since"].alias("until"), "day.valid_price"))


def restated_revenue(src: RetailSource) -> DataFrame:
    """Revenue per product at the first known price and at the price valid on each transaction's day.

    Lines are summed by product, kind of price and day before they meet the
    prices, so a best-seller costs one row per day in that join.
    """
    days = (priced_quantities(src).groupBy("productid", "revenuetype", "fulldate", "price")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")))
    periods = price_periods(src.catalog).withColumnsRenamed({"productid": "_productid", "revenuetype": "_revenuetype"})
    valid = ((F.col("productid") == F.col("_productid")) & (F.col("revenuetype") == F.col("_revenuetype"))
             & (F.col("fulldate") >= F.col("since")) & (F.col("until").isNull() | (F.col("fulldate") < F.col("until"))))
    restated = F.coalesce("valid_price", "price")
    total = lambda price: F.sum(price.cast("decimal(9,2)") * F.col("quantity").cast("decimal(18,0)")).cast(MONEY)
    sums = (days.join(periods, valid, "left")
            .groupBy("productid", F.when(F.col("revenuetype") == "Sales", "Sales").otherwise("Rental").alias("producttype"))
            .agg(F.sum("lines").alias("line_count"), total(F.col("price")).alias("first_revenue"), total(restated).alias("restated_revenue")))
    return sums.withColumn("difference", (F.col("restated_revenue") - F.col("first_revenue")).cast(MONEY))


# ---------------------------------------------------------------- jobs

def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, data_dir, "transactions"))


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_bought_together(read_table(spark, data_dir, "transaction_lines"))


def restated_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated_revenue(RetailSource.load(spark, data_dir))
