"""Retail star schema: dimensions, revenue fact, aggregates and key checks.

The source is a store chain that sells and rents products. Lines are priced
from the product catalogue, attached to their transaction and given the
surrogate keys of four dimensions. Every step is a DataFrame expression, so
the whole load is one plan per output table; exact duplicate rows in any
source table count once.

Surrogate keys number the members of a dimension in natural-key order (see
``strata.operators.numbering``), so a dimension recomputed from the same rows
keeps its keys. Loads that add to earlier facts take their keys from
``stored_dimensions``, where new members are numbered above old ones.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import strip_blank, yyyymmdd
from strata.operators.dedupe import keep_first
from strata.operators.joins import broadcast_if_small
from strata.operators.numbering import assign_keys
from strata.sources.staging import add_members
from strata.sources.tables import read_tables

SOURCE_TABLES = ("outlets", "shoppers", "catalog", "transactions", "transaction_lines")

MONEY = "decimal(18,2)"

FACT_COLUMNS = ["revenuegenerated", "unitssold", "tid", "revenuetype",
                "productkey", "customerkey", "storekey", "calendarkey"]


@dataclass(frozen=True)
class RetailSource:
    """The five raw retail tables as a job receives them."""

    outlets: DataFrame
    shoppers: DataFrame
    catalog: DataFrame
    transactions: DataFrame
    transaction_lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RetailSource":
        return cls(**read_tables(spark, data_dir, *SOURCE_TABLES))

    def visible_at(self, t) -> "RetailSource":
        """The rows that had landed by time ``t``."""
        ts = F.lit(t).cast("timestamp_ntz")
        return replace(
            self,
            catalog=self.catalog.filter(F.col("updated_at") <= ts),
            transactions=self.transactions.filter(F.col("arrived_at") <= ts),
            transaction_lines=self.transaction_lines.filter(F.col("arrived_at") <= ts),
        )


def product_type_of_kind(kind) -> F.Column:
    """Catalogue type priced for a transaction kind: sales use 'Sales', rentals 'Rental'."""
    return F.when(kind == "sale", F.lit("Sales")).otherwise(F.lit("Rental"))


def distinct_transactions(src: RetailSource) -> DataFrame:
    """Transactions, one row per (tid, kind), hash-partitioned on that key.

    Partitioning on the join key before removing copies lets the join with
    the lines reuse the same shuffle.
    """
    return src.transactions.repartition("tid", "kind").distinct()


def distinct_lines(src: RetailSource) -> DataFrame:
    """Source lines with exact copies removed; rows differing in arrival are kept."""
    return src.transaction_lines.repartition("tid", "kind").distinct()


def first_catalog_rows(catalog: DataFrame) -> DataFrame:
    """One row per (productid, producttype): the one with the earliest ``updated_at``."""
    return keep_first(catalog.distinct(), ["productid", "producttype"], ["updated_at"])


# ---------------------------------------------------------------- dimensions

def customer_members(src: RetailSource) -> DataFrame:
    members = keep_first(src.shoppers.distinct(), ["customerid"], ["customername", "customerzip"])
    return members.select("customerid", "customername",
                          strip_blank("customerzip").alias("customerzip"))


def customer_dimension(src: RetailSource) -> DataFrame:
    return assign_keys(customer_members(src), ["customerid"], "customerkey").select(
        "customerkey", "customerid", "customername", "customerzip")


def store_members(src: RetailSource) -> DataFrame:
    return src.outlets.select("storeid", "storezip", "regionid", "regionname").distinct()


def store_dimension(src: RetailSource) -> DataFrame:
    return assign_keys(store_members(src), ["storeid"], "storekey").select(
        "storekey", "storeid", "storezip", "regionid", "regionname")


def dimension_attributes(catalog: DataFrame, *more: str) -> DataFrame:
    """Catalogue rows as members of the product dimension: only prices of their own type count."""
    sales = F.col("producttype") == "Sales"
    rental = F.col("producttype") == "Rental"
    return catalog.select(
        "productid", "productname", "producttype", "vendorid", "vendorname",
        "categoryid", "categoryname",
        F.when(sales, F.col("productprice")).cast("decimal(9,2)").alias("productsalesprice"),
        F.when(rental, F.col("productpricedaily")).cast("decimal(9,2)").alias("productdailyrentalprice"),
        F.when(rental, F.col("productpriceweekly")).cast("decimal(9,2)").alias("productweeklyrentalprice"),
        *more,
    )


def product_members(src: RetailSource) -> DataFrame:
    return dimension_attributes(first_catalog_rows(src.catalog))


def product_dimension(src: RetailSource) -> DataFrame:
    return assign_keys(product_members(src), ["productid", "producttype"], "productkey").select(
        "productkey", "productid", "productname", "producttype", "vendorid", "vendorname",
        "categoryid", "categoryname", "productsalesprice", "productdailyrentalprice",
        "productweeklyrentalprice")


def calendar_dimension(src: RetailSource) -> DataFrame:
    """Every day from the first to the last transaction date."""
    span = src.transactions.agg(F.min("tdate").alias("lo"), F.max("tdate").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("fulldate"))
    return days.select(
        yyyymmdd("fulldate").alias("calendarkey"),
        "fulldate",
        F.date_format("fulldate", "MMyyyy").alias("monthyear"),
        F.year("fulldate").alias("year"),
    )


def category_members(src: RetailSource) -> DataFrame:
    return src.catalog.groupBy("categoryid").agg(F.min("categoryname").alias("categoryname"))


def category_dimension(src: RetailSource) -> DataFrame:
    return assign_keys(category_members(src), ["categoryid"], "product_cat_key").select(
        "product_cat_key", "categoryid", "categoryname")


@dataclass(frozen=True)
class Dimensions:
    customer: DataFrame
    store: DataFrame
    product: DataFrame
    calendar: DataFrame
    category: DataFrame

    @classmethod
    def build(cls, src: RetailSource) -> "Dimensions":
        return cls(customer_dimension(src), store_dimension(src), product_dimension(src),
                   calendar_dimension(src), category_dimension(src))


def stored_dimensions(src: RetailSource, folder: str, product: DataFrame | None = None) -> Dimensions:
    """The dimensions kept in ``folder``, after adding the members of ``src`` they lack.

    A member keeps the key it was first given. ``product`` stands in for the
    product dimension where that is kept elsewhere.
    """
    if product is None:
        product = add_members(product_members(src), f"{folder}/product_dimension", ["productid", "producttype"], "productkey")
    return Dimensions(
        customer=add_members(customer_members(src), f"{folder}/customer_dimension", ["customerid"], "customerkey"),
        store=add_members(store_members(src), f"{folder}/store_dimension", ["storeid"], "storekey"),
        product=product, calendar=calendar_dimension(src),
        category=add_members(category_members(src), f"{folder}/category_dimension", ["categoryid"], "product_cat_key"))


# ---------------------------------------------------------------- facts

def _priced_lines(src: RetailSource, with_reason: bool = False) -> DataFrame:
    """Source lines joined to their transaction and their catalogue price.

    With ``with_reason`` every line is kept, with the flags that say whether
    it found its transaction (``_has_tx``), a valid rental type (``_type_ok``)
    and a price (``_price``).
    """
    lines = distinct_lines(src)
    trans = distinct_transactions(src).select(
        "tid", "kind", "customerid", "storeid", F.col("tdate").alias("fulldate"),
        F.lit(True).alias("_has_tx"))
    prices = first_catalog_rows(src.catalog).select(
        "productid", "producttype", "productprice", "productpricedaily", "productpriceweekly",
        F.lit(True).alias("_has_pair"))
    how = "left" if with_reason else "inner"
    joined = (lines.join(trans, ["tid", "kind"], how)
              .withColumn("producttype", product_type_of_kind(F.col("kind")))
              .join(prices, ["productid", "producttype"], "left"))
    is_sale = F.col("kind") == "sale"
    price = (F.when(is_sale, F.col("productprice"))
             .when(F.col("rentaltype") == "D", F.col("productpricedaily"))
             .when(F.col("rentaltype") == "W", F.col("productpriceweekly")))
    quantity = F.when(is_sale, F.col("noofitems")).otherwise(F.col("duration"))
    out = joined.select(
        F.when(is_sale, F.col("noofitems")).otherwise(F.lit(0)).cast("long").alias("unitsold"),
        (price.cast(MONEY) * quantity.cast("decimal(10,0)")).cast(MONEY).alias("revenuegenerated"),
        F.when(is_sale, F.lit("Sales"))
         .when(F.col("rentaltype") == "D", F.lit("RentalDaily"))
         .when(F.col("rentaltype") == "W", F.lit("RentalWeekly")).alias("revenuetype"),
        "tid", "productid", "customerid", "storeid", "fulldate", "kind", "rentaltype",
        "producttype", "_has_tx", "_has_pair", price.alias("_price"), quantity.alias("_quantity"),
    )
    rental_type_ok = is_sale | F.coalesce(F.col("rentaltype").isin("D", "W"), F.lit(False))
    out = out.withColumn("_type_ok", rental_type_ok)
    if not with_reason:
        return out.filter(F.col("_type_ok") & F.col("_has_pair") & F.col("_price").isNotNull())
    return out


def extract_retail_lines(src: RetailSource) -> DataFrame:
    """Every priced line with its transaction: the fact before surrogate keys."""
    return _priced_lines(src).select(
        "unitsold", "revenuegenerated", "revenuetype", "tid", "productid",
        "customerid", "storeid", "fulldate")


def priced_quantities(src: RetailSource) -> DataFrame:
    """The priced lines as price and quantity; lines without a quantity have no revenue and stay out."""
    return _priced_lines(src).filter(F.col("_quantity").isNotNull()).select(
        "productid", "revenuetype", "fulldate", F.col("_price").alias("price"), F.col("_quantity").alias("quantity"))


def keyed_lines(src: RetailSource, dims: Dimensions, with_reason: bool = False) -> DataFrame:
    """Priced lines with surrogate keys and the attributes aggregates need.

    Inner joins drop lines without a member; with ``with_reason`` all lines
    stay and ``_reject`` says which member is missing.
    """
    lines = _priced_lines(src, with_reason=with_reason)
    how = "left" if with_reason else "inner"
    cust = dims.customer.select("customerid", "customerkey", "customerzip")
    store = broadcast_if_small(dims.store.select("storeid", "storekey", "storezip"))
    prod = dims.product.select("productid", "producttype", "productkey", "categoryid", "categoryname")
    out = (lines.join(cust, "customerid", how)
           .join(store, "storeid", how)
           .join(prod, ["productid", "producttype"], how)
           .withColumn("calendarkey", yyyymmdd("fulldate"))
           .withColumnRenamed("unitsold", "unitssold"))
    if with_reason:
        out = out.withColumn(
            "_reject",
            F.when(F.col("_has_tx").isNull(), F.lit("orphan line"))
             .when(F.col("customerkey").isNull(), F.lit("unknown customer"))
             .when(F.col("storekey").isNull(), F.lit("unknown store"))
             .when(F.col("productkey").isNull()
                   | (F.col("_type_ok") & F.col("_price").isNull()), F.lit("unknown product"))
             .when(~F.col("_type_ok"), F.lit("missing rental type")))
    return out


def revenue_fact(src: RetailSource, dims: Dimensions | None = None) -> DataFrame:
    """Priced lines with business keys swapped for surrogate keys."""
    dims = dims or Dimensions.build(src)
    return keyed_lines(src, dims).select(*FACT_COLUMNS)


def revenue_by_category(src: RetailSource, dims: Dimensions | None = None) -> DataFrame:
    dims = dims or Dimensions.build(src)
    return category_totals(keyed_lines(src, dims), dims)


def category_totals(facts: DataFrame, dims: Dimensions) -> DataFrame:
    """Units and revenue of ``facts`` (keyed lines) by day, customer, store and category."""
    cats = dims.category.select("categoryid", "product_cat_key")
    return (facts.join(cats, "categoryid")
            .groupBy("calendarkey", "customerkey", "storekey", "product_cat_key")
            .agg(F.sum("unitssold").cast("long").alias("totalunitsold"),
                 F.sum("revenuegenerated").cast(MONEY).alias("totalrevenuegenerated")))


def daily_store_snapshot(src: RetailSource, dims: Dimensions | None = None) -> DataFrame:
    return store_days(keyed_lines(src, dims or Dimensions.build(src)))


def store_days(facts: DataFrame, category: str = "Footwear", high_value: float = 100) -> DataFrame:
    """Per store and day of ``facts`` (keyed lines): units, revenue, transactions, mean and three conditional measures."""
    return with_mean_revenue(store_day_sums(facts, category, high_value))


def with_mean_revenue(sums: DataFrame) -> DataFrame:
    """Store-day sums with the mean revenue of a fact row in place of the number of rows."""
    mean = F.col("totalrevenuegenerated").cast("double") / F.col("revenuerows")
    return sums.select("calendarkey", "storekey", "totalunitsold", "totalrevenuegenerated", "totalnumberoftransaction",
                       mean.alias("averagerevenuegenerated"), "totalcategoryrevenue", "numberofhvtransaction", "totallocalrevenue")


def store_day_sums(facts: DataFrame, category: str = "Footwear", high_value: float = 100) -> DataFrame:
    """The sums behind ``store_days``, which add up over sets of whole transactions.

    Lines are first reduced to one row per transaction (map-side partial
    aggregation, then a shuffle on a high-cardinality key); store-days are then
    built from those partial rows, so distinct counts need no second pass.
    """
    rev = F.col("revenuegenerated")
    family = F.when(F.col("revenuetype") == "Sales", "Sales").otherwise("Rental")
    local = (F.substring(F.col("customerzip"), 1, 2) == F.substring(F.col("storezip"), 1, 2))
    per_tx = (facts.withColumn("_family", family)
              .groupBy("calendarkey", "storekey", "tid", "_family")
              .agg(F.sum("unitssold").alias("u"), F.sum(rev).alias("r"),
                   F.count(rev).alias("n"),
                   F.sum(F.when(F.col("categoryname") == category, rev)).alias("c"),
                   F.max(F.when(rev > F.lit(high_value), 1).otherwise(0)).alias("hv"),
                   F.sum(F.when(local, rev)).alias("l")))
    zero = F.lit(0).cast(MONEY)
    return per_tx.groupBy("calendarkey", "storekey").agg(
        F.sum("u").cast("long").alias("totalunitsold"),
        F.sum("r").cast(MONEY).alias("totalrevenuegenerated"),
        F.count(F.lit(1)).cast("long").alias("totalnumberoftransaction"),
        F.sum("n").alias("revenuerows"),
        F.coalesce(F.sum("c").cast(MONEY), zero).alias("totalcategoryrevenue"),
        F.sum("hv").cast("long").alias("numberofhvtransaction"),
        F.coalesce(F.sum("l").cast(MONEY), zero).alias("totallocalrevenue"),
    )


# ---------------------------------------------------------------- key checks

def _pk_checks(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    rows = df.distinct()
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    nulls = rows.agg(F.count_if(any_null).alias("violations"))
    repeats = (rows.filter(~any_null).groupBy(*key).count()
               .agg(F.count_if(F.col("count") >= 2).alias("violations")))
    return (nulls.select(F.lit(table).alias("source_table"), F.lit("pk_null").alias("check"), "violations")
            .unionByName(repeats.select(F.lit(table).alias("source_table"),
                                        F.lit("pk_repeat").alias("check"), "violations")))


def _fk_check(child: DataFrame, parent: DataFrame, table: str, check: str,
              on: list[tuple[F.Column, str]]) -> DataFrame:
    """Distinct child rows with a non-null key and no parent row."""
    rows = child.distinct()
    keyed = rows.select(*[expr.alias(name) for expr, name in on])
    not_null = F.lit(True)
    for _, name in on:
        not_null = not_null & F.col(name).isNotNull()
    names = [name for _, name in on]
    orphans = keyed.filter(not_null).join(parent.select(*names).distinct(), names, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("source_table"), F.lit(check).alias("check"), "violations")


def key_integrity_report(src: RetailSource) -> DataFrame:
    """Twelve counts: null and repeated primary keys, and orphan foreign keys."""
    tx = src.transactions
    lines = src.transaction_lines
    parts = [
        _pk_checks(src.shoppers, "shoppers", ["customerid"]),
        _pk_checks(src.outlets, "outlets", ["storeid"]),
        _pk_checks(src.catalog, "catalog", ["productid", "producttype"]),
        _pk_checks(tx, "transactions", ["tid", "kind"]),
        _fk_check(tx, src.shoppers, "transactions", "fk_customer", [(F.col("customerid"), "customerid")]),
        _fk_check(tx, src.outlets, "transactions", "fk_store", [(F.col("storeid"), "storeid")]),
        _fk_check(lines, tx, "transaction_lines", "fk_transaction",
                  [(F.col("tid"), "tid"), (F.col("kind"), "kind")]),
        _fk_check(lines, src.catalog, "transaction_lines", "fk_product",
                  [(F.col("productid"), "productid"),
                   (product_type_of_kind(F.col("kind")), "producttype")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_table", "check", F.col("violations").cast("long"))


# ---------------------------------------------------------------- jobs

def _src(spark: SparkSession, data_dir: str) -> RetailSource:
    return RetailSource.load(spark, data_dir)


def extract_retail_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_retail_lines(_src(spark, data_dir))


def customer_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_dimension(_src(spark, data_dir))


def store_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_dimension(_src(spark, data_dir))


def product_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_dimension(_src(spark, data_dir))


def calendar_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_dimension(_src(spark, data_dir))


def category_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_dimension(_src(spark, data_dir))


def revenue_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_fact(_src(spark, data_dir))


def revenue_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_category(_src(spark, data_dir))


def daily_store_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_store_snapshot(_src(spark, data_dir))


def key_integrity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_integrity_report(_src(spark, data_dir))


def approx_store_day_transactions(src: RetailSource, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (tid, kind) per store and day.

    HyperLogLog++ sketches merge map-side, so no distinct rows are shuffled;
    the default 1% relative deviation keeps estimates within a few percent.
    """
    return (src.transactions.groupBy("storeid", "tdate")
            .agg(F.approx_count_distinct(F.concat_ws("\u0001", "tid", "kind"), rsd)
                 .cast("long").alias("transactions")))


def approx_store_day_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_store_day_transactions(_src(spark, data_dir))
