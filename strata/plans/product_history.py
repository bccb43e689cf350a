"""The product dimension as a dated history: one row per version of a product.

A version starts with a catalogue row that differs from the one before in an
attribute or price. Loads arrive in order of time; each compares its rows with
the current versions only, so loading the same rows again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.numbering import assign_keys
from strata.plans.retail import RetailSource, dimension_attributes, product_dimension
from strata.sources.files import replace_table
from strata.sources.updates import add_columns, replace_rows, updated_from

MEMBER = ["productid", "producttype"]
ATTRIBUTES = ["productname", "vendorid", "vendorname", "categoryid", "categoryname",
              "productsalesprice", "productdailyrentalprice", "productweeklyrentalprice"]
VERSION_COLUMNS = {"version": "int DEFAULT 1", "valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz", "is_current": "boolean DEFAULT true"}


def load_product_versions(table: str, catalog: DataFrame) -> DataFrame:
    """Bring the stored dimension ``table`` up to date with ``catalog`` rows, keeping superseded versions.

    A table without versions gets their columns first; the start of its members
    then comes from ``catalog``. Superseded versions are closed and new ones
    added in one step.
    """
    spark = catalog.sparkSession
    stored = add_columns(spark, table, VERSION_COLUMNS)
    rows = dimension_attributes(catalog.distinct(), "updated_at").distinct()
    undated = stored.filter("valid_from is null").select(*MEMBER)
    starts = rows.join(undated, MEMBER, "left_semi").groupBy(*MEMBER).agg(F.min("updated_at").alias("valid_from"))
    dated = updated_from(stored.filter("valid_from is null"), starts, MEMBER).unionByName(stored.filter("valid_from is not null")).checkpoint()

    # Each member's current version stands before its later catalogue rows.
    current = dated.filter("is_current").select(*MEMBER, F.col("version").alias("_version"), F.col("valid_from").alias("_since"), "valid_from", *ATTRIBUTES)
    since = current.select(*MEMBER, "_version", "_since")
    later = (rows.withColumnRenamed("updated_at", "valid_from").join(since, MEMBER, "left")
             .filter(F.col("_since").isNull() | (F.col("valid_from") > F.col("_since"))))
    in_time = Window.partitionBy(*MEMBER).orderBy("valid_from", *ATTRIBUTES)
    state = F.struct(*ATTRIBUTES)
    starting = (later.unionByName(current).withColumn("_before", F.lag(state).over(in_time))
                .filter(~state.eqNullSafe(F.col("_before")))
                .withColumn("version", (F.coalesce("_version", F.lit(1)) - 1 + F.row_number().over(in_time)).cast("int"))
                .withColumn("_version", F.coalesce("_version", F.lit(0)))
                .withColumn("valid_to", F.lead("valid_from").over(in_time)).checkpoint())

    closed = starting.filter("version = _version and valid_to is not null").select(*MEMBER, "version", "valid_to", F.lit(False).alias("is_current"))
    last_key = dated.agg(F.max("productkey")).first()[0] or 0
    added = assign_keys(starting.filter("version > _version").drop("_version", "_since", "_before"), [*MEMBER, "version"], "productkey", start=last_key + 1)
    return replace_rows(table, updated_from(dated, closed, [*MEMBER, "version"])
                        .unionByName(added.withColumn("is_current", F.col("valid_to").isNull())))


def product_history_job(spark: SparkSession, data_dir: str, first_load: str = "2023-04-01 00:00:00") -> DataFrame:
    """A dimension stored at ``first_load`` without versions, turned into the history of all catalogue rows."""
    src = RetailSource.load(spark, data_dir)
    table = f"product_history_{uuid.uuid4().hex[:12]}"
    early = src.catalog.filter(F.col("updated_at") <= F.lit(first_load).cast("timestamp_ntz"))
    replace_table(product_dimension(RetailSource(src.outlets, src.shoppers, early, src.transactions, src.transaction_lines)), table)
    return load_product_versions(table, src.catalog).select("productkey", *MEMBER, "version", *ATTRIBUTES, "valid_from", "valid_to", "is_current")
