"""Table profiling: row count and per-column type, non-null and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``.

    Values are unpivoted as text and counted per (column, value) first, so
    repeated values collapse map-side before the per-column count.
    """
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    total = df.count()
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("x"))
    per_value = (long.filter(F.col("x.value").isNotNull())
                 .groupBy(F.col("x.column_name").alias("column_name"), F.col("x.value").alias("value"))
                 .agg(F.count(F.lit(1)).alias("n")))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("non_null"), F.count(F.lit(1)).cast("long").alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c, types[c]) for c in cols], "column_name string, data_type string")
    return (names.join(per_column, "column_name", "left")
            .select("column_name", "data_type", F.lit(total).cast("long").alias("rows"),
                    F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")))


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the ``films`` table."""
    return table_profile(read_table(spark, data_dir, "films"))
