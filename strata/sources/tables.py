"""Reading the raw tables a job receives.

Each table is one parquet dataset named ``<name>.parquet`` inside a data
folder passed in by the caller. Reads are lazy, so Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Several tables at once, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in any float column becomes null, so averages and counts skip it."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None)).otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
