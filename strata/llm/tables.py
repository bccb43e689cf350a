"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table under ``spark.checkpoint.dir`` and read back.

    The written table replaces the plan behind it: a lost executor costs a new
    read of some files, and every later use sees the same rows.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
