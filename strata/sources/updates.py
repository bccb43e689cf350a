"""Changing stored catalogue tables: new columns, changed rows, appended files.

Parquet files can't be changed in place. New columns are a change of the
table's description only: rows stored earlier read as the column's default.
Changed rows are written with all others to a new folder, to which the table
then switches in one step; a run that stops before leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_columns(spark: SparkSession, table: str, columns: Mapping[str, str]) -> DataFrame:
    """``table`` with the ``columns`` that it lacks, each given as its type and default (``int DEFAULT 1``)."""
    held = {name.lower() for name in spark.table(table).columns}
    missing = [f"`{name}` {kind}" for name, kind in columns.items() if name.lower() not in held]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")
    return spark.table(table)


def updated_from(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` where rows whose ``keys`` occur in ``changes`` take its other columns, nulls included.

    The keys are unique in ``changes``; rows of it without a partner change nothing.
    """
    new = [c for c in changes.columns if c not in keys]
    incoming = changes.select(*[F.col(c).alias(f"_key_{c}") for c in keys], F.struct(*new).alias("_new"))
    joined = target.join(incoming, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys], "left")
    return joined.select(*[F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
                           for c in target.columns])


def replace_rows(table: str, rows: DataFrame) -> DataFrame:
    """Let ``rows``, which may be computed from ``table``, be all its rows from now on.

    The files of the state before stay, for readers that still use them.
    """
    spark = rows.sparkSession
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"
    rows.select(*spark.table(table).columns).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)
