"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The whole first row of each key by ``order`` (ties broken by the rest of the row).

    ``min_by`` aggregates partially before the shuffle, so a key held by many
    rows costs one row per map task, not one task holding every copy.
    """
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordering = F.struct(*order_cols, *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in rest]).select(*df.columns)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The whole last row of each key by ``order`` (ties broken by the rest of the row)."""
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordering = F.struct(*order_cols, *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_last"))
    return picked.select(*keys, *[F.col("_last")[c].alias(c) for c in rest]).select(*df.columns)
