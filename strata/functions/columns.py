"""Scalar column expressions; all stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half away from zero on the decimal value a double stands for."""
    return F.round(col_of(c).cast("decimal(38,12)"), scale).cast("double")


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    """Banker's rounding (2.5 gives 2)."""
    return F.bround(col_of(c), scale)


def strip_blank(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def leading_number(c: str | Column) -> Column:
    """The whole number after a currency or unit prefix: ``'$ 10'`` and ``'INR 10'`` give 10."""
    digits = F.regexp_replace(F.regexp_extract(col_of(c), r"([0-9][0-9,]*)", 1), ",", "")
    return F.when(digits == "", F.lit(None)).otherwise(digits).try_cast("long")


def cut_right_closed(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Bins ``(e[i], e[i+1]]`` labelled in order; values outside every bin are null."""
    x = col_of(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi)) if hi != float("inf") else (x > F.lit(lo))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def recode(c: str | Column, mapping: Mapping) -> Column:
    """Replace codes by labels; unmapped values pass through as text."""
    x = col_of(c)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), x), x.cast("string"))


def australian_season(d: str | Column) -> Column:
    """Southern-hemisphere season of a date: December-February is Summer."""
    m = F.month(col_of(d))
    return (F.when(m.isin(12, 1, 2), "Summer").when(m.isin(3, 4, 5), "Autumn")
            .when(m.isin(6, 7, 8), "Winter").otherwise("Spring"))


def yyyymmdd(d: str | Column) -> Column:
    """A date as the integer yyyyMMdd."""
    return F.date_format(col_of(d), "yyyyMMdd").cast("int")


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum across columns, a null counting as 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(col_of(c).cast("double"), F.lit(0.0))
    return total
