"""The nightly refresh: dimensions, revenue fact and both aggregates, published as one version.

A run loads every transaction that has landed and that the warehouse doesn't
hold, whatever its date; transactions are left out before any line is priced.
Both aggregates hold sums only, and a transaction is loaded once and whole, so
the new facts' sums are added to the days they fall on. No older fact is read
for this, and all other days stay as they are. The first run builds the warehouse.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.numbering import extend_keys
from strata.plans import retail
from strata.plans.retail import FACT_COLUMNS, Dimensions, RetailSource, category_totals, keyed_lines, store_day_sums, with_mean_revenue
from strata.plans.warehouse import LOAD_TIMES, KeyCheckFailed, key_checks, kind_of_revenuetype, without_held_transactions
from strata.session import new_work_dir
from strata.sources.loads import LoadedTables

CATEGORY_KEY = ["calendarkey", "customerkey", "storekey", "product_cat_key"]
STORE_KEY = ["calendarkey", "storekey"]
#: The dimensions with their members in the source, natural key and surrogate key.
DIMENSIONS = {
    "customer": (retail.customer_members, ["customerid"], "customerkey"),
    "store": (retail.store_members, ["storeid"], "storekey"),
    "product": (retail.product_members, ["productid", "producttype"], "productkey"),
    "category": (retail.category_members, ["categoryid"], "product_cat_key"),
}


def _extended_dimensions(tables: LoadedTables, seen: RetailSource) -> Dimensions:
    """The dimensions once the members that ``seen`` adds are written; known members stay as they are."""
    for name, (members, natural_key, key) in DIMENSIONS.items():
        known, candidates = tables.before(f"{name}_dimension"), members(seen)
        if known is None:
            known = candidates.limit(0).withColumn(key, F.lit(None).cast("long"))
        tables.append(f"{name}_dimension", extend_keys(known, candidates, natural_key, key).select(key, *candidates.columns))
    days, known = retail.calendar_dimension(seen), tables.before("calendar_dimension")
    tables.append("calendar_dimension", days if known is None else days.join(known, "calendarkey", "left_anti"))
    return Dimensions(**{name: tables.now(f"{name}_dimension") for name in (*DIMENSIONS, "calendar")})


def _added(before: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """``new`` sums added to those of ``before``, by key."""
    if before is None:
        return new
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in new.dtypes if name not in keys]
    return before.select(*new.columns).unionByName(new).groupBy(*keys).agg(*sums)


def _total(rows: DataFrame | None) -> Decimal:
    return Decimal(0) if rows is None else rows.agg(F.sum("totalrevenuegenerated")).first()[0] or Decimal(0)


def refresh_warehouse(spark: SparkSession, src: RetailSource, root: str, at: dt.datetime) -> LoadedTables:
    """Bring the warehouse under ``root`` up to the source rows that had landed by ``at``.

    The run can be stopped anywhere and repeated: it starts from the last
    version before ``at``, writes its own parts again and publishes them once.
    Raises ``KeyCheckFailed``, and publishes nothing, if a key is repeated or
    finds no member, or if fact and aggregates gain different revenue.
    """
    tables, seen = LoadedTables(spark, root, at), src.visible_at(at)
    dims = _extended_dimensions(tables, seen)
    held = tables.before("revenue_fact")
    if held is not None:
        seen = without_held_transactions(seen, held.select("tid", kind_of_revenuetype(F.col("revenuetype")).alias("kind")))
    lines = tables.append("new_lines", keyed_lines(seen, dims))
    facts = tables.append("revenue_fact", lines.select(*FACT_COLUMNS))
    days = [row[0] for row in facts.select("calendarkey").distinct().collect()]
    changed = {"revenue_fact": facts}
    gains = {"revenue_fact": facts.agg(F.sum("revenuegenerated")).first()[0] or Decimal(0)}
    for name, sums, key in (("revenue_by_category", category_totals(lines, dims), CATEGORY_KEY), ("store_day_sums", store_day_sums(lines), STORE_KEY)):
        old = tables.before(name, days)
        rows = tables.replace_days(name, _added(old, sums, key), days)
        changed[name] = sums.limit(0) if rows is None else rows
        gains[name] = _total(rows) - _total(old)
    changed["daily_store_snapshot"] = changed.pop("store_day_sums")
    checked = changed | {f"{name}_dimension": getattr(dims, name) for name in (*DIMENSIONS, "calendar")}
    bad = tables.append("key_checks", key_checks(checked)).filter("violations > 0").collect()
    if bad or len(set(gains.values())) > 1:
        raise KeyCheckFailed(f"load {tables.load} not published: {bad}, revenue gained {gains}")
    tables.publish()
    return tables


def refreshed_store_days(tables: LoadedTables) -> DataFrame:
    """The daily store snapshot of each store and day that gained facts in the load."""
    gained = tables.own("revenue_fact").select(*STORE_KEY).distinct()
    stores = tables.now("store_dimension").select("storekey", "storeid")
    snapshot = tables.own("store_day_sums")
    if snapshot is None:  # no new facts
        snapshot = store_day_sums(tables.own("new_lines"))
    rows = with_mean_revenue(snapshot).join(gained, STORE_KEY, "left_semi").join(stores, "storekey")
    return rows.select("calendarkey", "storeid", *[c for c in rows.columns if c.startswith(("total", "average", "number"))])


def refresh_retail_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the warehouse as of the first load time, then refreshes it at the second."""
    src, root = RetailSource.load(spark, data_dir), new_work_dir(spark, "refresh-warehouse")
    for at in LOAD_TIMES:
        tables = refresh_warehouse(spark, src, root, at)
    return refreshed_store_days(tables)
