"""Loading the retail warehouse: the initial load, incremental refreshes and publishing.

The warehouse lives under one folder. The initial load at time ``t1`` keys
the dimensions over the source rows visible at ``t1`` and stages the revenue
fact stamped with ``t1``; publishing copies staged batches into the
warehouse fact. A later run at ``t2``:

1. stages product members first seen in ``(t1, t2]`` with keys above every
   existing key, and publishes them (old members never change);
2. stages the fact rows of transactions dated after the latest extraction
   date that the warehouse does not hold (``refresh_new_facts``);
3. stages the fact rows of any other transaction it does not hold, whatever
   its date (``refresh_late_facts``);
4. publishes the staged batches (``publish_pending_batches``).

The warehouse holds whole transactions: a line that lands after its
transaction was loaded stays out (the streaming load in
``strata.streaming.fact_stream`` works at line grain instead).

``build_retail_warehouse`` is the one-shot initial build: every table of
the star schema written as one version, key checks on the written tables,
rejected source lines with their reason, then the version is published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.numbering import extend_keys
from strata.plans import retail
from strata.plans.retail import (FACT_COLUMNS, Dimensions, RetailSource, category_totals, keyed_lines,
                                 store_days, stored_dimensions)
from strata.session import new_work_dir
from strata.sources.staging import BATCH, StagedTable, VersionedStore, add_members, read_published

PRODUCT_COLUMNS = ["productkey", "productid", "productname", "producttype", "vendorid", "vendorname",
                   "categoryid", "categoryname", "productsalesprice", "productdailyrentalprice",
                   "productweeklyrentalprice"]

STAGED_FACT_COLUMNS = FACT_COLUMNS + ["extractiontimestamp", "f_loaded"]
STAGED_PRODUCT_COLUMNS = PRODUCT_COLUMNS + ["extractiontimestamp", "pdloaded"]


def kind_of_revenuetype(revenuetype: Column) -> Column:
    """Transaction kind of a fact row: 'Sales' rows are sales, the rest rentals."""
    return F.when(revenuetype == "Sales", F.lit("sale")).otherwise(F.lit("rental"))


def _stamp(t: dt.datetime) -> str:
    return t.strftime("%Y%m%dT%H%M%S%f")


def _ts(t: dt.datetime) -> Column:
    return F.lit(t).cast("timestamp_ntz")


@dataclass
class Warehouse:
    """The folders of one warehouse: staging tables and published tables."""

    spark: SparkSession
    root: str

    @property
    def facts(self) -> StagedTable:
        return StagedTable(self.spark, f"{self.root}/staging_fact", "f_loaded")

    @property
    def products(self) -> StagedTable:
        return StagedTable(self.spark, f"{self.root}/staging_product", "pdloaded")

    @property
    def fact_path(self) -> str:
        return f"{self.root}/revenue_fact"

    @property
    def product_path(self) -> str:
        return f"{self.root}/product_dimension"

    def published_fact(self) -> DataFrame:
        return read_published(self.spark, self.fact_path).select(*FACT_COLUMNS)

    def published_products(self) -> DataFrame:
        return read_published(self.spark, self.product_path).select(*PRODUCT_COLUMNS)

    def staged_facts(self) -> DataFrame:
        return self.facts.rows()

    def dimensions(self, src: RetailSource) -> Dimensions:
        """Dimensions for keying facts: the published products, and the warehouse's own
        customers, outlets and categories with those that are new in ``src``."""
        return stored_dimensions(src, self.root, self.published_products())


def initial_load(wh: Warehouse, src: RetailSource, t1: dt.datetime) -> None:
    """Key and publish the warehouse over the rows visible at ``t1``."""
    seen = src.visible_at(t1)
    batch = f"load-{_stamp(t1)}"
    wh.products.append(retail.product_dimension(seen).select(*PRODUCT_COLUMNS, _ts(t1).alias("extractiontimestamp")), batch)
    wh.products.publish(wh.product_path)
    facts = keyed_lines(seen, wh.dimensions(seen)).select(*FACT_COLUMNS, _ts(t1).alias("extractiontimestamp"))
    wh.facts.append(facts, batch)
    wh.facts.publish(wh.fact_path, drop=("extractiontimestamp",))


def refresh_products(wh: Warehouse, src: RetailSource, t2: dt.datetime) -> DataFrame:
    """Stage product members first seen by ``t2``; returns the staged rows.

    Members already in the dimension are left as they are, even when a later
    extract changes their price; new members are keyed above every old key.
    """
    batch = f"products-{_stamp(t2)}"
    candidates = retail.product_members(src.visible_at(t2))
    # A rerun of the same batch replaces it, so its own earlier rows do not count.
    existing = (wh.products.rows().filter(F.col(BATCH) != batch)
                .select("productkey", "productid", "producttype"))
    new = extend_keys(existing, candidates, ["productid", "producttype"], "productkey")
    staged = wh.products.append(new.select(*PRODUCT_COLUMNS, _ts(t2).alias("extractiontimestamp")), batch)
    return staged.select(*STAGED_PRODUCT_COLUMNS)


def load_products(wh: Warehouse, src: RetailSource, t2: dt.datetime) -> DataFrame:
    """Stage new product members, publish them and mark them loaded; returns the rows as staged."""
    staged = refresh_products(wh, src, t2).checkpoint()
    wh.products.publish(wh.product_path)
    return staged


def without_held_transactions(src: RetailSource, held: DataFrame) -> RetailSource:
    """``src`` without the transactions of ``held`` (tid, kind) and without their lines.

    What is left is written first: its size then tells Spark how to join the
    lines, which don't move when few transactions are new.
    """
    path = new_work_dir(src.transactions.sparkSession, "new-transactions")
    src.transactions.join(held, ["tid", "kind"], "left_anti").write.parquet(path)
    new = src.transactions.sparkSession.read.parquet(path)
    return replace(src, transactions=new, transaction_lines=src.transaction_lines.join(new, ["tid", "kind"], "left_semi"))


def _unheld_facts(wh: Warehouse, src: RetailSource, t2: dt.datetime, batch: str, after: dt.date | None = None) -> DataFrame:
    """Fact rows, keyed in the warehouse dimensions, of the transactions visible at ``t2``
    that the warehouse lacks, or of those dated later than ``after``."""
    seen = src.visible_at(t2)
    wh.products.publish(wh.product_path)
    dims = wh.dimensions(seen)
    if after is not None:
        seen = replace(seen, transactions=seen.transactions.filter(F.col("tdate") > F.lit(after)))
    return keyed_lines(without_held_transactions(seen, _held_transactions(wh, batch)), dims).select(*FACT_COLUMNS)


def _held_transactions(wh: Warehouse, batch: str) -> DataFrame:
    """(tid, kind) of every transaction the warehouse holds, staged or published,
    outside ``batch`` (which a rerun replaces)."""
    return (wh.staged_facts().filter(F.col(BATCH) != batch)
            .select("tid", kind_of_revenuetype(F.col("revenuetype")).alias("kind")).distinct())


def refresh_new_facts(wh: Warehouse, src: RetailSource, t2: dt.datetime) -> DataFrame:
    """Stage the facts of transactions dated after the latest extraction date.

    Transactions the warehouse already holds are skipped; with an empty
    warehouse every transaction is new. Returns the staged rows.
    """
    batch = f"new-{_stamp(t2)}"
    refresh_products(wh, src, t2)
    latest = (wh.staged_facts().filter(F.col(BATCH) != batch)
              .agg(F.max("extractiontimestamp")).first()[0])
    new = _unheld_facts(wh, src, t2, batch, after=latest.date() if latest else None)
    staged = wh.facts.append(new.select(*FACT_COLUMNS, _ts(t2).alias("extractiontimestamp")), batch)
    return staged.select(*STAGED_FACT_COLUMNS)


def refresh_late_facts(wh: Warehouse, src: RetailSource, t2: dt.datetime) -> DataFrame:
    """Stage the facts of every transaction, of any date, the warehouse does not hold."""
    batch = f"late-{_stamp(t2)}"
    late = _unheld_facts(wh, src, t2, batch)
    staged = wh.facts.append(late.select(*FACT_COLUMNS, _ts(t2).alias("extractiontimestamp")), batch)
    return staged.select(*STAGED_FACT_COLUMNS)


def publish_pending_batches(wh: Warehouse) -> DataFrame:
    """Publish unloaded staged fact rows and return the warehouse fact."""
    wh.facts.publish(wh.fact_path, drop=("extractiontimestamp",))
    return wh.published_fact()


def default_load_times(src: RetailSource) -> tuple[dt.datetime, dt.datetime]:
    """A previous load time and a run time taken from the data.

    The run time is the latest arrival of any source row; the previous load
    is the midpoint of the transactions' arrival span, so the refresh has
    new, late and already-held transactions to tell apart.
    """
    row = (src.transactions.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi"))
           .crossJoin(src.transaction_lines.agg(F.max("arrived_at").alias("lhi")))
           .crossJoin(src.catalog.agg(F.max("updated_at").alias("chi")))
           .first())
    lo, hi = row["lo"], max(v for v in (row["hi"], row["lhi"], row["chi"]) if v is not None)
    t1 = (lo + (row["hi"] - lo) / 2).replace(microsecond=0)
    return t1, hi


def _prepared(spark: SparkSession, data_dir: str, job: str):
    src = RetailSource.load(spark, data_dir)
    t1, t2 = default_load_times(src)
    wh = Warehouse(spark, new_work_dir(spark, job))
    initial_load(wh, src, t1)
    return src, wh, t1, t2


def refresh_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src, wh, _, t2 = _prepared(spark, data_dir, "refresh-products")
    return load_products(wh, src, t2)


def refresh_new_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src, wh, _, t2 = _prepared(spark, data_dir, "refresh-new")
    return refresh_new_facts(wh, src, t2)


def refresh_late_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src, wh, _, t2 = _prepared(spark, data_dir, "refresh-late")
    refresh_new_facts(wh, src, t2)
    return refresh_late_facts(wh, src, t2)


def publish_pending_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src, wh, _, t2 = _prepared(spark, data_dir, "publish")
    refresh_new_facts(wh, src, t2)
    refresh_late_facts(wh, src, t2)
    return publish_pending_batches(wh)


# ---------------------------------------------------------------- member keys across loads

LOAD_TIMES = (dt.datetime(2023, 4, 1), dt.datetime(2023, 5, 1))


def member_keys(src: RetailSource, folder: str, times: tuple[dt.datetime, dt.datetime] = LOAD_TIMES) -> DataFrame:
    """Surrogate keys of customers and stores after each of two loads.

    Both dimensions are stored under ``folder`` and hold the members that a
    transaction which had landed by the load names. ``key_before`` is null for
    members that the first load did not know.
    """
    parts = []
    for name, member_id, members in (("customer", "customerid", retail.customer_members(src)),
                                     ("store", "storeid", retail.store_members(src))):
        # The first load's keys are read before the second adds files to the same folder.
        loads = [add_members(members.join(src.visible_at(t).transactions, member_id, "left_semi"), f"{folder}/{name}_dimension",
                             [member_id], f"{name}key").select(member_id, f"{name}key").checkpoint() for t in times]
        before, after = (keys.withColumnRenamed(f"{name}key", key) for keys, key in zip(loads, ("key_before", "key_after")))
        parts.append(after.join(before, member_id, "left").select(
            F.lit(name).alias("dimension"), F.col(member_id).alias("member_id"), "key_before", "key_after"))
    return parts[0].unionByName(parts[1])


def member_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_keys(RetailSource.load(spark, data_dir), new_work_dir(spark, "member-keys"))


# ---------------------------------------------------------------- initial build

REJECT_REASONS = ("orphan line", "unknown customer", "unknown store", "unknown product",
                  "missing rental type")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The keyed source lines that the revenue fact drops, each with one reason."""
    return (lines.filter(F.col("_reject").isNotNull())
            .select("tid", "kind", "productid", "customerid", "storeid", "rentaltype",
                    F.col("_reject").alias("reason")))


def key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated primary keys and unresolved foreign keys of the written tables."""
    pks = {"customer_dimension": ["customerkey"], "store_dimension": ["storekey"],
           "product_dimension": ["productkey"], "calendar_dimension": ["calendarkey"],
           "category_dimension": ["product_cat_key"],
           "revenue_by_category": ["calendarkey", "customerkey", "storekey", "product_cat_key"],
           "daily_store_snapshot": ["calendarkey", "storekey"]}
    parts = []
    for name, key in pks.items():
        df = tables[name]
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.lit("primary key").alias("check"),
            # Keys with a null are not among the distinct ones, so they count as violations too.
            (F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in key])).alias("violations")))
    fks = [("revenue_fact", "customerkey", "customer_dimension"),
           ("revenue_fact", "storekey", "store_dimension"),
           ("revenue_fact", "productkey", "product_dimension"),
           ("revenue_fact", "calendarkey", "calendar_dimension"),
           ("revenue_by_category", "customerkey", "customer_dimension"),
           ("revenue_by_category", "storekey", "store_dimension"),
           ("revenue_by_category", "calendarkey", "calendar_dimension"),
           ("revenue_by_category", "product_cat_key", "category_dimension"),
           ("daily_store_snapshot", "storekey", "store_dimension"),
           ("daily_store_snapshot", "calendarkey", "calendar_dimension")]
    for child, key, parent in fks:
        orphans = (tables[child].select(key).distinct()
                   .join(tables[parent].select(key), key, "left_anti"))
        parts.append(orphans.agg(F.lit(child).alias("table_name"),
                                 F.lit(f"foreign key {key}").alias("check"),
                                 F.count(F.lit(1)).alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check", F.col("violations").cast("long"))


def _revenue_totals(tables: dict[str, DataFrame]) -> DataFrame:
    return (tables["revenue_fact"].agg(F.sum("revenuegenerated").alias("fact"))
            .crossJoin(tables["revenue_by_category"].agg(F.sum("totalrevenuegenerated").alias("category")))
            .crossJoin(tables["daily_store_snapshot"].agg(F.sum("totalrevenuegenerated").alias("snapshot"))))


class KeyCheckFailed(RuntimeError):
    """A written table breaks a key rule; its version is left unpublished."""


def build_retail_warehouse(spark: SparkSession, src: RetailSource, root: str) -> VersionedStore:
    """Write and check every table of the star schema, then publish the version.

    Dimensions are written first and every fact table is keyed from the
    written dimensions, so keys agree across tables within the version. The
    source lines are joined and keyed once, as ``source_lines``; the fact, both
    aggregates and the rejects are read from there.
    """
    store = VersionedStore(spark, root)
    version = store.new_version()
    built = Dimensions.build(src)
    tables: dict[str, DataFrame] = {}
    for name, df in (("customer_dimension", built.customer), ("store_dimension", built.store),
                     ("product_dimension", built.product), ("calendar_dimension", built.calendar),
                     ("category_dimension", built.category)):
        tables[name] = store.write(version, name, df)
    dims = Dimensions(tables["customer_dimension"], tables["store_dimension"],
                      tables["product_dimension"], tables["calendar_dimension"],
                      tables["category_dimension"])
    lines = store.write(version, "source_lines", keyed_lines(src, dims, with_reason=True))
    facts = lines.filter(F.col("_reject").isNull())
    tables["revenue_fact"] = store.write(version, "revenue_fact", facts.select(*FACT_COLUMNS))
    tables["revenue_by_category"] = store.write(version, "revenue_by_category", category_totals(facts, dims))
    tables["daily_store_snapshot"] = store.write(version, "daily_store_snapshot", store_days(facts))
    store.write(version, "rejected_lines", rejected_lines(lines))
    checks = store.write(version, "key_checks", key_checks(tables))
    bad = checks.filter(F.col("violations") > 0).collect()
    if bad:
        raise KeyCheckFailed(f"version {version} not published: {bad}")
    totals = _revenue_totals(tables).first()
    if not (totals["fact"] == totals["category"] == totals["snapshot"]):
        raise KeyCheckFailed(f"version {version} not published: revenue totals differ {totals}")
    store.publish(version)
    return store


def build_retail_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = RetailSource.load(spark, data_dir)
    store = build_retail_warehouse(spark, src, new_work_dir(spark, "warehouse"))
    return store.read("revenue_fact").select(*FACT_COLUMNS)


__all__ = ["Warehouse", "initial_load", "refresh_products", "refresh_new_facts", "refresh_late_facts",
           "publish_pending_batches", "build_retail_warehouse", "rejected_lines", "default_load_times",
           "KeyCheckFailed", "BATCH"]
