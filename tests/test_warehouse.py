"""Warehouse loads: incremental refreshes, idempotent publishing and the one-shot build."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from strata.plans import retail, warehouse
from strata.plans.retail import RetailSource
from strata.session import new_work_dir

NATURAL = ["revenuegenerated", "unitssold", "tid", "revenuetype", "productid", "producttype",
           "customerkey", "storekey", "calendarkey"]


def _natural(facts, products):
    """Fact rows with the product key swapped back for its natural key."""
    return (facts.join(products.select("productkey", "productid", "producttype"), "productkey")
            .select(*NATURAL))


def _bag(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))


@pytest.fixture(params=["small_dir", "odd_dir"])
def loaded(spark, request):
    data_dir = request.getfixturevalue(request.param)
    src = RetailSource.load(spark, data_dir)
    t1, t2 = warehouse.default_load_times(src)
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "test-refresh"))
    warehouse.initial_load(wh, src, t1)
    return src, wh, t1, t2


def test_refresh_then_publish_holds_whole_transactions(loaded):
    src, wh, t1, t2 = loaded
    new = warehouse.refresh_new_facts(wh, src, t2)
    assert new.filter(F.col("f_loaded")).count() == 0
    assert new.filter(F.col("extractiontimestamp") != F.lit(t2).cast("timestamp_ntz")).count() == 0
    late = warehouse.refresh_late_facts(wh, src, t2)
    published = warehouse.publish_pending_batches(wh)
    products = wh.published_products()

    # Expected: every transaction as it stood at the load that first held it.
    def facts_at(t, dims_src):
        seen = src.visible_at(t)
        return retail.keyed_lines(seen, retail.Dimensions.build(seen)).select(
            *NATURAL, warehouse.kind_of_revenuetype(F.col("revenuetype")).alias("kind"))
    at_t1 = facts_at(t1, src)
    at_t2 = facts_at(t2, src)
    held_t1 = at_t1.select("tid", "kind").distinct()
    expected = at_t1.unionByName(at_t2.join(held_t1, ["tid", "kind"], "left_anti")).select(*NATURAL)
    assert _bag(_natural(published, products)) == _bag(expected)

    # New rows are dated after the previous load; late rows are the rest.
    cutoff = int(t1.strftime("%Y%m%d"))
    assert new.filter(F.col("calendarkey") <= cutoff).count() == 0
    new_tx = new.select("tid", "revenuetype").distinct()
    assert late.join(new_tx, ["tid", "revenuetype"]).count() == 0


def test_refresh_is_safe_to_repeat(loaded):
    src, wh, _, t2 = loaded
    once = _bag(warehouse.refresh_new_facts(wh, src, t2))
    twice = _bag(warehouse.refresh_new_facts(wh, src, t2))
    assert once == twice


def test_new_products_keep_old_keys(spark, medium_dir):
    src = RetailSource.load(spark, medium_dir)
    t1, t2 = warehouse.default_load_times(src)
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "test-products"))
    warehouse.initial_load(wh, src, t1)
    before = _bag(wh.published_products())
    added = warehouse.refresh_products(wh, src, t2)
    first_seen = (src.catalog.groupBy("productid", "producttype").agg(F.min("updated_at").alias("u"))
                  .filter((F.col("u") > F.lit(t1).cast("timestamp_ntz"))
                          & (F.col("u") <= F.lit(t2).cast("timestamp_ntz"))))
    assert _bag(added.select("productid", "producttype")) == _bag(first_seen.select("productid", "producttype"))
    top = wh.published_products().agg(F.max("productkey")).first()[0]
    keys = [r["productkey"] for r in added.collect()]
    assert len(set(keys)) == len(keys) and all(k > top for k in keys)
    assert added.filter(F.col("pdloaded")).count() == 0
    wh.products.publish(wh.product_path)
    after = wh.published_products()
    assert _bag(after.filter(F.col("productkey") <= top)) == before


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_build_checks_and_rejects(spark, request, which):
    data_dir = request.getfixturevalue(which)
    src = RetailSource.load(spark, data_dir)
    store = warehouse.build_retail_warehouse(spark, src, new_work_dir(spark, "test-build"))
    fact = store.read("revenue_fact")
    assert store.read("key_checks").filter(F.col("violations") > 0).count() == 0
    rejects = store.read("rejected_lines")
    reasons = {r[0] for r in rejects.select("reason").distinct().collect()}
    assert reasons <= set(warehouse.REJECT_REASONS)
    distinct_lines = src.transaction_lines.distinct().count()
    assert fact.count() + rejects.count() == distinct_lines
    assert fact.count() == retail.revenue_fact(src).count()
    totals = [store.read(t).agg(F.sum(c)).first()[0] for t, c in
              [("revenue_fact", "revenuegenerated"), ("revenue_by_category", "totalrevenuegenerated"),
               ("daily_store_snapshot", "totalrevenuegenerated")]]
    assert totals[0] == totals[1] == totals[2]
    # Keys agree across the written tables.
    prods = store.read("product_dimension")
    assert fact.join(prods, "productkey", "left_anti").count() == 0
    # Every written table with a primary key is checked for it.
    checked = {r[0] for r in store.read("key_checks").filter("check = 'primary key'").select("table_name").collect()}
    assert {"revenue_by_category", "daily_store_snapshot", "customer_dimension", "store_dimension"} <= checked


def test_new_shopper_and_outlet_keep_old_keys(spark, small_dir):
    src = RetailSource.load(spark, small_dir)
    folder = new_work_dir(spark, "test-keys")
    before = retail.stored_dimensions(src, folder)
    # Made-up members whose ids sort before all others, and one without an id.
    shopper, outlet = src.shoppers.limit(1), src.outlets.limit(1)
    grown = replace(src, shoppers=src.shoppers.unionByName(shopper.withColumn("customerid", F.lit("!")))
                    .unionByName(shopper.withColumn("customerid", F.lit(None).cast("string"))),
                    outlets=src.outlets.unionByName(outlet.withColumn("storeid", F.lit("!"))))
    retail.stored_dimensions(grown, folder)
    after = retail.stored_dimensions(grown, folder)
    for old, new, key, added in ((before.customer, after.customer, "customerkey", 2), (before.store, after.store, "storekey", 1)):
        top = old.agg(F.max(key)).first()[0]
        assert _bag(new.filter(F.col(key) <= top)) == _bag(old)
        assert sorted(r[0] for r in new.filter(F.col(key) > top).select(key).collect()) == list(range(top + 1, top + 1 + added))


def test_loaded_products_are_published_once(spark, medium_dir):
    src = RetailSource.load(spark, medium_dir)
    t1, t2 = warehouse.default_load_times(src)
    wh = warehouse.Warehouse(spark, new_work_dir(spark, "test-load-products"))
    warehouse.initial_load(wh, src, t1)
    held = wh.published_products().count()
    staged = warehouse.load_products(wh, src, t2)
    assert staged.count() > 0 and staged.filter("pdloaded").count() == 0
    assert wh.published_products().count() == held + staged.count()
    assert wh.products.rows().filter("not pdloaded").count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_members_keep_their_keys(spark, request, which):
    src = RetailSource.load(spark, request.getfixturevalue(which))
    folder = new_work_dir(spark, "test-members")
    rows = warehouse.member_keys(src, folder).collect()
    for name, member_id in (("customer", "customerid"), ("store", "storeid")):
        mine = [r for r in rows if r["dimension"] == name]
        known = (src.shoppers if name == "customer" else src.outlets).select(member_id).distinct()
        named = src.visible_at(warehouse.LOAD_TIMES[1]).transactions.select(member_id).distinct()
        assert {r["member_id"] for r in mine} == {r[0] for r in known.join(named, member_id).collect()}
        old = {r["key_before"] for r in mine if r["key_before"] is not None}
        new = {r["key_after"] for r in mine if r["key_before"] is None}
        assert all(r["key_before"] in (None, r["key_after"]) for r in mine)
        assert len(old) + len(new) == len(mine) and (not old or not new or min(new) > max(old))
    again = {(r["dimension"], r["member_id"], r["key_after"]) for r in warehouse.member_keys(src, folder).collect()}
    assert again == {(r["dimension"], r["member_id"], r["key_after"]) for r in rows}
