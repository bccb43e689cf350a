"""The nightly refresh against aggregates computed from the whole fact, stopped at every step."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import retail
from strata.plans.retail import RetailSource
from strata.plans.warehouse import LOAD_TIMES
from strata.plans.warehouse_refresh import refresh_warehouse, refreshed_store_days
from strata.session import new_work_dir
from strata.sources.loads import LoadedTables

AGGREGATES = ("revenue_by_category", "store_day_sums")
ALL = ("customer_dimension", "store_dimension", "product_dimension", "category_dimension", "calendar_dimension", "revenue_fact", *AGGREGATES)


def bag(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def everything(tables):
    return {name: bag(tables.now(name)) for name in ALL}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def refreshed(spark, data_root, request):
    src, root = RetailSource.load(spark, f"{data_root}/{request.param}"), new_work_dir(spark, "test-nightly")
    return src, root, *(refresh_warehouse(spark, src, root, at) for at in LOAD_TIMES)


def test_fact_holds_each_transaction_as_first_loaded(refreshed):
    src, _, first, second = refreshed
    seen = [src.visible_at(at) for at in LOAD_TIMES]
    dims = retail.Dimensions(**{name: second.now(f"{name}_dimension") for name in ("customer", "store", "product", "calendar", "category")})
    facts = [retail.keyed_lines(s, dims).select(*retail.FACT_COLUMNS, "kind") for s in seen]
    added = facts[1].join(facts[0].select("tid", "kind").distinct(), ["tid", "kind"], "left_anti").select(*facts[0].columns)
    assert bag(first.now("revenue_fact")) == bag(facts[0].drop("kind"))
    assert bag(second.now("revenue_fact")) == bag(facts[0].unionByName(added).drop("kind"))
    assert second.own("revenue_fact").count() == added.count() > 0


def test_aggregates_follow_from_the_whole_fact(refreshed):
    _, _, _, second = refreshed
    dims = {name: second.now(f"{name}_dimension") for name in ("customer", "store", "product", "category", "calendar")}
    lines = (second.now("revenue_fact").join(dims["customer"].select("customerkey", "customerzip"), "customerkey")
             .join(dims["store"].select("storekey", "storezip"), "storekey").join(dims["product"].select("productkey", "categoryid", "categoryname"), "productkey"))
    assert bag(second.now("store_day_sums")) == bag(retail.store_day_sums(lines))
    assert bag(second.now("revenue_by_category")) == bag(retail.category_totals(lines, retail.Dimensions(**dims)))
    gained = {(r["calendarkey"], r["storeid"]) for r in second.own("revenue_fact").join(dims["store"], "storekey").collect()}
    wanted = retail.store_days(lines).join(dims["store"].select("storekey", "storeid"), "storekey").drop("storekey")
    got = refreshed_store_days(second)
    assert bag(got) == sorted(str(r) for r in wanted.select(*sorted(got.columns)).collect() if (r["calendarkey"], r["storeid"]) in gained)


def test_known_members_and_other_days_stay(refreshed):
    _, _, first, second = refreshed
    for name in ALL[:5]:
        assert set(bag(first.now(name))) <= set(bag(second.now(name)))
    days = {r[0] for r in second.own("revenue_fact").select("calendarkey").distinct().collect()}
    rewritten = {day for name, _, day in second.written if name in AGGREGATES}
    assert rewritten == days and {r[0] for r in first.now("store_day_sums").select("calendarkey").distinct().collect()} - days


def test_repeating_a_run_changes_nothing(spark, refreshed):
    src, root, _, second = refreshed
    wanted = everything(second)
    assert everything(refresh_warehouse(spark, src, root, LOAD_TIMES[1])) == wanted
    quiet = refresh_warehouse(spark, src, root, LOAD_TIMES[1] + dt.timedelta(microseconds=1))
    # Only rows that landed in that microsecond could differ; there are none.
    assert everything(quiet) == wanted and refreshed_store_days(quiet).count() == 0


def test_stopped_runs_can_be_repeated(spark, small_dir, monkeypatch):
    src, root = RetailSource.load(spark, small_dir), new_work_dir(spark, "test-stopped")
    # A small source keeps the runs short: one in twenty transactions.
    keep = F.pmod(F.xxhash64("tid"), F.lit(20)) == 0
    src = retail.replace(src, transactions=src.transactions.filter(keep), transaction_lines=src.transaction_lines.filter(keep))
    first = refresh_warehouse(spark, src, root, LOAD_TIMES[0])
    before = everything(first)
    steps = {"left": 0}

    def stopping(method):
        def wrapped(self, *args):
            result = method(self, *args)
            steps["left"] -= 1
            if steps["left"] == 0:
                raise InterruptedError
            return result
        return wrapped

    for name in ("append", "replace_days", "publish"):
        monkeypatch.setattr(LoadedTables, name, stopping(getattr(LoadedTables, name)))
    for stop in (3, 7, 9):
        steps["left"] = stop
        with pytest.raises(InterruptedError):
            refresh_warehouse(spark, src, root, LOAD_TIMES[1])
        assert everything(LoadedTables(spark, root, LOAD_TIMES[1])) == before
    steps["left"] = 11
    with pytest.raises(InterruptedError):  # stopped right after publishing
        refresh_warehouse(spark, src, root, LOAD_TIMES[1])
    wanted = everything(LoadedTables(spark, root, LOAD_TIMES[1] + dt.timedelta(days=1)))
    assert everything(refresh_warehouse(spark, src, root, LOAD_TIMES[1])) == wanted != before
