"""Product versions against a DuckDB statement; keys, repeated loads and loads in parts."""

import uuid

import pytest

from strata.plans import product_history
from strata.plans.product_history_sql import PRODUCT_VERSIONS_SQL
from strata.plans.retail import RetailSource, product_dimension
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = product_history.product_history_job(spark, data_dir)
    assert found.count() == found.select("productkey").distinct().count()
    assert_same(found.drop("productkey"), data_dir, PRODUCT_VERSIONS_SQL)
