"""Shared fixtures: one local Spark session and the test data folders.

The folder that holds sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from strata.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="strata-tests-")
    session = build_session(
        app="strata-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{work}/checkpoints",
               "spark.sql.warehouse.dir": f"{work}/warehouse",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copies of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
