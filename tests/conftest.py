"""Shared fixtures for the Spark session and test directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ratehouse.session import open_local_session
from ratehouse.sources.landing import LandingFolder
from ratehouse.sources.warehouse import Warehouse
from tests.awkward import copy_with_edge_cases


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the time zone, so use one far from UTC that has daylight saving time.
    conf = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    session = open_local_session(4, conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that query plans match those for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the sample tables with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("awkward")
    copy_with_edge_cases(data_root / "sf0.01", data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    (tmp_path / "landing").mkdir()
    return LandingFolder(spark, str(tmp_path / "landing"))
