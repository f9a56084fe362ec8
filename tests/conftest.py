"""Shared fixtures: the Spark session, raw source directories and a temporary warehouse."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from storemart.session import build_session
from storemart.sources.warehouse import Warehouse
from tests.shops import make_clean_shop, make_messy_shop
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("messy"), make_messy_shop())


@pytest.fixture(scope="session")
def clean_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("clean"), make_clean_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
