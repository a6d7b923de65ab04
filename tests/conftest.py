import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shops


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cartcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def month_shop(test_data):
    """Path to a dataset with one month of traffic (about 90,000 events)."""
    return test_data / "sf0.01"


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return shops.write_dataset(
        tmp_path_factory.mktemp("odd_shop"), **shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shops.write_dataset(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny_shop")
    return shops.write_dataset(
        data_dir, behavior_log=shops.TINY_LOG, item_catalog=shops.TINY_CATALOG
    )


@pytest.fixture(scope="session")
def predictable_shop(tmp_path_factory):
    return shops.write_dataset(
        tmp_path_factory.mktemp("predictable_shop"), **shops.make_predictable_tables()
    )
