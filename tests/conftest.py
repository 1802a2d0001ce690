"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from ringledger.session import build_session
from ringledger.sources.store import Store
from tests.awkward import build_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with DST. Results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
