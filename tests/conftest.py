"""Fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="the sets of tables to compare queries on: awkward, single, empty, or folders in TEST_DATA_DIR",
    )
    parser.addoption(
        "--seed",
        type=int,
        default=0,
        help="the seed that the awkward tables are drawn with",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Xms1g -Xmn400m -XX:MetaspaceSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    """Return the root directory containing the sample tables at each scale."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, pytestconfig):
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **awkward_tables.generate_tables(pytestconfig.getoption("seed")),
    )


@pytest.fixture(scope="session")
def single_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("single"), **awkward_tables.SINGLE_ROW_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    """Return the dataset directory, parametrized over the datasets listed in `--tables`."""
    if request.param in ("awkward", "single", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return os.path.join(request.getfixturevalue("sample_root"), request.param)
