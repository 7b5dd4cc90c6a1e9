"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardsift.session import SESSION_SETTINGS
from cardsift.sources.tables import TABLE_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# The tests run thousands of tiny stages, where the JVM's optimising JIT compiler only adds overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a DST time zone to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def given_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def data_dir():
    return given_tables("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return given_tables("sf0.001")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def tables(request):
    """Parametrize a test over the realistic, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
