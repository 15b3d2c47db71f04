"""Shared pytest fixtures."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.sinks.database import session_database
from tallyhouse.sources.tables import SCHEMAS, table_path
from tests.odd_tables import write_edge_case_tables
from tests.support import write_rows

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A non-UTC time zone exposes jobs that depend on the session time zone. Failed tasks get a
    # retry, as on a cluster. Test inputs are too small for the optimising JIT compiler to pay off.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _get_sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _get_sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        write_rows(table_path(data_dir, name), name, [])
    return data_dir


@pytest.fixture(params=["odd_data", "small_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def database(spark):
    return session_database(spark)


@pytest.fixture
def table_name():
    return f"t_{uuid.uuid4().hex}"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
