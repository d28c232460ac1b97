"""Shared fixtures for the local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tallyfit.session import build_session
from tests import made_up


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="test the jobs on this folder of TEST_DATA_DIR instead",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        folders = metafunc.config.getoption("--tables", None) or ["sf0.001", "made_up"]
        metafunc.parametrize("data_dir", folders, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # On tiny tables, runtime is dominated by compilation, process startup and connection setup.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    """Write small synthetic tables of edge-case rows and return their directory."""
    return made_up.write_all_tables(tmp_path_factory.mktemp("made_up"))


@pytest.fixture(scope="session")
def data_dir(request, made_up_dir):
    return (
        made_up_dir
        if request.param == "made_up"
        else str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the medium-sized sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
