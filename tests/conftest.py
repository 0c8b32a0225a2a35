"""Shared Spark session and test data fixtures."""

import itertools
import os
from pathlib import Path

import pytest

from threadmill.session import build_session
from threadmill.sources.snapshot_table import GRACE_SECONDS, SnapshotTable
from threadmill.sources.topics import FolderTopic

pytest.register_assert_rewrite("tests.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to check whole queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session in a time zone far from UTC, since results must not depend on the time zone."""
    session = build_session(
        "threadmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    """Return the directory of input tables for end-to-end query tests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory that creates an empty table with a given layout in the test's temporary directory."""
    counter = itertools.count()
    return lambda layout: SnapshotTable(
        spark, str(tmp_path / f"table-{next(counter)}"), layout
    )


@pytest.fixture
def new_topic(tmp_path):
    """Return a factory that creates an empty topic in the test's temporary directory."""
    counter = itertools.count()
    return lambda: FolderTopic(str(tmp_path / f"topic-{next(counter)}"))


@pytest.fixture
def set_conf(spark):
    """Provide a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def override_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def grace(set_conf):
    """Set a grace period that retains replaced files for the duration of a test."""
    set_conf(GRACE_SECONDS, "3600")
