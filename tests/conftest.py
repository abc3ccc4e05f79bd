"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from featurelab.operators import joins
from featurelab.runtime import build_session
from tests import awkward_rows
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    with build_session("featurelab tests", "local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def sample():
    """Return the directory of realistic sample tables, which are large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of small hand-written tables in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows.TABLES)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session config, and restore the original values on teardown."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(session_settings):
    """Simulate large tables by disabling partition coalescing and auto broadcast joins and shrinking Arrow batches."""
    session_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        }
    )


@pytest.fixture
def large_lookups(monkeypatch):
    """Treat every lookup table as too large to broadcast, and every join key with a few rows as skewed."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
