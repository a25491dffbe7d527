"""Shared fixtures: the Spark session and the sample and edge-case workspaces for query tests."""

from __future__ import annotations

import os

import pytest
from pyspark import cloudpickle

from sparklingo.session import build_session
from tests import doubles, odd_workspace

# Python workers cannot import the tests package, so pickle the test models by value.
cloudpickle.register_pickle_by_value(doubles)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "1",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and allow one retry per task, since a cluster also retries failed tasks.
    session = build_session("local[4, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory that contains sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    workspace_dir = tmp_path_factory.mktemp("odd-workspace")
    odd_workspace.write(workspace_dir)
    return str(workspace_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def model(tmp_path) -> doubles.RecordingModel:
    return doubles.RecordingModel(str(tmp_path / "model.log"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test. A value of None unsets the key."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    yield apply_settings
    apply_settings(original_settings)
