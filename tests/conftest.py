"""Shared fixtures: a local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from streamfold.session import make_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = make_session("local[4]", app="streamfold-tests", shuffle_partitions=8,
                           conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="streamfold-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(_data_root(), "sf0.001")
