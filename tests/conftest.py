"""Shared fixtures: one local Spark session, and the folder of landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from stratum.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("stratum-tests", cores="*", shuffle_partitions=8)
    session.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="stratum-test-")
