"""Shared fixtures: one local Spark session and the folders of the generated tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from encore.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="encore-test-")
    session = build_session("local[4]", "encore-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.warehouse.dir": work + "/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
