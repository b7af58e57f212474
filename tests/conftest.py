"""Shared fixtures: one local Spark session and the record folders.

The folder holding the sf0.001, sf0.01 and sf0.1 record sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cdmflow.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="cdmflow-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g",
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="cdmflow-test-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="cdmflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
