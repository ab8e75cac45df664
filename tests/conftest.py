"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the generated table sets (``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``) comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="eventide-tests", master="local[4]", shuffle_partitions=4,
                            driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")
