"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from leaklens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(shuffle_partitions=8, app="leaklens-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def base_models(spark, sf0001) -> str:
    """The base preset fitted once on the smallest tables; returns the saved version."""
    from leaklens.plans.training import train_preset
    from leaklens.sources.tables import load_tests

    folder = tempfile.mkdtemp(prefix="leaklens-models-")
    return train_preset(load_tests(spark, sf0001), "base", folder)
