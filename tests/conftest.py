"""Shared fixtures: one local Spark session for the whole run and the folder
of generated test tables (environment variable TEST_DATA_DIR)."""

from __future__ import annotations

import os
import tempfile

import pytest

from hirelake.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="hirelake-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="hirelake-test-")
