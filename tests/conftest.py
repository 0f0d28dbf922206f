"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os

import pytest

from cirrus.session import build_session


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="cirrus-tests")
    yield session


@pytest.fixture(scope="session")
def root_small() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_medium() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root_odd() -> str:
    return data_root("odd")
