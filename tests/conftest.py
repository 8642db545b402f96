"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from rosterline import RawLog, Warehouse
from rosterline.operators.skew import MAX_BROADCAST_KEYS_SETTING, MIN_SLICE_ROWS_SETTING
from tests import odd_data
from tests.support import local_session, session_settings


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a directory of small tables with dirty, skewed data: one employee accounts for a third of the rows."""
    return odd_data.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small data: slice hot keys and disable broadcasting of key sets."""
    with session_settings(
        spark, {MIN_SLICE_ROWS_SETTING: "1", MAX_BROADCAST_KEYS_SETTING: "0"}
    ):
        yield


@pytest.fixture
def raw(spark, tmp_path) -> RawLog:
    return RawLog(spark, str(tmp_path / "raw"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
