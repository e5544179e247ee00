"""Shared fixtures: one local Spark session with its own checkpoint folder,
and the folder of test tables named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from starledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoint"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
