"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from paysift.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paysift-tests-")
    session = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.ui.showConsoleProgress": "false",
    })
    yield session
    session.stop()
