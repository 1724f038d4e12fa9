"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small ``odd`` copy with nulls and repeated keys beside them).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ridgeline.session import build_session


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]",
        shuffle_partitions=4,
        extra={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
