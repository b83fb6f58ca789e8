"""Shared fixtures: one local Spark session, the table folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from tickstream.session import build_session


def tables_dir(scale: str) -> str:
    """The folder of one table set, under TEST_DATA_DIR (for example ``sf0.01``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="tickstream-tests",
        shuffle_partitions=4,
        extra_conf={"spark.sql.adaptive.coalescePartitions.enabled": "true"},
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickstream-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables_dir("sf0.001")
