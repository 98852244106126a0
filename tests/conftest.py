"""Shared fixtures: one local Spark session and the test tables folder."""

from __future__ import annotations

import os

import pytest

from uriage.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ck = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": str(ck)},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
