"""Shared fixtures: one local Spark session and the folders of landed logs."""

from __future__ import annotations

import os
import tempfile

import pytest

from viewstream.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="viewstream-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine; name a scratch folder only when the cluster names none.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="viewstream-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders():
    base = data_dir()
    return {name: os.path.join(base, name) for name in ("sf0.001", "sf0.01", "sf0.1", "odd")
            if os.path.isdir(os.path.join(base, name))}
