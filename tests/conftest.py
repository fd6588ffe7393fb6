"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1``
(and ``odd``, a small copy of the tables with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from keyflow.session import build_session


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def disk_bytes(spark) -> int:
    """What shuffles and spills of this session hold on disk."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(n).length() for n in range(files.size()))


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="keyflow-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyflow-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="keyflow-test-")
