import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from salesmart.session import build_session
    session = build_session(
        "salesmart-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def mid_root():
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd_root():
    """A copy of the tables with extra nulls, repeated rows and repeated keys, beside the sized ones."""
    return f"{data_dir()}/odd"
