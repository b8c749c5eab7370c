import os
import tempfile

import pytest

from aqueduct.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="aqueduct-test-")
    session = build_session("local[4]", app_name="aqueduct-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="aqueduct-scratch-")
