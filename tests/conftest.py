import os
import tempfile

import pytest

from tallystream.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallystream-tests-")
    session = build_session(
        "local[4]", "tallystream-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.python.unix.domain.socket.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tallystream-out-")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="session")
def sf001_dir():
    return os.path.join(data_root(), "sf0.01")
