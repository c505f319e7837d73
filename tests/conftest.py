import os
import tempfile

import pytest

from adquality.session import build_session, session_settings
from adquality.streaming.stateful import STATE_STORE


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="adquality-tests-")
    session = build_session("local[4]", 4, **{"spark.checkpoint.dir": work})
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture
def row_state(spark):
    """The state store that stateful processors need."""
    with session_settings(spark, STATE_STORE):
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture
def folder(tmp_path) -> str:
    """A fresh folder for tables a test builds."""
    return str(tmp_path)
