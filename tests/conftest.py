import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from airstream.session import build_session


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8"}
    session = build_session("local[4]", "airstream-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="airstream-tests-"))
    yield session


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request):
    """Table folders: the smallest scale and the copy with nulls, repeats and odd rows."""
    return os.path.join(_data_root(), request.param)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(_data_root(), "sf0.001")
