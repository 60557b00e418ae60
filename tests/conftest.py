import os
import tempfile

import pytest

from obsengine.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests own their session, so they name their own shared folder.
    scratch = tempfile.mkdtemp(prefix="obsengine-tests-")
    session = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": scratch,
        "spark.sql.streaming.minBatchesToRetain": "2",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables() -> str:
    """The sf0.01 tables (TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys,
    kept beside the scale folders when it is available."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables beside the scale folders")
    return path


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
