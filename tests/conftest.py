import os

import pytest

from ledgerloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="ledgerloom-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
