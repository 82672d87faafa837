import os

import pytest

from tickfold.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("tickfold-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def mid_root() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_root() -> str:
    return f"{data_root()}/odd"
