import pytest

from tests.conftest import data_dir


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")
