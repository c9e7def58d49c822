import os

import pytest

from fieldfuse.inputs import Inputs
from fieldfuse.session import get_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """The smallest dataset plus edge cases (nulls, ties, duplicates, corrupt files), split across several files."""
    return odd_tables.write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    """The lookup and model tables, with no photos, samples, requests or logs."""
    return odd_tables.write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def vocabulary(spark, tiny_dir):
    return Inputs(spark, tiny_dir).vocabulary


@pytest.fixture(scope="session")
def model(spark, tiny_dir):
    return Inputs(spark, tiny_dir).model()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")
