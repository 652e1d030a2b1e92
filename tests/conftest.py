"""Fixtures shared by all tests."""

import os

import pytest

from forecourt.session import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the data directory containing every source table."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the directory of a 10x larger dataset for evaluating models and sketches."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
