"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from segmentry.session import build_session
from tests.rough_data import write_dirty_copy
from tests.support import get_scale_dir


@pytest.fixture(scope="session", autouse=True)
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("segmentry tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return get_scale_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """A dataset of 2,000 customers, with edge-case rows added to every table."""
    directory = tmp_path_factory.mktemp("rough")
    write_dirty_copy(get_scale_dir("sf0.01"), directory)
    return str(directory)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
