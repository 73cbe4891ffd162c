"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lapsewise.session import build_session
from lapsewise.sources.outputs import read_latest_report
from tests.awkward import generate_edge_case_tables
from tests.helpers import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "lapsewise tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-data query plans by disabling auto broadcast joins and partition coalescing."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def out(tmp_path) -> Path:
    """Return the path of an output directory that does not exist yet."""
    return tmp_path / "out"


@pytest.fixture
def report(spark, out) -> Callable[[], dict]:
    """Return a function that reads the latest job report in ``out``."""
    return lambda: read_latest_report(spark, str(out))


def _data_dir_for_size(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return a data directory with about 1,000 members."""
    return _data_dir_for_size("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return a data directory with about 10,000 members, enough to test model accuracy."""
    return _data_dir_for_size("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a data directory with a few hundred users, covering edge cases and invalid values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
