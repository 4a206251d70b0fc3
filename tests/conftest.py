"""Shared pytest fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starloom.jobs.warehouse import Warehouse
from starloom.session import build_session
from starloom.sources.snapshots import TableSet
from tests.event_log import event_log_settings
from tests.messy import write_messy_extracts
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session(
        "local[*]", settings | event_log_settings(tmp_path_factory.mktemp("events"))
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster_like(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic extracts with about 37,000 sales lines."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Directory of small extracts that consist mostly of edge cases."""
    return write_messy_extracts(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def store(spark, tmp_path) -> TableSet:
    return TableSet(spark, str(tmp_path / "tables"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
