"""Shared test fixtures. ``TEST_DATA_DIR`` points to the sample tables, organized by scale factor."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from millweir.session import build_session, session_settings
from tests.odd_tables import build_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("millweir-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def dirty_sample_dir() -> str:
    """Return the path of the sample with nulls, duplicate rows and duplicate keys, or skip if it is not installed."""
    path = f"{os.environ['TEST_DATA_DIR']}/odd"
    return path if os.path.isdir(path) else pytest.skip(f"there is no {path}")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the handwritten edge cases."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that every lookup is treated as too large to broadcast."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
