import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chargelake.operators import joins
from chargelake.session import build_session
from tests.odd_tables import write_fuzzed_copy
from tests.support import session_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables that are large enough to measure the accuracy of estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """The smallest sample tables, fuzzed with nulls, duplicates and edge-case values."""
    return write_fuzzed_copy(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def data(tmp_path) -> Path:
    """Temporary directory for a test's input tables."""
    return tmp_path / "data"


@pytest.fixture
def lake(tmp_path) -> str:
    """Temporary directory for job output."""
    return str(tmp_path / "lake")


@pytest.fixture
def nothing_fits_broadcast(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcast joins to force the strategy used when both sides are large."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
