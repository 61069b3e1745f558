from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from salesmart.session import build_session, overridden
from salesmart.sources import keyed
from salesmart.sources.warehouse import Warehouse
from tests.comparing import LARGE_DATA_CONFIG
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Skip the optimizing JIT compiler: the test data is too small to justify its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with overridden(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request) -> None:
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def small_ranges(monkeypatch) -> None:
    """Partition keyed tables into ranges of about ten rows."""
    monkeypatch.setattr(keyed, "_RANGE_ROWS", 10)


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), max_rows=0)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.create(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse")
    )
