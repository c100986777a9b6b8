"""Shared pytest fixtures."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_snapshot import write_edge_case_snapshot
from wardlake.operators import heavy_keys
from wardlake.session import build_session
from wardlake.sources.landing import LandingArea
from wardlake.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the `sf0.001`, `sf0.01` and `sf0.1` snapshots."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a small snapshot with many edge cases and return its directory."""
    snapshot_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_snapshot(snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture
def namespace() -> str:
    """Return a unique namespace for the test."""
    return f"test{uuid.uuid4().hex}"


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path, namespace: str) -> Warehouse:
    """Return an empty warehouse with the default layout."""
    return Warehouse(spark, str(tmp_path / "lake"), namespace)


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingArea:
    """Return an empty landing area."""
    return LandingArea(spark, str(tmp_path / "landing"))


@pytest.fixture
def small_tasks(monkeypatch: pytest.MonkeyPatch) -> int:
    """Lower the hot-key threshold to a few dozen rows and return it."""
    monkeypatch.setattr(heavy_keys, "MIN_HOT_ROWS", 25)
    return heavy_keys.MIN_HOT_ROWS
