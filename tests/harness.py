"""Helpers for fault injection and for inspecting Spark execution."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from wardlake.sources.warehouse import Table, Warehouse


@contextmanager
def crash_at(table: Table) -> Iterator[None]:
    """Inject a failure into writes to `table` and assert that the block raises it."""
    original_overwrite = Warehouse._overwrite

    def failing_overwrite(warehouse: Warehouse, target: Table, *args: object) -> object:
        if target in (table, table.beside("revisions")):
            raise OSError("staged crash")
        return original_overwrite(warehouse, target, *args)

    with patch.object(Warehouse, "_overwrite", failing_overwrite):
        with pytest.raises(Exception, match="staged crash"):
            yield


def list_scratch_files(spark: SparkSession) -> set[Path]:
    """List the data files in the session's local scratch directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, the final AQE plan comes first."""
    return df._jdf.queryExecution().executedPlan().toString()
