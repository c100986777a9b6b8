"""The Parquet snapshot used as input to the built-in queries."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake import schemas, tables
from wardlake.operators.schema_check import require_schema
from wardlake.sources import scratch
from wardlake.sources.archive import RestoredLandingArea
from wardlake.sources.layout import Partitioning
from wardlake.sources.warehouse import Table, Warehouse

# Queries use this fixed timestamp as the current time so their results are reproducible.
RUN_TIMESTAMP = datetime(2025, 1, 1)

SCHEMAS = {
    "tenant_config": schemas.TENANT_CONFIG_SCHEMA,
    "landing_lines": schemas.LANDING_LINES_SCHEMA,
    "admission_raw": schemas.RAW_SCHEMA,
    "admission_valid": schemas.VALID_SCHEMA,
    "group_members": schemas.GROUP_MEMBERS_SCHEMA,
    "column_masks": schemas.COLUMN_MASKS_SCHEMA,
}

_SNAPSHOT_NAMES_BY_TABLE = {
    tables.TENANT_CONFIG: "tenant_config",
    tables.RAW: "admission_raw",
    tables.VALID: "admission_valid",
    tables.GROUP_MEMBERS: "group_members",
    tables.COLUMN_MASKS: "column_masks",
}


@dataclass(frozen=True)
class Snapshot:
    """A directory containing each table in `SCHEMAS` as `<name>.parquet`.

    Reading a table raises `SchemaError` if a column is missing or has the wrong type.
    """

    spark: SparkSession
    folder: str

    @property
    def config(self) -> DataFrame:
        """The tenant configuration."""
        return self._read("tenant_config")

    @property
    def lines(self) -> DataFrame:
        """Archived landing files, one row per line."""
        return self._read("landing_lines")

    @property
    def raw(self) -> DataFrame:
        """Raw admissions, as ingested."""
        return self._read("admission_raw")

    @property
    def valid(self) -> DataFrame:
        """Curated admissions, one row per stay."""
        return self._read("admission_valid")

    @property
    def members(self) -> DataFrame:
        """Group memberships for each principal."""
        return self._read("group_members")

    @property
    def policy(self) -> DataFrame:
        """The column masking policy."""
        return self._read("column_masks")

    def path(self, name: str) -> str:
        """Return the Parquet path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def empty_landing(self) -> RestoredLandingArea:
        """Create an empty scratch landing area to restore files into."""
        return RestoredLandingArea(
            self.spark, scratch.create_scratch_folder(self.spark, "landing")
        )

    def landing(self) -> RestoredLandingArea:
        """Create a scratch landing area and restore all archived files into it."""
        landing = self.empty_landing()
        landing.restore(self.lines)
        return landing

    def lasting_warehouse(self, partition_by: Collection[Partitioning]) -> Warehouse:
        """Create an empty scratch warehouse that stays in the catalog until application exit."""
        root = scratch.create_scratch_folder(self.spark, "warehouse")
        return Warehouse(self.spark, root, f"scratch{uuid.uuid4().hex}", partition_by)

    @contextmanager
    def warehouse(
        self, *input_tables: Table, partition_by: Collection[Partitioning] = ()
    ) -> Iterator[Warehouse]:
        """Yield a scratch warehouse with `input_tables` attached from the snapshot.

        Catalog entries are dropped when the context exits. Files remain until the application
        exits, so DataFrames read from the warehouse stay usable. Tables are unpartitioned unless
        `partition_by` is set, as partitioning is not worth the cost for a single write and read.
        """
        warehouse = self.lasting_warehouse(partition_by)
        for table in input_tables:
            warehouse.attach(
                table,
                self.path(_SNAPSHOT_NAMES_BY_TABLE[table]),
                SCHEMAS[_SNAPSHOT_NAMES_BY_TABLE[table]],
            )
        try:
            yield warehouse
        finally:
            databases_df = self.spark.sql(
                f"SHOW DATABASES LIKE '{warehouse.namespace}_*'"
            )
            for (database,) in databases_df.collect():
                self.spark.sql(f"DROP DATABASE {database} CASCADE")

    def _read(self, name: str) -> DataFrame:
        require_schema(self.spark.read.parquet(self.path(name)), SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
