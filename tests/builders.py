"""Builders for small test inputs. All people, record numbers and hospitals are fictional."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardlake import tables
from wardlake.queries.snapshot import SCHEMAS
from wardlake.schemas import (
    FILE_FIELDS,
    GROUP_MEMBERS_SCHEMA,
    RAW_SCHEMA,
    TENANT_CONFIG_SCHEMA,
    VALID_SCHEMA,
)
from wardlake.sources.frames import create_local_dataframe
from wardlake.sources.landing import LandingArea
from wardlake.sources.warehouse import Table, Warehouse

_RAW = {
    "tenant_id": "north",
    "tenant_name": "North Clinic",
    "source_file_tenant_id": "NORTH",
    "mrn": "M1",
    "patient_first_name": "Ada",
    "patient_last_name": "Testwood",
    "date_of_birth": "1980-03-05",
    "gender": "F",
    "admit_datetime": "2024-03-05 10:00:00",
    "discharge_datetime": "2024-03-08 09:00:00",
    "admit_type": "Emergency",
    "department": "Cardiology",
    "attending_provider_id": "P1",
    "admit_diagnosis_code": "I10",
    "discharge_diagnosis_code": "E11.9",
    "discharge_disposition": "Home",
    "length_of_stay_days": "3",
    "source_path": "north/batch_1.txt",
    "ingest_ts": datetime(2024, 4, 1),
}
_TYPED = {
    "date_of_birth": date(1980, 3, 5),
    "admit_datetime": datetime(2024, 3, 5, 10),
    "discharge_datetime": datetime(2024, 3, 8, 9),
    "length_of_stay_days": 3,
}


def make_raw_row(**overrides: object) -> dict:
    """Build a raw row from valid defaults, with `overrides` applied."""
    assert overrides.keys() <= _RAW.keys()
    return _RAW | overrides


def make_valid_row(**overrides: object) -> dict:
    """Build a typed row for the valid table."""
    return make_raw_row(**_TYPED | overrides)


def make_csv_line(**overrides: object) -> str:
    """Format the result of `make_raw_row` as a CSV line for a landing file."""
    row = make_raw_row(**overrides)
    return ",".join(row[field] or "" for field in FILE_FIELDS)


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame with the raw table's schema."""
    return create_local_dataframe(
        spark, [list(row.values()) for row in rows], RAW_SCHEMA
    )


def make_valid_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame with the valid table's schema."""
    return create_local_dataframe(
        spark, [list(row.values()) for row in rows], VALID_SCHEMA
    )


def write_tenant_config(warehouse: Warehouse, *tenants: str | tuple) -> None:
    """Overwrite the tenant config. A bare id defines an active feed in a folder of that name."""
    rows = [
        (
            (entry, entry.title(), entry, "csv_admission", True)
            if isinstance(entry, str)
            else entry
        )
        for entry in tenants
    ]
    config = create_local_dataframe(warehouse.spark, rows, TENANT_CONFIG_SCHEMA)
    warehouse.replace(tables.TENANT_CONFIG, config)


def write_group_members(warehouse: Warehouse, *memberships: tuple[str, str]) -> None:
    """Overwrite the group members table with the given (principal, group) pairs."""
    members = create_local_dataframe(warehouse.spark, memberships, GROUP_MEMBERS_SCHEMA)
    warehouse.replace(tables.GROUP_MEMBERS, members)


def write_landing_file(landing: LandingArea, path: str, *lines: str) -> None:
    """Write a file atomically to a local landing area."""
    target = Path(landing.root, path)
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_path = target.with_name(".draft")
    temp_path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    temp_path.rename(target)


def list_data_files(warehouse: Warehouse, table: Table) -> set[Path]:
    """List a local table's data files. File names change on every rewrite."""
    return set(
        Path(warehouse.path(table).removeprefix("file:")).rglob("part-*.parquet")
    )


def write_snapshot(folder: Path, **rows_by_table: Iterable[Mapping | tuple]) -> str:
    """Write a snapshot with the given rows per table. The other tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            (
                row
                if isinstance(row, Mapping)
                else dict(zip(schema.names, row, strict=True))
            )
            for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
