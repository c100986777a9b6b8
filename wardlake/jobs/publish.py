"""Publishing job: build the admissions and metrics tables from the valid stays."""

from collections.abc import Collection
from functools import partial

from wardlake import tables
from wardlake.jobs import reports
from wardlake.plans import publishing
from wardlake.session import run_concurrently
from wardlake.sources.warehouse import Warehouse


def publish(warehouse: Warehouse) -> dict[str, int]:
    """Overwrite both gold tables, then read them back and return their row counts."""
    write_gold(warehouse)
    return reports.count_rows(warehouse, [tables.ADMISSIONS, tables.METRICS])


def write_gold(warehouse: Warehouse, scope: Collection[str] | None = None) -> None:
    """Overwrite both gold tables, or only the tenant partitions in `scope`."""
    writes = [
        partial(write, warehouse, scope) for write in (write_admissions, write_metrics)
    ]
    run_concurrently(warehouse.spark, writes)


def write_admissions(warehouse: Warehouse, scope: Collection[str] | None = None) -> int:
    """Overwrite the admissions table and return the number of rows written."""
    valid_df = warehouse.read(tables.VALID, scope)
    return warehouse.replace(
        tables.ADMISSIONS, publishing.build_admissions(valid_df), scope
    )


def write_metrics(warehouse: Warehouse, scope: Collection[str] | None = None) -> int:
    """Overwrite the metrics and any existing monthly totals; return the metrics row count."""
    if warehouse.exists(tables.MONTHLY_TOTALS):
        write_monthly_totals(warehouse, scope)
    valid_df = warehouse.read(tables.VALID, scope)
    return warehouse.replace(
        tables.METRICS, publishing.compute_metrics(valid_df), scope
    )


def write_monthly_totals(
    warehouse: Warehouse, scope: Collection[str] | None = None
) -> int:
    """Overwrite the monthly totals, which let merges update the metrics without a full scan."""
    exploded_df = publishing.explode_monthly_keys(warehouse.read(tables.VALID, scope))
    totals_df = publishing.aggregate_totals(exploded_df, publishing.MONTHLY_KEY)
    return warehouse.replace(tables.MONTHLY_TOTALS, totals_df, scope)
