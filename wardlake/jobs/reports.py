"""Write the audit reports for a load.

Reports contain record numbers, so they are written to tables and only their row counts are logged.
"""

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from wardlake import tables
from wardlake.operators.rules import error_frequency
from wardlake.plans import audit
from wardlake.session import run_concurrently
from wardlake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def report_ingestion(warehouse: Warehouse) -> dict[str, int]:
    """Write the tenant mismatch, rows-per-file and duplicate key reports; return row counts."""
    raw_df = warehouse.read(tables.RAW)
    reports = {
        tables.TENANT_MISMATCHES: audit.tenant_mismatches(raw_df),
        tables.ROWS_PER_FILE: audit.rows_per_file(raw_df),
        tables.DUPLICATE_RAW_KEYS: audit.repeated_raw_keys(raw_df),
    }
    return _write_reports(warehouse, reports)


def report_cleansing(warehouse: Warehouse) -> dict[str, int]:
    """Write the raw table's unparseable date and duplicate stay reports; return row counts."""
    raw_df = warehouse.read(tables.RAW)
    reports = {
        tables.UNPARSED_BIRTH_DATES: audit.find_unparseable_values(
            raw_df, "date_of_birth"
        ),
        tables.UNPARSED_ADMIT_TIMES: audit.find_unparseable_values(
            raw_df, "admit_datetime"
        ),
        tables.DUPLICATE_STAYS: audit.find_duplicate_stays(raw_df),
    }
    return _write_reports(warehouse, reports)


def report_errors(warehouse: Warehouse, quarantined: DataFrame) -> dict[str, int]:
    """Write the error frequency report for the `quarantined` rows and return its row count."""
    return _write_reports(
        warehouse, {tables.ERROR_FREQUENCY: error_frequency(quarantined)}
    )


def write_all_reports(warehouse: Warehouse) -> dict[str, int]:
    """Write all reports on the raw and quarantine tables and return their row counts."""
    report_jobs = [
        partial(report_ingestion, warehouse),
        partial(report_cleansing, warehouse),
        partial(report_errors, warehouse, warehouse.read(tables.QUARANTINE)),
    ]
    ingestion, cleansing, errors = run_concurrently(warehouse.spark, report_jobs)
    return ingestion | cleansing | errors


def count_rows(warehouse: Warehouse, counted: Iterable[Table]) -> dict[str, int]:
    """Read the given tables and return their row counts by table name."""
    counts = dict(
        audit.row_counts({table: warehouse.read(table) for table in counted}).collect()
    )
    log.info("rows in %s: %s", warehouse.namespace, counts)
    return counts


def _write_reports(
    warehouse: Warehouse, reports: Mapping[Table, DataFrame]
) -> dict[str, int]:
    writes = [partial(warehouse.replace, table, df) for table, df in reports.items()]
    counts = dict(zip(map(str, reports), run_concurrently(warehouse.spark, writes)))
    log.info("report rows in %s: %s", warehouse.namespace, counts)
    return counts
