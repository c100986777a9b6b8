"""The curation job: split the raw table into valid and quarantined stays."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake import tables
from wardlake.functions.parsing import parse_integer
from wardlake.jobs import reports
from wardlake.operators.schema_check import require_schema
from wardlake.plans import curation
from wardlake.schemas import RAW_SCHEMA, STAY_KEY, VALID_SCHEMA
from wardlake.session import run_concurrently
from wardlake.sources import scratch
from wardlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StayLengthError(ValueError):
    """Raised in strict mode when a length of stay is not an integer."""


@dataclass(frozen=True)
class CurateReport:
    """Row counts for each curation outcome and each audit report."""

    read: int
    removed: int
    valid: int
    quarantined: int
    findings: dict[str, int]


@scratch.scope()
def curate(
    warehouse: Warehouse, clock: datetime, *, strict: bool = False, audit: bool = True
) -> CurateReport:
    """Overwrite the valid and quarantine tables, validating all rows as of `clock`.

    Nothing is written if the raw table fails its checks. Once they pass, the raw table audit runs
    concurrently with curation, since it does not depend on the curated output.
    """
    spark = warehouse.spark
    raw = warehouse.read(tables.RAW)
    validated = validate_raw_rows(raw, clock, strict=strict)

    def write_outputs() -> list:
        staged = scratch.materialize(validated)
        rank_errors = partial(
            reports.report_errors, warehouse, curation.quarantined_rows(staged)
        )
        write = partial(write_silver, warehouse, staged)
        return run_concurrently(spark, [write, rank_errors if audit else dict])

    audit_raw = partial(reports.report_cleansing, warehouse) if audit else dict
    write_results, total, findings = run_concurrently(
        spark, [write_outputs, raw.count, audit_raw]
    )
    (valid, quarantined), errors = write_results
    report = CurateReport(
        total, total - valid - quarantined, valid, quarantined, findings | errors
    )
    log.info("curated %s: %s", warehouse.namespace, report)
    return report


def validate_and_materialize(
    raw: DataFrame, clock: datetime, *, strict: bool = False
) -> DataFrame:
    """Validate and materialize raw rows before any write, so a failure leaves tables unchanged.

    A non-integer length of stay becomes null or, when `strict`, raises `StayLengthError`.
    """
    return scratch.materialize(validate_raw_rows(raw, clock, strict=strict))


def validate_raw_rows(
    raw: DataFrame, clock: datetime, *, strict: bool = False
) -> DataFrame:
    """Run the same checks as `validate_and_materialize`, but return a lazy DataFrame."""
    require_schema(raw, RAW_SCHEMA)
    if strict:
        column = "length_of_stay_days"
        if invalid_count := raw.where(
            F.col(column).isNotNull() & parse_integer(column).isNull()
        ).count():
            raise StayLengthError(f"{column} is no integer in {invalid_count} raw rows")
    return require_schema(curation.cleanse_and_validate(raw, clock), VALID_SCHEMA)


def write_silver(
    warehouse: Warehouse, judged: DataFrame, scope: Collection[str] | None = None
) -> list[int]:
    """Overwrite both silver tables, or their partitions in `scope`. Return the counts written."""
    writes = [
        partial(warehouse.replace, tables.VALID, curation.valid_rows(judged), scope),
        partial(
            warehouse.replace,
            tables.QUARANTINE,
            curation.quarantined_rows(judged),
            scope,
        ),
    ]
    return run_concurrently(warehouse.spark, writes)


def apply_silver_changes(
    warehouse: Warehouse,
    valid: DataFrame,
    quarantined: DataFrame,
    valid_deletes: DataFrame,
    quarantine_deletes: DataFrame,
) -> None:
    """Apply deletes and upserts to both silver tables by stay key."""
    upsert = partial(warehouse.upsert, key=STAY_KEY)
    writes = [
        partial(upsert, tables.VALID, valid, delete=valid_deletes, rebalance=False),
        partial(upsert, tables.QUARANTINE, quarantined, delete=quarantine_deletes),
    ]
    run_concurrently(warehouse.spark, writes)
