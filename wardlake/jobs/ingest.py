"""The ingestion job: copy every active feed's files, unchanged, into the raw table."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wardlake import tables
from wardlake.functions.text import parent_folder
from wardlake.functions.times import timestamp_literal
from wardlake.jobs import reports
from wardlake.session import run_concurrently
from wardlake.sources.landing import Feed, FeedError, LandingArea, load_feeds
from wardlake.sources.scratch import materialize
from wardlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class IngestReport:
    """Row counts for the raw table and each audit report after ingestion."""

    rows: int
    findings: dict[str, int]


def ingest(
    warehouse: Warehouse, landing: LandingArea, clock: datetime, *, strict: bool = False
) -> IngestReport:
    """Overwrite the raw table with all landing files and audit it. No rows are rejected."""
    write_raw(warehouse, landing, clock, strict=strict)
    checks = [
        partial(reports.count_rows, warehouse, [tables.RAW]),
        partial(reports.report_ingestion, warehouse),
    ]
    counts, findings = run_concurrently(warehouse.spark, checks)
    return IngestReport(counts[str(tables.RAW)], findings)


def write_raw(
    warehouse: Warehouse, landing: LandingArea, clock: datetime, *, strict: bool = False
) -> int:
    """Overwrite the raw table and return the number of rows written.

    Fails before writing if no feed is active or, when `strict`, if a feed has no files.
    """
    feeds = load_feeds(warehouse.read(tables.TENANT_CONFIG))
    with landing.packed_reads():
        if strict:
            _require_files(landing, feeds)
        return warehouse.replace(tables.RAW, with_load_time(landing.read(feeds), clock))


def snapshot_file_listing(landing: LandingArea, feeds: list[Feed]) -> DataFrame:
    """Materialize the feeds' current file listing for later change detection."""
    with landing.packed_reads():
        return materialize(landing.list_files(feeds))


def with_load_time(df: DataFrame, clock: datetime) -> DataFrame:
    """Convert landing rows to raw rows by adding the ingestion timestamp."""
    return df.withColumn("ingest_ts", timestamp_literal(clock))


def _require_files(landing: LandingArea, feeds: list[Feed]) -> None:
    folders = landing.list_files(feeds).select(parent_folder("source_path")).distinct()
    non_empty_folders = {folder for (folder,) in folders.collect()}
    empty_feeds = {
        f"{feed.tenant_id} ({feed.folder})"
        for feed in feeds
        if feed.folder not in non_empty_folders
    }
    if empty_feeds:
        raise FeedError(
            f"no admission file was delivered for {', '.join(sorted(empty_feeds))}"
        )
