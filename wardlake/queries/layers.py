"""Queries that run the ingest, curate, publish and mask jobs, individually or end to end."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import tables
from wardlake.jobs import curate, ingest, mask, publish, refresh, reports, tenants
from wardlake.plans import curation, publishing
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot
from wardlake.sources.archive import split_into_batches

AUTHORIZED_READER = "clinician"
UNAUTHORIZED_READER = "analyst"
UNLISTED_READER = "visitor"


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landing files, ingest and audit them, and return the raw table."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse(tables.TENANT_CONFIG) as warehouse:
        ingest.ingest(warehouse, snapshot.landing(), RUN_TIMESTAMP)
        return warehouse.read(tables.RAW)


def silver_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate and audit the raw admissions, and return the valid table."""
    with Snapshot(spark, data_dir).warehouse(tables.RAW) as warehouse:
        curate.curate(warehouse, RUN_TIMESTAMP)
        return warehouse.read(tables.VALID)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw admissions, and return the quarantine table."""
    with Snapshot(spark, data_dir).warehouse(tables.RAW) as warehouse:
        curate.curate(warehouse, RUN_TIMESTAMP, audit=False)
        return warehouse.read(tables.QUARANTINE)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated admissions and their metrics, and return the admissions table."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        publish.publish(warehouse)
        return warehouse.read(tables.ADMISSIONS)


def gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the metrics of the curated admissions, and return the metrics table."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        publish.write_metrics(warehouse)
        reports.count_rows(warehouse, [tables.METRICS])
        return warehouse.read(tables.METRICS)


def gold_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and mask admissions, then read them as an authorized and an unauthorized reader."""
    with Snapshot(spark, data_dir).warehouse(
        tables.VALID, tables.GROUP_MEMBERS
    ) as warehouse:
        publish.write_gold(warehouse)
        mask.mask(warehouse)
        reader_dfs = [
            mask.read_as_principal(warehouse, tables.ADMISSIONS, reader).select(
                F.lit(reader).alias("reader"), "*"
            )
            for reader in (AUTHORIZED_READER, UNAUTHORIZED_READER)
        ]
        return reduce(DataFrame.union, reader_dfs)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four jobs with their reports, then read the admissions as an unauthorized reader."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse(tables.TENANT_CONFIG, tables.GROUP_MEMBERS) as warehouse:
        refresh.refresh(warehouse, snapshot.landing(), RUN_TIMESTAMP)
        return mask.read_as_principal(warehouse, tables.ADMISSIONS, UNAUTHORIZED_READER)


def recover_interrupted_refresh(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Simulate recovery from an interrupted refresh, and return the resulting metrics table.

    The first refresh processes the files that arrived before `first_run`. The second processes all
    files, stops between the two silver table writes and is then resumed.
    """
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.empty_landing()
    skip = refresh.OPTIONAL_STAGES
    first_batch, second_batch = split_into_batches(snapshot.lines, [first_run])
    with snapshot.warehouse(tables.TENANT_CONFIG) as warehouse:
        landing.restore(first_batch)
        refresh.refresh(warehouse, landing, RUN_TIMESTAMP, skip=skip)
        landing.restore(second_batch)
        refresh.refresh(
            warehouse, landing, RUN_TIMESTAMP, skip=skip, stop_after="valid"
        )
        refresh.resume(warehouse, landing)
        return warehouse.read(tables.METRICS)


def tenant_offboarding(
    spark: SparkSession, data_dir: str, tenant_id: str = "hosp07"
) -> DataFrame:
    """Refresh, offboard a tenant, and return before and after row counts per tenant and table."""
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.landing()
    skip = refresh.OPTIONAL_STAGES
    with snapshot.warehouse(tables.TENANT_CONFIG) as warehouse:
        refresh.refresh(warehouse, landing, RUN_TIMESTAMP, skip=skip)
        return tenants.offboard(warehouse, landing, RUN_TIMESTAMP, tenant_id, skip=skip)


def raw_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics from raw admissions in a single plan, without writing any tables."""
    validated_df = curation.cleanse_and_validate(
        Snapshot(spark, data_dir).raw, RUN_TIMESTAMP
    )
    return publishing.compute_metrics(curation.valid_rows(validated_df))


def admissions_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten published admissions."""
    return publishing.preview(
        publishing.build_admissions(Snapshot(spark, data_dir).valid)
    )
