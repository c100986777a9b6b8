"""Queries for incremental table maintenance and recovery from bad source files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import tables
from wardlake.jobs import curate, marts, merge, publish, recover, refresh, tenants
from wardlake.jobs.load import load_new_files
from wardlake.plans import changes, curation
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot
from wardlake.sources.archive import split_into_batches
from wardlake.sources.layout import Partitioning

LOAD_TIMESTAMPS = [datetime(2024, 5, 1), datetime(2024, 9, 1), RUN_TIMESTAMP]

_LOAD_ID = "snapshot"


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new files at each of `LOAD_TIMESTAMPS` and return the loaded files table.

    The final load runs twice; loads are idempotent, so the rerun adds nothing.
    """
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.empty_landing()
    with snapshot.warehouse(tables.TENANT_CONFIG) as warehouse:
        for load_ts, batch_df in zip(
            LOAD_TIMESTAMPS, split_into_batches(snapshot.lines, LOAD_TIMESTAMPS)
        ):
            landing.restore(batch_df)
            load_new_files(warehouse, landing, clock=load_ts)
        load_new_files(warehouse, landing, clock=LOAD_TIMESTAMPS[-1])
        return warehouse.read(tables.LOADED_FILES)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each load's new files through all layers and return the metrics table.

    Loads run at the last two `LOAD_TIMESTAMPS`. No file is read twice and no table is rebuilt.
    """
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.empty_landing()
    load_timestamps = LOAD_TIMESTAMPS[-2:]
    with snapshot.warehouse(
        tables.TENANT_CONFIG, partition_by=[Partitioning.MONTH]
    ) as warehouse:
        for load_ts, batch_df in zip(
            load_timestamps, split_into_batches(snapshot.lines, load_timestamps)
        ):
            landing.restore(batch_df)
            load_new_files(warehouse, landing, clock=load_ts, merge_loads=True)
        return warehouse.read(tables.METRICS)


def changed_tenant_refresh(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2024, 12, 31, 12)
) -> DataFrame:
    """Refresh from files landed before `first_run`, then rebuild only tenants with newer files.

    Returns each tenant's row counts and whether it was rebuilt.
    """
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.empty_landing()
    initial_df, incremental_df = split_into_batches(snapshot.lines, [first_run])
    with snapshot.warehouse(
        tables.TENANT_CONFIG, partition_by=[Partitioning.TENANT]
    ) as warehouse:
        landing.restore(initial_df)
        refresh.refresh(warehouse, landing, RUN_TIMESTAMP, skip=refresh.OPTIONAL_STAGES)
        landing.restore(incremental_df)
        rebuilt_tenant_ids = tenants.refresh_changed(warehouse, landing, RUN_TIMESTAMP)
        counts_df = tenants.count_rows_per_tenant(warehouse)

    tables_by_alias = {
        "bronze_rows": tables.RAW,
        "valid_rows": tables.VALID,
        "quarantined_rows": tables.QUARANTINE,
        "metric_rows": tables.METRICS,
    }
    count_exprs = [
        F.sum(
            F.when(F.col("table_name") == str(table), F.col("count")).otherwise(0)
        ).alias(name)
        for name, table in tables_by_alias.items()
    ]
    was_rebuilt = F.col("tenant_id").isin(rebuilt_tenant_ids).alias("rebuilt")
    return counts_df.groupBy("tenant_id").agg(was_rebuilt, *count_exprs)


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw admissions into a copy of the valid table; return each row with its outcome."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse(partition_by=[Partitioning.MONTH]) as warehouse:
        warehouse.replace(tables.VALID, snapshot.valid)
        merge.merge(warehouse, snapshot.raw, RUN_TIMESTAMP, _LOAD_ID, publish=False)
        merge_log_df = warehouse.read_batch(tables.MERGE_LOG, _LOAD_ID)
        return changes.explain_merge(
            warehouse.read(tables.VALID), merge_log_df, snapshot.valid
        )


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the downstream change feed produced by merging the raw admissions."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse() as warehouse:
        merge_log_df = changes.build_merge_log(
            snapshot.valid, curation.cleanse_and_validate(snapshot.raw, RUN_TIMESTAMP)
        )
        merge.write_change_feed(warehouse, merge_log_df, _LOAD_ID)
        change_feed_df = warehouse.read(tables.CHANGE_FEED)
    return change_feed_df.select(
        "admission_id", "tenant_id", "change_type", "changed_columns"
    )


def gold_metrics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metrics, update the groups affected by merging raw admissions, and return the table."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse(partition_by=[Partitioning.MONTH]) as warehouse:
        warehouse.replace(tables.VALID, snapshot.valid)
        publish.write_metrics(warehouse)
        publish.write_monthly_totals(warehouse)
        merge.merge(warehouse, snapshot.raw, RUN_TIMESTAMP, _LOAD_ID, publish=False)
        merge.update_metrics(
            warehouse, warehouse.read_batch(tables.MERGE_LOG, _LOAD_ID)
        )
        return warehouse.read(tables.METRICS)


def admission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each stay with its validity period (SCD Type 2)."""
    with Snapshot(spark, data_dir).warehouse(tables.RAW) as warehouse:
        marts.write_history(warehouse)
        return warehouse.read(tables.HISTORY)


def metrics_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute restatements of monthly admissions caused by late-arriving rows and corrections."""
    return changes.compute_restatements(Snapshot(spark, data_dir).raw, RUN_TIMESTAMP)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, replay quarantined rows with known errors fixed, and return the recovered stays."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse(
        tables.RAW, partition_by=[Partitioning.TENANT]
    ) as warehouse:
        curate.curate(warehouse, RUN_TIMESTAMP, audit=False)
        return recover.replay_quarantine(warehouse, RUN_TIMESTAMP)


def bad_file_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, roll back mostly invalid files, and return the outcome for each affected stay."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse(
        tables.RAW, partition_by=[Partitioning.TENANT]
    ) as warehouse:
        curate.curate(warehouse, RUN_TIMESTAMP, audit=False)
        return recover.roll_back_bad_files(warehouse, RUN_TIMESTAMP)
