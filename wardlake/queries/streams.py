"""Queries that replay a snapshot through the streaming jobs, restarting them for each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import tables
from wardlake.operators.rules import VALID
from wardlake.queries.maintenance import LOAD_TIMESTAMPS
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot
from wardlake.sources.archive import split_into_batches
from wardlake.sources.layout import Partitioning
from wardlake.streaming import layers, monitors
from wardlake.streaming.replay import replay
from wardlake.streaming.runner import await_streams


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files as they arrive and return the raw table."""
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.empty_landing()
    with snapshot.warehouse(tables.TENANT_CONFIG) as warehouse:
        for batch_df in split_into_batches(snapshot.lines, LOAD_TIMESTAMPS[:-1]):
            landing.restore(batch_df)
            await_streams(layers.ingest_files(warehouse, landing))
        return warehouse.read(tables.RAW)


def stream_silver_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw stream and return valid and quarantined rows with validation results."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse(partition_by=[Partitioning.MONTH]) as warehouse:
        replay(
            snapshot.raw,
            lambda raw_df: layers.curate_rows(warehouse, raw_df, RUN_TIMESTAMP),
        )
        validation_columns = {
            "validation_status": F.lit(VALID),
            "validation_error": F.lit(""),
        }
        quarantined_df = warehouse.read(tables.QUARANTINE).drop("date_of_birth_raw")
        return (
            warehouse.read(tables.VALID)
            .withColumns(validation_columns)
            .unionByName(quarantined_df)
        )


def stream_gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish curated rows as they arrive and return the metrics table."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse() as warehouse:
        replay(
            snapshot.valid, lambda valid_df: layers.publish_rows(warehouse, valid_df)
        )
        return warehouse.read(tables.METRICS)


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each tenant's error rate over a one-week sliding window and return all windows."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse() as warehouse:
        replay(
            snapshot.raw,
            lambda raw_df: monitors.watch_error_rates(warehouse, raw_df, RUN_TIMESTAMP),
        )
        return warehouse.read(tables.ERROR_RATES)


def stream_feed_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tenants that send no data for over a week and return the alerts."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse() as warehouse:
        loads_df = snapshot.raw.select("tenant_id", "ingest_ts")
        replay(loads_df, lambda raw_df: monitors.watch_silences(warehouse, raw_df))
        return warehouse.read(tables.FEED_SILENCES)


def stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readmissions within 30 days of discharge and return the alerts."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse(partition_by=[Partitioning.MONTH]) as warehouse:
        stays_df = snapshot.valid.select(*monitors.ALERT_INPUT_COLUMNS, "ingest_ts")
        replay(
            stays_df, lambda valid_df: monitors.watch_readmissions(warehouse, valid_df)
        )
        return warehouse.read(tables.READMISSION_ALERTS)


def stream_open_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of stays not yet discharged and return the final counts."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse(partition_by=[Partitioning.MONTH]) as warehouse:
        replay(
            snapshot.raw,
            lambda raw_df: monitors.watch_open_stays(warehouse, raw_df, RUN_TIMESTAMP),
        )
        return warehouse.read(tables.OPEN_STAYS)
