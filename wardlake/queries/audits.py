"""Audit queries on landing files and raw rows. None of them modifies the source data."""

from pyspark.sql import DataFrame, SparkSession

from wardlake import tables
from wardlake.jobs import marts
from wardlake.operators import rules
from wardlake.plans import audit, curation, deliveries, quality
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot


def tenant_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows where the tenant named in the file differs from the source feed's tenant."""
    return audit.tenant_mismatches(Snapshot(spark, data_dir).raw)


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per tenant and source file."""
    return audit.rows_per_file(Snapshot(spark, data_dir).raw)


def duplicate_keys_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stays whose raw key strings match exactly."""
    return audit.repeated_raw_keys(Snapshot(spark, data_dir).raw)


def duplicate_keys_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stays, ignoring differences in key padding and formatting."""
    return audit.find_duplicate_stays(Snapshot(spark, data_dir).raw)


def unparsed_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find birth dates that are present but match no known format."""
    return audit.find_unparseable_values(Snapshot(spark, data_dir).raw, "date_of_birth")


def unparsed_admit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find admit timestamps that are present but match no known format."""
    return audit.find_unparseable_values(
        Snapshot(spark, data_dir).raw, "admit_datetime"
    )


def dedup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input, retained and removed row counts for deduplication."""
    return audit.summarize_deduplication(Snapshot(spark, data_dir).raw)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected row counts of the five tables after a run through all layers."""
    return audit.expected_row_counts(Snapshot(spark, data_dir).raw, RUN_TIMESTAMP)


def validation_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the validation result of each deduplicated admission before anything is written."""
    return curation.cleanse_and_validate(
        Snapshot(spark, data_dir).raw, RUN_TIMESTAMP
    ).select(
        "tenant_id",
        "mrn",
        "gender",
        "admit_datetime",
        "validation_status",
        "validation_error",
    )


def error_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank validation errors by the number of quarantined admissions they affect."""
    return rules.error_frequency(
        curation.cleanse_and_validate(Snapshot(spark, data_dir).raw, RUN_TIMESTAMP)
    )


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored raw columns against the silver schema and report values lost in conversion."""
    return audit.build_schema_report(
        spark.read.parquet(Snapshot(spark, data_dir).path("admission_raw"))
    )


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file with its size and whether it is ingested or why it is skipped."""
    snapshot = Snapshot(spark, data_dir)
    return deliveries.build_file_inventory(snapshot.config, snapshot.lines)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of lines that ingestion pads, truncates or misreads as data."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse(tables.TENANT_CONFIG) as warehouse:
        marts.write_rejected_lines(warehouse, snapshot.lines)
        return warehouse.read(tables.REJECTED_LINES)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that were uploaded more than once, regardless of file name."""
    return deliveries.find_duplicate_files(Snapshot(spark, data_dir).lines)


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files that contain nearly the same stays."""
    return deliveries.find_overlapping_files(Snapshot(spark, data_dir).raw)


def misfiled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in the wrong tenant's directory and check if their owner also has the rows."""
    snapshot = Snapshot(spark, data_dir)
    return deliveries.find_misrouted_files(snapshot.raw, snapshot.config)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated stays with conflicting values, per tenant and field."""
    return quality.count_duplicate_conflicts(Snapshot(spark, data_dir).raw)


def shadowed_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays quarantined only because deduplication kept an invalid record over a valid one."""
    return quality.find_shadowed_stays(Snapshot(spark, data_dir).raw, RUN_TIMESTAMP)


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which date formats each tenant sent, and when."""
    return quality.profile_date_formats(Snapshot(spark, data_dir).raw)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, padding, cardinality and length of each tenant's raw fields."""
    return quality.profile_columns(Snapshot(spark, data_dir).raw)


def tenant_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed, removed, quarantined and valid row counts per tenant and load month."""
    return quality.build_scorecard(Snapshot(spark, data_dir).raw, RUN_TIMESTAMP)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from admission to first ingestion, per tenant."""
    return quality.compute_arrival_lag(Snapshot(spark, data_dir).raw)


def approx_overused_mrns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MRNs that occur too often to belong to a single patient."""
    return quality.find_overused_mrns(Snapshot(spark, data_dir).raw)
