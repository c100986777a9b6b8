"""Governance queries: access to patient identifiers, risk after masking, and de-identification."""

from pyspark.sql import DataFrame, SparkSession

from wardlake import tables
from wardlake.jobs import export, marts, mask
from wardlake.plans import access, curation, privacy, publishing
from wardlake.queries.layers import (
    AUTHORIZED_READER,
    UNAUTHORIZED_READER,
    UNLISTED_READER,
)
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot


def group_entitlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed reader, plus `UNLISTED_READER`, can view patient identifiers."""
    return access.get_entitlements(Snapshot(spark, data_dir).members, [UNLISTED_READER])


def mask_audit(
    spark: SparkSession,
    data_dir: str,
    layer: str = tables.ADMISSIONS.layer,
    table_name: str = tables.ADMISSIONS.name,
) -> DataFrame:
    """List the column masks bound to a table, by default the published admissions."""
    return access.get_mask_bindings(Snapshot(spark, data_dir).policy, layer, table_name)


def policy_masked_quarantine(
    spark: SparkSession, data_dir: str, reader: str = UNLISTED_READER
) -> DataFrame:
    """Write the quarantine table and read it as `reader`, applying the policy's column masks."""
    snapshot = Snapshot(spark, data_dir)
    quarantined_df = curation.quarantined_rows(
        curation.cleanse_and_validate(snapshot.raw, RUN_TIMESTAMP)
    )
    with snapshot.warehouse(tables.COLUMN_MASKS, tables.GROUP_MEMBERS) as warehouse:
        warehouse.replace(tables.QUARANTINE, quarantined_df)
        return mask.read_as_principal(warehouse, tables.QUARANTINE, reader)


def masked_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute identifier-dependent cohort counts for an authorized and an unauthorized reader."""
    snapshot = Snapshot(spark, data_dir)
    readers = [AUTHORIZED_READER, UNAUTHORIZED_READER]
    return privacy.compute_cohort_counts(
        publishing.build_admissions(snapshot.valid), snapshot.members, readers
    )


def metrics_small_cell_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics, pooling small cells that could identify a patient."""
    return privacy.compute_pooled_metrics(Snapshot(spark, data_dir).valid)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tenant's admissions that could be re-identified from unmasked columns."""
    return privacy.compute_reidentification_risk(Snapshot(spark, data_dir).valid)


def identifier_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find admissions whose unmasked text contains the patient's MRN or last name."""
    return privacy.find_identifier_leaks(Snapshot(spark, data_dir).valid)


def pseudonymized_extract(
    spark: SparkSession, data_dir: str, secret: str = "demo"
) -> DataFrame:
    """Write an extract with patient tokens and shifted dates and return the resulting table.

    The default secret is insecure. Pass a real one for any extract that will be shared.
    """
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        marts.write_pseudonymized(warehouse, secret)
        return warehouse.read(tables.PSEUDONYMIZED)


def tenant_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each tenant's masked admissions as CSV and return the file manifest."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        export.export(warehouse)
        return warehouse.read(tables.EXPORT_MANIFEST)
