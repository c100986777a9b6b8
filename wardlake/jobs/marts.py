"""Data mart jobs. Each rebuilds one derived table and returns its row count."""

from pyspark.sql import DataFrame

from wardlake import tables
from wardlake.plans import changes, deliveries, patients, privacy, trends
from wardlake.sources.warehouse import Warehouse


def write_rejected_lines(warehouse: Warehouse, lines: DataFrame) -> int:
    """Write the malformed archived `lines` that ingestion misparses, to send back to tenants."""
    malformed = deliveries.find_malformed_lines(
        warehouse.read(tables.TENANT_CONFIG), lines
    )
    return warehouse.replace(tables.REJECTED_LINES, malformed)


def write_history(warehouse: Warehouse) -> int:
    """Write the SCD Type 2 history of every stay."""
    return warehouse.replace(
        tables.HISTORY, changes.build_scd2_history(warehouse.read(tables.RAW))
    )


def write_patients(warehouse: Warehouse) -> int:
    """Write one current record per patient."""
    return warehouse.replace(
        tables.PATIENTS, patients.master(warehouse.read(tables.VALID))
    )


def write_persons(warehouse: Warehouse) -> int:
    """Write the mapping from patient records to resolved persons."""
    return warehouse.replace(
        tables.PERSONS, patients.resolve_persons(warehouse.read(tables.VALID))
    )


def write_patient_sketches(warehouse: Warehouse) -> int:
    """Write monthly sketches for estimating distinct patient counts over any period."""
    sketches = trends.build_patient_sketches(warehouse.read(tables.VALID))
    return warehouse.replace(tables.PATIENT_SKETCHES, sketches)


def write_pseudonymized(warehouse: Warehouse, secret: str) -> int:
    """Write the pseudonymized extract. Neither the secret nor the date shifts are stored."""
    extract = privacy.pseudonymize(warehouse.read(tables.VALID), secret)
    return warehouse.replace(tables.PSEUDONYMIZED, extract)
