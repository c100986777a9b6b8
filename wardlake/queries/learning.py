"""ML queries that train models on a snapshot. Default dates assume 2020-2021 admissions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake import tables
from wardlake.jobs import learn
from wardlake.models import file_anomalies, harmonization
from wardlake.plans import publishing
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot


def stay_length_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2021, 7, 1)
) -> DataFrame:
    """Train on admissions before `test_from` and predict length of stay for the rest."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        return learn.train_stay_length(warehouse, test_from).predictions


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2021, 7, 1),
    test_to: date = date(2021, 11, 30),
) -> DataFrame:
    """Score readmission risk for discharges in the test period, training on earlier ones."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        return learn.train_readmission_risk(warehouse, test_from, test_to).predictions


def admission_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2021, 12, 1)
) -> DataFrame:
    """Return forecast and actual daily admissions per tenant for four weeks from `start`."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        return learn.forecast_admissions(warehouse, start).predictions.drop(
            "baseline_count"
        )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment patients by admission frequency, length of stay and recency."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        return learn.segment_patients(warehouse)


def probabilistic_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link patient records, tolerating misspelled or changed names and incorrect birth dates."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        return learn.match_patients(warehouse)


def anomalous_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivery for anomalies against its tenant's typical size, formats and errors."""
    return file_anomalies.score_deliveries(Snapshot(spark, data_dir).raw, RUN_TIMESTAMP)


def category_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mapping from tenant-specific values to canonical categories."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        learn.map_categories(warehouse)
        return warehouse.read(tables.CATEGORY_MAP)


def harmonized_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by canonical category so they are comparable across tenants."""
    valid_df = Snapshot(spark, data_dir).valid
    return publishing.compute_metrics(
        harmonization.harmonize(
            valid_df, harmonization.build_category_mapping(valid_df)
        )
    )
