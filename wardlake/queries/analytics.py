"""Analytics queries on curated admissions: patients, pathways, occupancy, diagnoses and trends."""

from pyspark.sql import DataFrame, SparkSession

from wardlake import tables
from wardlake.jobs import marts
from wardlake.plans import diagnoses, occupancy, pathways, patients, stays, trends
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot


def patient_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one current record per patient and return the resulting table."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        marts.write_patients(warehouse)
        return warehouse.read(tables.PATIENTS)


def patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each person's MRNs within and across tenants and return the persons table."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        marts.write_persons(warehouse)
        return warehouse.read(tables.PERSONS)


def patient_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MRNs whose stays appear to belong to different people."""
    return patients.find_identity_conflicts(Snapshot(spark, data_dir).valid)


def fuzzy_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate patients within each tenant by fuzzy name matching."""
    return patients.find_probable_duplicates(Snapshot(spark, data_dir).valid)


def readmissions_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate per tenant, department and month."""
    return pathways.compute_readmission_rates(Snapshot(spark, data_dir).valid)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping or adjacent stays into episodes of care."""
    return pathways.build_episodes(Snapshot(spark, data_dir).valid)


def hospital_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfers, where another tenant admits a patient within a day of discharge."""
    return pathways.summarize_transfers(Snapshot(spark, data_dir).valid)


def provider_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provider centrality in each tenant's handoff graph of returning patients."""
    return pathways.compute_provider_centrality(Snapshot(spark, data_dir).valid)


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the beds occupied at midnight per tenant, department and day."""
    return occupancy.compute_midnight_census(
        Snapshot(spark, data_dir).valid, RUN_TIMESTAMP
    )


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent stays per tenant and month."""
    return occupancy.compute_monthly_peaks(
        Snapshot(spark, data_dir).valid, RUN_TIMESTAMP
    )


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent discharge diagnoses per tenant and year."""
    return diagnoses.get_top_diagnoses(Snapshot(spark, data_dir).valid)


def diagnosis_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions from admit diagnosis to discharge diagnosis."""
    return diagnoses.shifts(Snapshot(spark, data_dir).valid)


def diagnosis_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often diagnosis categories co-occur in a patient, relative to chance."""
    return diagnoses.compute_cooccurrence(Snapshot(spark, data_dir).valid)


def stay_length_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays whose reported length is negative or inconsistent with their dates."""
    return stays.find_length_mismatches(Snapshot(spark, data_dir).valid)


def long_stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that are unusually long for their diagnosis category."""
    return stays.find_long_stay_outliers(Snapshot(spark, data_dir).valid)


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of stay duration per tenant and department."""
    return stays.estimate_duration_quantiles(Snapshot(spark, data_dir).valid)


def provider_adjusted_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's observed length of stay with that expected for their case mix."""
    return stays.compute_provider_ratios(Snapshot(spark, data_dir).valid)


def chart_audit_sample(
    spark: SparkSession, data_dir: str, seed: str = "audit-1"
) -> DataFrame:
    """Draw a reproducible, weighted sample from each tenant and quarter for manual chart review."""
    return stays.sample_for_review(Snapshot(spark, data_dir).valid, seed)


def metrics_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly stays, patients and mean length of stay, with subtotals and a grand total."""
    return trends.compute_monthly_rollup(Snapshot(spark, data_dir).valid)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and estimate distinct patients per month, year and tenant."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        marts.write_patient_sketches(warehouse)
        return trends.estimate_patient_counts(warehouse.read(tables.PATIENT_SKETCHES))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's quarterly drift in admit type, department and discharge disposition."""
    return trends.compute_category_drift(Snapshot(spark, data_dir).valid)
