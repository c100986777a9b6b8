"""Queries that run each step of the four jobs in isolation to inspect its output on a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import tables
from wardlake.functions.numbers import rounded_mean
from wardlake.functions.parsing import parse_date, parse_integer, parse_timestamp
from wardlake.functions.text import trim_upper
from wardlake.functions.times import timestamp_literal
from wardlake.jobs.ingest import with_load_time
from wardlake.jobs.mask import bind_masks
from wardlake.jobs.publish import write_admissions
from wardlake.operators import rules
from wardlake.operators.masks import DATE_MASK, STRING_MASK, Mask
from wardlake.operators.schema_check import require_schema
from wardlake.plans import access, curation, deliveries, publishing
from wardlake.queries.layers import AUTHORIZED_READER, UNAUTHORIZED_READER
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot
from wardlake.schemas import FILE_FIELDS, RECORD_COLUMNS, STAY_KEY, VALID_SCHEMA
from wardlake.sources.landing import load_feeds
from wardlake.sources.warehouse import DEFAULT_PARTITIONING

_AVG_LOS_COLUMN = "avg_length_of_stay_days"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid table through the catalog. Filtering by tenant prunes partitions."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.lasting_warehouse(DEFAULT_PARTITIONING)
    warehouse.replace(tables.VALID, snapshot.valid)
    return spark.table(warehouse.name(tables.VALID))


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the raw table with its cleansed rows and schema, and return it."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.warehouse() as warehouse:
        warehouse.replace(tables.RAW, snapshot.raw)
        warehouse.rewrite(tables.RAW, curation.cleanse(warehouse.read(tables.RAW)))
        return spark.table(warehouse.name(tables.RAW))


def active_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active feeds with their file and record counts."""
    snapshot = Snapshot(spark, data_dir)
    return deliveries.compute_feed_volumes(snapshot.config, snapshot.lines)


def csv_glob_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files selected for ingestion."""
    snapshot = Snapshot(spark, data_dir)
    files_df = snapshot.landing().list_files(load_feeds(snapshot.config))
    return files_df.select("source_path").distinct()


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of all active feeds, keeping duplicates."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.landing().read(load_feeds(snapshot.config))


def csv_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landing file lines into fields by position, without further transformation."""
    return union_feeds(spark, data_dir).select(*FILE_FIELDS)


def tenant_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's feed-assigned tenant alongside the tenant ID in its source file."""
    landing_df = union_feeds(spark, data_dir)
    return landing_df.select("tenant_id", "tenant_name", "source_file_tenant_id", "mrn")


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source path and ingestion timestamp of each landed row."""
    raw_df = with_load_time(union_feeds(spark, data_dir), RUN_TIMESTAMP)
    return raw_df.select(*STAY_KEY, "source_path", "ingest_ts")


def curation_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the patient key and the raw columns that curation casts, pruning all others."""
    raw_df = Snapshot(spark, data_dir).raw
    return raw_df.select(
        *STAY_KEY, "discharge_datetime", "date_of_birth", "length_of_stay_days"
    )


def parse_date_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw birth date alongside its parsed value."""
    raw_df = Snapshot(spark, data_dir).raw
    return raw_df.select("date_of_birth", parse_date("date_of_birth").alias("parsed"))


def parse_timestamp_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw admit timestamp alongside its parsed value."""
    raw_df = Snapshot(spark, data_dir).raw
    return raw_df.select(
        "admit_datetime", parse_timestamp("admit_datetime").alias("parsed")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw MRN and gender alongside its normalized value."""
    return Snapshot(spark, data_dir).raw.select(
        "mrn",
        F.trim("mrn").alias("clean_mrn"),
        "gender",
        trim_upper("gender").alias("clean_gender"),
    )


def typed_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw length of stay to an integer, and admit time to a date and a canonical string."""
    admit_ts = parse_timestamp("admit_datetime")
    return Snapshot(spark, data_dir).raw.select(
        parse_integer("length_of_stay_days").alias("stay_days"),
        admit_ts.cast("date").alias("admit_date"),
        admit_ts.cast("string").alias("admit_text"),
    )


def cleanse_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with values trimmed and cast to their target types."""
    return curation.cleanse(Snapshot(spark, data_dir).raw)


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the silver schema columns from cleansed rows. Fails if any is missing or mistyped."""
    return require_schema(cleanse_typed(spark, data_dir), VALID_SCHEMA).select(
        *RECORD_COLUMNS
    )


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each stay, before validation."""
    return curation.deduplicate(cleanse_typed(spark, data_dir))


def icd10_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per admit diagnosis code and flag whether it matches the ICD-10 format."""
    code = F.col("admit_diagnosis_code")
    well_formed = code.rlike(curation.ICD10_REGEX).alias("well_formed")
    return cleanse_typed(spark, data_dir).groupBy(code, well_formed).count()


def run_timestamp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run timestamp with per-tenant counts of admissions and births dated after it."""
    run_ts = timestamp_literal(RUN_TIMESTAMP)
    by_tenant = cleanse_typed(spark, data_dir).groupBy("tenant_id")
    return by_tenant.agg(
        run_ts.alias("clock"),
        F.count_if(F.col("admit_datetime") > run_ts).alias("future_admits"),
        F.count_if(F.col("date_of_birth") > F.to_date(run_ts)).alias("future_births"),
    )


def rule_mrn_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with a missing MRN."""
    return _get_rule_violations(spark, data_dir, "mrn_required")


def rule_gender_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with an unrecognized gender code."""
    return _get_rule_violations(spark, data_dir, "gender_domain")


def rule_admit_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with a missing or unparseable admit timestamp."""
    return _get_rule_violations(spark, data_dir, "admit_required")


def rule_birth_parseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays whose birth date is present but unparseable."""
    return _get_rule_violations(spark, data_dir, "birth_parseable")


def rule_admit_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with an admit timestamp in the future."""
    return _get_rule_violations(spark, data_dir, "admit_not_future")


def rule_birth_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with a birth date in the future."""
    return _get_rule_violations(spark, data_dir, "birth_not_future")


def rule_birth_before_admit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays whose admit date precedes the patient's birth date."""
    return _get_rule_violations(spark, data_dir, "birth_before_admit")


def rule_discharge_after_admit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays whose discharge precedes their admission."""
    return _get_rule_violations(spark, data_dir, "discharge_after_admit")


def rule_admit_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with a malformed admit diagnosis code."""
    return _get_rule_violations(spark, data_dir, "admit_code")


def rule_discharge_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with a malformed discharge diagnosis code."""
    return _get_rule_violations(spark, data_dir, "discharge_code")


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every deduplicated stay with its validation result."""
    return curation.cleanse_and_validate(Snapshot(spark, data_dir).raw, RUN_TIMESTAMP)


def collect_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined stay with its validation errors and error count."""
    error_count = F.size(rules.error_list()).alias("error_count")
    return route_quarantine(spark, data_dir).select(
        *STAY_KEY, error_count, "validation_error"
    )


def explode_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error for each quarantined stay."""
    error = F.explode(rules.error_list()).alias("error")
    return validate_rows(spark, data_dir).select(*STAY_KEY, error)


def errors_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors with their counts, most frequent first."""
    ranked_df = rules.error_frequency(validate_rows(spark, data_dir))
    return ranked_df.orderBy("position", "error").drop("position")


def route_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that curation would write to the valid table."""
    return curation.valid_rows(validate_rows(spark, data_dir))


def route_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that curation would write to the quarantine table."""
    return curation.quarantined_rows(validate_rows(spark, data_dir))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curated stay's natural key and its published surrogate key."""
    return Snapshot(spark, data_dir).valid.select(*STAY_KEY, publishing.admission_id())


def publish_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that publishing would write to the admissions table."""
    return publishing.build_admissions(Snapshot(spark, data_dir).valid)


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that publishing would write to the metrics table."""
    return publishing.compute_metrics(Snapshot(spark, data_dir).valid)


def metrics_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute admission count and mean, min and max length of stay per tenant and department."""
    return _get_metric_breakdown(spark, data_dir, "by_department")


def metrics_by_admit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute admission count and mean length of stay per tenant and admit type."""
    breakdown_df = _get_metric_breakdown(spark, data_dir, "by_admit_type")
    return breakdown_df.select(
        "tenant_id", "tenant_name", "admit_type", "admission_count", _AVG_LOS_COLUMN
    )


def metrics_by_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays per tenant and discharge disposition."""
    breakdown_df = _get_metric_breakdown(spark, data_dir, "by_discharge_disposition")
    discharge_count = F.col("admission_count").alias("discharge_count")
    return breakdown_df.select(
        "tenant_id", "tenant_name", "discharge_disposition", discharge_count
    )


def round_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean length of stay per provider, with the same rounding as the metrics table."""
    los_column = "length_of_stay_days"
    by_provider = Snapshot(spark, data_dir).valid.groupBy(
        "tenant_id", "attending_provider_id"
    )
    return by_provider.agg(
        rounded_mean(F.sum(los_column), F.count(los_column)).alias(_AVG_LOS_COLUMN)
    )


def masked_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published admissions through SQL as a reader with no group memberships."""
    with Snapshot(spark, data_dir).warehouse(tables.VALID) as warehouse:
        write_admissions(warehouse)
        bind_masks(warehouse, tables.ADMISSIONS, access.IDENTIFIER_MASKS)
        return spark.sql(f"SELECT * FROM {warehouse.namespace}_{tables.ADMISSIONS}")


def mask_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's MRN and names as seen by authorized and unauthorized readers."""
    return _compare_masked_values(spark, data_dir, STRING_MASK)


def mask_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's birth date as seen by authorized and unauthorized readers."""
    return _compare_masked_values(spark, data_dir, DATE_MASK)


def _get_rule_violations(
    spark: SparkSession, data_dir: str, rule_name: str
) -> DataFrame:
    (rule,) = [
        rule
        for rule in curation.admission_rules(RUN_TIMESTAMP)
        if rule.name == rule_name
    ]
    validated_df = rules.with_validation_result(dedup_latest(spark, data_dir), [rule])
    return curation.quarantined_rows(validated_df).select(
        *STAY_KEY, "source_path", "validation_error"
    )


def _get_metric_breakdown(
    spark: SparkSession, data_dir: str, metric_type: str
) -> DataFrame:
    return publishing.compute_breakdown(Snapshot(spark, data_dir).valid, metric_type)


def _compare_masked_values(spark: SparkSession, data_dir: str, mask: Mask) -> DataFrame:
    masked_columns = [
        column
        for column, mask_name in access.IDENTIFIER_MASKS.items()
        if mask_name == mask.name
    ]
    published_df = publish_admissions(spark, data_dir).select(
        "admission_id", *masked_columns
    )
    members_df = Snapshot(spark, data_dir).members
    unmasked_df, masked_df = (
        access.mask_for_reader(
            published_df, members_df, reader, access.IDENTIFIER_MASKS
        ).select(F.lit(reader).alias("reader"), "*")
        for reader in (AUTHORIZED_READER, UNAUTHORIZED_READER)
    )
    return unmasked_df.union(masked_df)
