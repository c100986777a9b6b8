"""Per-tenant data quality and timeliness reports on the raw table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.parsing import DATE_FORMATS, TIMESTAMP_FORMATS, detect_format
from wardlake.functions.times import month_start
from wardlake.operators.heavy_keys import find_frequent_keys
from wardlake.operators.quantiles import histogram, percentile
from wardlake.operators.rules import error_list, is_valid
from wardlake.plans import curation
from wardlake.schemas import FILE_FIELDS, LINEAGE_COLUMNS, PATIENT_KEY, STAY_KEY

FORMATS_BY_COLUMN = {
    "date_of_birth": DATE_FORMATS,
    "admit_datetime": TIMESTAMP_FORMATS,
    "discharge_datetime": TIMESTAMP_FORMATS,
}


def detect_date_format(column: str) -> Column:
    """Return the format of a raw date or timestamp, or `missing`, `blank` or `unparsed`."""
    fallback = F.when(F.col(column).isNull(), "missing").when(
        F.trim(column) == "", "blank"
    )
    detected_format = detect_format(column, FORMATS_BY_COLUMN[column])
    return F.coalesce(detected_format, fallback.otherwise("unparsed"))


def profile_date_formats(raw_df: DataFrame) -> DataFrame:
    """Count rows per tenant, date column and format, with the first and last ingest times."""
    columns = list(FORMATS_BY_COLUMN)
    formats_df = raw_df.select(
        _cleansed_tenant_id(),
        "ingest_ts",
        *[detect_date_format(name).alias(name) for name in columns],
    )
    return (
        formats_df.unpivot(
            ["tenant_id", "ingest_ts"], columns, "column_name", "value_format"
        )
        .groupBy("tenant_id", "column_name", "value_format")
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile the completeness, padding, cardinality and length of each tenant's file fields."""
    value_counts_df = (
        raw_df.select(_cleansed_tenant_id(), *FILE_FIELDS)
        .unpivot("tenant_id", FILE_FIELDS, "column_name", "value")
        .groupBy("tenant_id", "column_name", "value")
        .count()
    )

    def count_rows_where(condition: str) -> Column:
        return F.sum(F.expr(f"if({condition}, count, 0)"))

    return value_counts_df.groupBy("tenant_id", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where("value IS NULL").alias("null_count"),
        count_rows_where("trim(value) = ''").alias("blank_count"),
        count_rows_where("trim(value) NOT IN ('', value)").alias("padded_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )


def count_duplicate_conflicts(raw_df: DataFrame) -> DataFrame:
    """Count duplicated stays with conflicting or partially null values, per tenant and field."""
    fields = [name for name in FILE_FIELDS if name not in STAY_KEY + LINEAGE_COLUMNS]
    conflict_exprs = [
        F.expr(
            f"named_struct('conflicting', min({name}) <> max({name}), "
            f"'partly_null', count({name}) NOT IN (0, count(*)))"
        ).alias(name)
        for name in fields
    ]
    return (
        curation.cleanse(raw_df)
        .where(curation.has_stay_key())
        .groupBy(*curation.STAY_SORT_KEY)
        .agg(F.count("*").alias("copies"), *conflict_exprs)
        .where("copies > 1")
        .unpivot("tenant_id", fields, "column_name", "field")
        .groupBy("tenant_id", "column_name")
        .agg(
            F.count("*").alias("repeated_stays"),
            F.count_if("field.conflicting").alias("conflicting_stays"),
            F.count_if("field.partly_null").alias("partly_null_stays"),
        )
    )


def find_shadowed_stays(raw_df: DataFrame, clock: datetime) -> DataFrame:
    """Find quarantined stays for which deduplication dropped a valid record.

    Each row identifies the highest-ranked valid record for that stay.
    """
    best_valid_delivery = F.max(F.when(is_valid(), F.struct(*curation.DELIVERY_ORDER)))
    candidates_df = (
        curation.validate(curation.cleanse(raw_df), clock)
        .groupBy(*curation.STAY_SORT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(is_valid()).alias("valid_copies"),
            best_valid_delivery.alias("best"),
        )
        .where("valid_copies NOT IN (0, copies)")
    )
    quarantined_df = curation.quarantined_rows(
        curation.cleanse_and_validate(raw_df, clock)
    )
    return quarantined_df.join(candidates_df, STAY_KEY).select(
        *STAY_KEY,
        F.col("source_path").alias("winner_path"),
        "validation_error",
        "valid_copies",
        F.col("best.source_path").alias("best_valid_path"),
        F.col("best.ingest_ts").alias("best_valid_ingest_ts"),
    )


def build_scorecard(raw_df: DataFrame, clock: datetime) -> DataFrame:
    """Report row counts by outcome and the most frequent error, per tenant and load month."""
    month = month_start("ingest_ts").alias("load_month")
    keys = ["tenant_id", "load_month"]
    landed_counts_df = raw_df.groupBy(_cleansed_tenant_id(), month).agg(
        F.count_distinct("source_path").alias("file_count"),
        F.count("*").alias("landed_rows"),
    )
    # A quarantined row explodes into one row per error, so count it only at position 0.
    error_counts_df = (
        curation.cleanse_and_validate(raw_df, clock)
        .select(
            "tenant_id", month, F.posexplode_outer(error_list()).alias("place", "error")
        )
        .groupBy(*keys, "error")
        .agg(
            F.count("error").alias("hits"),
            F.count_if(F.col("place") == 0).alias("quarantined"),
            F.count_if(F.col("place").isNull()).alias("valid"),
        )
    )
    outcomes_df = error_counts_df.groupBy(*keys).agg(
        F.sum("quarantined").alias("quarantined_rows"),
        F.sum("valid").alias("valid_rows"),
        F.min(F.struct(-F.col("hits"), "error"))["error"].alias("top_error"),
    )
    count_columns = ["quarantined_rows", "valid_rows"]
    retained_count = F.col("quarantined_rows") + F.col("valid_rows")
    return (
        landed_counts_df.join(outcomes_df, keys, "left")
        .fillna(0, count_columns)
        .select(
            *landed_counts_df.columns,
            (F.col("landed_rows") - retained_count).alias("removed_rows"),
            *count_columns,
            F.try_divide("quarantined_rows", retained_count).alias("quarantine_rate"),
            "top_error",
        )
    )


def compute_arrival_lag(raw_df: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Summarize the lag in days from admission to a stay's first ingestion, per tenant."""
    lag = F.datediff(F.to_date(F.min("ingest_ts")), F.to_date("admit_datetime"))
    grouped_stays = (
        curation.cleanse(raw_df).where(curation.has_stay_key()).groupBy(*STAY_KEY)
    )
    lags_df = grouped_stays.agg(lag.alias("lag"), (lag < 0).alias("early"))

    def count_stays_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    non_negative_lag = F.when(~F.col("early"), F.col("lag"))
    return (
        histogram(lags_df, ["tenant_id", "early"], "lag")
        .groupBy("tenant_id")
        .agg(
            F.sum("count").alias("stay_count"),
            count_stays_where(F.col("early")).alias("early_count"),
            count_stays_where(F.col("lag") > late_after_days).alias("late_count"),
            percentile(non_negative_lag, 50).alias("median_lag_days"),
            percentile(non_negative_lag, 95).alias("p95_lag_days"),
            F.max(non_negative_lag).alias("max_lag_days"),
        )
    )


def find_overused_mrns(
    raw_df: DataFrame, one_in_n: int = 10_000, min_rows: int = 10
) -> DataFrame:
    """Find likely placeholder MRNs, which appear in at least 1/`one_in_n` of all rows."""
    patients_df = curation.cleanse(raw_df).select(*PATIENT_KEY)
    frequent_df = find_frequent_keys(
        patients_df, PATIENT_KEY, max(raw_df.count() / one_in_n, min_rows)
    )
    return frequent_df.withColumnRenamed("count", "approx_rows")


def _cleansed_tenant_id() -> Column:
    return curation.cleansed_columns()["tenant_id"]
