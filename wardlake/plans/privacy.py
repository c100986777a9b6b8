"""Measure disclosure risk after masking, and reduce it through pooling and pseudonymization."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.hashing import surrogate_key
from wardlake.functions.numbers import rounded_mean
from wardlake.functions.times import age_in_years, month_start
from wardlake.operators.joins import with_group_totals
from wardlake.operators.timeline import Timeline
from wardlake.plans import access, publishing
from wardlake.schemas import PATIENT_KEY, STAY_KEY

FREE_TEXT_COLUMNS = [
    "admit_type",
    "department",
    "attending_provider_id",
    "discharge_disposition",
]

# Shorter identifiers match ordinary words and cause false positives.
MIN_IDENTIFIER_LENGTH = 4

# Ages are top-coded because the few patients above this age would be easy to re-identify.
MAX_RELEASED_AGE = 90
MAX_SHIFT_DAYS = 365


def compute_cohort_counts(
    published: DataFrame, members: DataFrame, readers: Sequence[str]
) -> DataFrame:
    """Compute identifier-dependent counts for each reader, with that reader's masks applied."""

    def count_for_reader(reader: str) -> DataFrame:
        masked = access.mask_for_reader(
            published, members, reader, access.IDENTIFIER_MASKS
        )
        return masked.groupBy(
            F.lit(reader).alias("reader"), "tenant_id", "department"
        ).agg(
            F.count("*").alias("admission_count"),
            F.count_distinct("mrn").alias("distinct_mrns"),
            F.count_if(F.year("date_of_birth") < 1950).alias("born_before_1950"),
            F.count_if(F.expr("coalesce(patient_last_name, '') = ''")).alias(
                "missing_last_names"
            ),
        )

    return reduce(DataFrame.union, map(count_for_reader, readers))


def compute_pooled_metrics(valid: DataFrame, min_stays: int = 11) -> DataFrame:
    """Compute the metrics with small-cell suppression, so no group has fewer than `min_stays`.

    Small groups are pooled. If the pool is still too small, the smallest other group is added to
    it, since the pool could otherwise be derived from the tenant's total.
    """
    pool_key = ["metric_type", "tenant_id"]
    groups = publishing.aggregate_totals(
        publishing.explode_metric_keys(valid), [*pool_key, "dimension"]
    )
    is_small = F.col("stays") < min_stays
    size_order = F.struct(
        "stays", F.col("dimension").isNull().alias("is_null"), "dimension"
    )
    with_pool_stats = with_group_totals(
        groups,
        pool_key,
        F.sum(F.when(is_small, F.col("stays"))).alias("pool_size"),
        F.min(F.when(~is_small, size_order)).alias("smallest_other"),
    )
    complementary_group = F.when(
        F.col("pool_size") < min_stays, F.col("smallest_other")
    )
    return (
        with_pool_stats.withColumn(
            "pooled", is_small | size_order.eqNullSafe(complementary_group)
        )
        .withColumn("dimension", F.when(~F.col("pooled"), F.col("dimension")))
        .groupBy(*pool_key, "pooled", "dimension")
        .agg(
            F.sum("stays").alias("admission_count"),
            rounded_mean(F.sum("days"), F.sum("timed")).alias(
                "avg_length_of_stay_days"
            ),
        )
        .where(F.col("admission_count") >= min_stays)
    )


def compute_reidentification_risk(
    valid: DataFrame, safe_class_size: int = 5
) -> DataFrame:
    """Measure k-anonymity per tenant, using gender, department and admit month as quasi-identifiers."""
    equivalence_classes = valid.groupBy(
        "tenant_id", "gender", "department", month_start("admit_datetime")
    ).agg(F.count("*").alias("stays"), F.count_distinct("mrn").alias("size"))

    def count_stays_below(class_size: int) -> Column:
        return F.sum(F.when(F.col("size") < class_size, F.col("stays")).otherwise(0))

    at_risk_count = count_stays_below(safe_class_size)
    return equivalence_classes.groupBy("tenant_id").agg(
        F.sum("stays").alias("admission_count"),
        F.count("*").alias("class_count"),
        count_stays_below(2).alias("unique_admissions"),
        at_risk_count.alias("at_risk_admissions"),
        (at_risk_count / F.sum("stays")).alias("at_risk_share"),
        F.min("size").alias("min_class_size"),
    )


def find_identifier_leaks(valid: DataFrame) -> DataFrame:
    """Find the stays and unmasked columns that contain the patient's own MRN or last name."""

    def contains_identifier(column: str) -> Column:
        is_long_enough = F.length(column) >= MIN_IDENTIFIER_LENGTH
        return (is_long_enough & F.lower("text").contains(F.lower(column))).eqNullSafe(
            True
        )

    leak_flags = {
        "has_mrn": contains_identifier("mrn"),
        "has_last_name": contains_identifier("patient_last_name"),
    }
    return (
        valid.unpivot(
            [*STAY_KEY, "patient_last_name"], FREE_TEXT_COLUMNS, "column_name", "text"
        )
        .withColumns(leak_flags)
        .where("has_mrn OR has_last_name")
        .select(publishing.admission_id(), "tenant_id", "column_name", *leak_flags)
    )


def pseudonymize(valid: DataFrame, secret: str) -> DataFrame:
    """Replace patient identifiers with a token and shift dates by a fixed offset per patient.

    Token and offset are derived from `secret`, so extracts made with the same one can be joined.
    The secret is part of the query plan, so keep it out of event logs with
    `spark.sql.redaction.string.regex`.
    """
    if not secret:
        raise ValueError("without a secret, anyone could compute the tokens")

    def keyed_hash(purpose: str) -> Column:
        return surrogate_key(F.lit(secret), F.lit(purpose), *PATIENT_KEY)

    shift_hash = F.conv(F.substring(keyed_hash("shift"), 1, 8), 16, 10).cast("bigint")
    shift_days = (F.pmod(shift_hash, F.lit(MAX_SHIFT_DAYS)) + 1).cast("int")
    age = age_in_years("date_of_birth", F.to_date("admit_datetime"))

    timeline = Timeline.fit(valid, PATIENT_KEY, "admit_datetime")
    return timeline.scan(valid, before={"earlier": (F.sum, F.lit(1))}).select(
        keyed_hash("token").alias("patient_token"),
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("stay_no"),
        "tenant_id",
        "gender",
        F.when(age >= 0, F.least(age, F.lit(MAX_RELEASED_AGE))).alias("age"),
        F.date_sub(F.to_date("admit_datetime"), shift_days).alias("admit_date"),
        F.date_sub(F.to_date("discharge_datetime"), shift_days).alias("discharge_date"),
        "admit_diagnosis_code",
        "discharge_diagnosis_code",
        "length_of_stay_days",
    )
