"""Length-of-stay checks, distributions and comparisons, and sampling for chart review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import diagnosis_category, is_non_empty
from wardlake.functions.times import hours_between, quarter_start
from wardlake.operators.joins import join_lookup, with_group_totals
from wardlake.operators.quantiles import histogram, percentile
from wardlake.operators.sampling import stratified_sample
from wardlake.plans import pathways, publishing
from wardlake.schemas import STAY_KEY

_LOS_COLUMN = "length_of_stay_days"

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def find_length_mismatches(valid_df: DataFrame) -> DataFrame:
    """Find stays whose reported length is `negative` or `differs` from their calendar days."""
    reported = F.col(_LOS_COLUMN)
    computed = F.datediff(F.to_date("discharge_datetime"), F.to_date("admit_datetime"))
    return valid_df.where((reported < 0) | (reported != computed)).select(
        *STAY_KEY,
        reported.alias("reported_days"),
        computed.alias("computed_days"),
        F.when(reported < 0, "negative").otherwise("differs").alias("problem"),
    )


def find_long_stay_outliers(
    valid_df: DataFrame, iqr_factor: float = 3.0, min_stays: int = 20
) -> DataFrame:
    """Find stays longer than Q3 + `iqr_factor` * IQR for their admit diagnosis category."""
    days = F.col(_LOS_COLUMN)
    stays_df = valid_df.where(
        is_non_empty("admit_diagnosis_code") & (days >= 0)
    ).select(
        *STAY_KEY,
        diagnosis_category("admit_diagnosis_code").alias("category"),
        _LOS_COLUMN,
    )
    quartiles_df = (
        histogram(stays_df, ["category"], _LOS_COLUMN)
        .where(F.col("total") >= min_stays)
        .groupBy("category")
        .agg(percentile(days, 25).alias("q1"), percentile(days, 75).alias("q3"))
    )
    upper_bound = F.col("q3") + F.lit(float(iqr_factor)) * (F.col("q3") - F.col("q1"))
    return join_lookup(stays_df, quartiles_df, ["category"]).where(days > upper_bound)


def estimate_duration_quantiles(
    valid_df: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the hours from admission to discharge, per tenant and department."""
    hours = hours_between(F.col("admit_datetime"), F.col("discharge_datetime"))
    estimates = F.percentile_approx(
        hours, [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    grouped_stays = valid_df.where(pathways.is_discharged()).groupBy(
        "tenant_id", "department"
    )
    return grouped_stays.agg(
        F.count("*").alias("stay_count"),
        *[
            estimates[index].alias(f"p{percent}_hours")
            for index, percent in enumerate(percents)
        ],
    )


def compute_provider_ratios(valid_df: DataFrame) -> DataFrame:
    """Compute each provider's observed-to-expected length-of-stay ratio.

    A stay's expected length is the mean for its admit diagnosis category.
    """
    provider_key = ["tenant_id", "attending_provider_id"]
    case_mix_df = (
        valid_df.where(F.col(_LOS_COLUMN) >= 0)
        .groupBy(
            *provider_key, diagnosis_category("admit_diagnosis_code").alias("category")
        )
        .agg(F.count("*").alias("stays"), F.sum(_LOS_COLUMN).alias("days"))
    )
    category_mean = (F.sum("days") / F.sum("stays")).alias("usual_days")
    observed = F.sum("days")
    expected = F.sum(F.col("stays") * F.col("usual_days"))
    return (
        with_group_totals(case_mix_df, ["category"], category_mean)
        .where(is_non_empty("attending_provider_id"))
        .groupBy(*provider_key)
        .agg(
            F.sum("stays").alias("stay_count"),
            observed.alias("observed_days"),
            expected.alias("expected_days"),
            F.try_divide(observed, expected).alias("ratio"),
        )
    )


def sample_for_review(valid_df: DataFrame, seed: str, one_in_n: int = 50) -> DataFrame:
    """Draw a seeded, weighted sample of admissions, stratified by tenant and quarter."""
    stays_df = valid_df.select(
        publishing.admission_id(),
        "tenant_id",
        quarter_start("admit_datetime").alias("quarter_start"),
    )
    sampling_hash = F.sha2(F.concat(F.lit(seed), "admission_id"), 256)
    return stratified_sample(
        stays_df, ["tenant_id", "quarter_start"], sampling_hash, one_in_n
    )
