"""Recover from bad deliveries by repairing rows or rolling back entire files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import trim_upper
from wardlake.operators.joins import join_lookup, join_null_safe
from wardlake.operators.rules import is_valid
from wardlake.operators.sieve import Sieve
from wardlake.plans import curation
from wardlake.schemas import STAY_KEY
from wardlake.sources.scratch import materialize

REMOVED = "REMOVED"

_DATE_COLUMNS = ["date_of_birth", "admit_datetime", "discharge_datetime"]
_CODE_COLUMNS = ["admit_diagnosis_code", "discharge_diagnosis_code"]


def repair(raw_df: DataFrame) -> DataFrame:
    """Fix unambiguous formatting errors.

    Trims dates, normalizes their `/` and `T` separators, uppercases diagnosis codes and
    abbreviates spelled-out genders.
    """
    gender = trim_upper("gender")
    gender_code = F.when(gender == "MALE", "M").when(gender == "FEMALE", "F")
    return raw_df.withColumns(
        {
            **{name: F.translate(F.trim(name), "/T", "- ") for name in _DATE_COLUMNS},
            **{name: F.upper(name) for name in _CODE_COLUMNS},
            "gender": F.coalesce(gender_code, "gender"),
        }
    )


def find_stays_to_reprocess(
    raw_df: DataFrame, valid_df: DataFrame, clock: datetime
) -> DataFrame:
    """Find the stay keys for which curating `raw_df` could add a valid or quarantined row.

    The `stored` column flags keys already in `valid_df`. A stored stay whose raw records are all
    valid is skipped, as it remains valid whichever one deduplication keeps. The check shuffles
    only keys and flags.
    """
    validated_df = curation.validate(curation.cleanse(raw_df), clock)
    incoming_df = validated_df.select(
        *STAY_KEY, is_valid().alias("passes"), F.lit(False).alias("stored")
    )
    stored_df = valid_df.select(
        *STAY_KEY, F.lit(True).alias("passes"), F.lit(True).alias("stored")
    )
    # A stored timestamp may be timezone-aware, and would then hash differently from its raw value.
    stored_df = stored_df.withColumn(
        "admit_datetime", F.col("admit_datetime").cast("timestamp_ntz")
    )
    return (
        incoming_df.union(stored_df)
        .groupBy(*STAY_KEY)
        .agg(F.bool_and("passes").alias("passes"), F.bool_or("stored").alias("stored"))
        .where("NOT (passes AND stored)")
        .drop("passes")
    )


def prefilter_by_stays(raw_df: DataFrame, stays_df: DataFrame) -> DataFrame:
    """Filter raw rows to the keys in `stays_df`, allowing a few false positives.

    Rows with the same stay key are either all kept or all dropped.
    """
    key_exprs = {f"_{name}": curation.cleansed_columns()[name] for name in STAY_KEY}
    key_filter = Sieve.of(stays_df.select(*STAY_KEY).toDF(*key_exprs), list(key_exprs))
    return key_filter.caught(raw_df.withColumns(key_exprs)).drop(*key_exprs)


def find_bad_files(raw_df: DataFrame, clock: datetime) -> DataFrame:
    """Find files in which most rows are invalid, with their `row_count` and `invalid_count`."""
    return (
        curation.validate(curation.cleanse(raw_df), clock)
        .groupBy("source_path")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_valid()).alias("invalid_count"),
        )
        .where("2 * invalid_count > row_count")
    )


def build_rollback_log(
    raw_df: DataFrame, withdrawn_df: DataFrame, clock: datetime
) -> DataFrame:
    """Build a log of the stays whose current version comes from a file in `withdrawn_df`.

    Each row has `withdrawn_path`, `old_status` and `restored`. The latter is the validated record
    that deduplication keeps once those files are excluded, or null if there is none.
    """
    flags_df = withdrawn_df.select("source_path", F.lit(True).alias("withdrawn"))
    flagged_df = join_lookup(
        curation.cleanse(raw_df), flags_df, ["source_path"], "left"
    )
    candidates_df = curation.deduplicate(flagged_df, also_by=["withdrawn"])
    candidates_df = materialize(curation.validate(candidates_df, clock))

    retained_df = candidates_df.where("withdrawn IS NULL").drop("withdrawn")
    fallbacks_df = retained_df.select(
        *STAY_KEY, F.struct(*retained_df.columns).alias("restored")
    )
    restored_delivery = F.struct(
        *[f"restored.{name}" for name in curation.DELIVERY_ORDER]
    )
    is_current = F.col("restored").isNull() | (
        F.struct(*curation.DELIVERY_ORDER) > restored_delivery
    )
    return (
        join_null_safe(candidates_df.where("withdrawn"), fallbacks_df, STAY_KEY, "left")
        .where(is_current)
        .select(
            *STAY_KEY,
            F.col("source_path").alias("withdrawn_path"),
            F.col("validation_status").alias("old_status"),
            "restored",
        )
    )


def summarize_rollback(log_df: DataFrame) -> DataFrame:
    """Replace each restored record in a rollback log with its source path and validation status."""
    summary_columns = {
        "restored_path": F.col("restored.source_path"),
        "new_status": F.coalesce("restored.validation_status", F.lit(REMOVED)),
    }
    return log_df.withColumns(summary_columns).drop("restored")
