"""Admission and patient trends: rollups over time and category drift."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import rounded_mean
from wardlake.functions.times import month_start, quarter_start
from wardlake.operators.joins import with_group_totals
from wardlake.schemas import CATEGORY_COLUMNS, PATIENT_KEY

# Each HyperLogLog sketch has 2**precision registers, giving a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compute_monthly_rollup(valid_df: DataFrame) -> DataFrame:
    """Roll up stays, patients and mean length of stay by month, department, tenant and overall."""
    los_column = "length_of_stay_days"
    return _aggregate_grouping_sets(
        valid_df.withColumn("admit_month", month_start("admit_datetime")),
        {
            "month": ["tenant_id", "department", "admit_month"],
            "department": ["tenant_id", "department"],
            "tenant": ["tenant_id"],
            "all": [],
        },
        F.count("*").alias("admission_count"),
        F.count_distinct(*PATIENT_KEY).alias("patient_count"),
        rounded_mean(F.sum(los_column), F.count(los_column)).alias(f"avg_{los_column}"),
    )


def build_patient_sketches(valid_df: DataFrame) -> DataFrame:
    """Build a stay count and a mergeable HyperLogLog sketch of patients per tenant and `month`."""
    return valid_df.groupBy(
        "tenant_id", month_start("admit_datetime").alias("month")
    ).agg(
        F.count("*").alias("stays"),
        F.hll_sketch_agg(F.xxhash64(*PATIENT_KEY), _SKETCH_PRECISION).alias("patients"),
    )


def estimate_patient_counts(sketches_df: DataFrame) -> DataFrame:
    """Roll up stay counts and estimated distinct patients by month, year, tenant and overall."""
    rollup_df = _aggregate_grouping_sets(
        sketches_df.withColumn("year", F.trunc("month", "year")),
        {
            "month": ["tenant_id", "year", "month"],
            "year": ["tenant_id", "year"],
            "tenant": ["tenant_id"],
            "all": [],
        },
        *_sketch_aggregates(),
    )
    period = F.coalesce("month", "year").alias("period_start")
    return rollup_df.select(
        "level", "tenant_id", period, "admission_count", "approx_patients"
    )


def estimate_patients_between(
    sketches_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count stays and estimate distinct patients per tenant over an inclusive range of months."""
    in_range_df = sketches_df.where(F.col("month").between(first_month, last_month))
    return in_range_df.groupBy("tenant_id").agg(*_sketch_aggregates())


def compute_category_drift(valid_df: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter distribution drift per tenant and categorical column.

    `distance` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    group_keys = ["tenant_id", "column_name", "quarter_start"]
    counts_df = (
        valid_df.withColumn("quarter", quarter_start("admit_datetime"))
        .unpivot(["tenant_id", "quarter"], CATEGORY_COLUMNS, "column_name", "value")
        .groupBy("tenant_id", "column_name", "quarter", "value")
        .count()
    )
    # Each count is used twice: for its own quarter and as the baseline for the next.
    target_quarters = F.array("quarter", F.add_months("quarter", 3))
    is_current = F.col("quarter") == F.col("quarter_start")
    paired_df = (
        counts_df.withColumn("quarter_start", F.explode(target_quarters))
        .groupBy(*group_keys, "value")
        .agg(
            F.sum(F.when(is_current, F.col("count")).otherwise(0)).alias("now"),
            F.sum(F.when(is_current, 0).otherwise(F.col("count"))).alias("before"),
        )
    )
    totals = [F.sum("now").alias("stay_count"), F.sum("before").alias("previous_count")]
    # Compare proportions over a common denominator so that distances of 0 and 1 are exact.
    scaled_diff = F.abs(
        F.expr("double(now) * previous_count - double(before) * stay_count")
    )
    return (
        with_group_totals(paired_df, group_keys, *totals)
        .where("stay_count > 0 AND previous_count > 0")
        .groupBy(*group_keys, "stay_count", "previous_count")
        .agg(
            (
                F.sum(scaled_diff) / F.expr("2 * double(stay_count) * previous_count")
            ).alias("distance"),
            F.count_if(F.col("before") == 0).alias("new_values"),
            F.count_if(F.col("now") == 0).alias("vanished_values"),
        )
    )


def _sketch_aggregates() -> list[Column]:
    patient_count = F.hll_sketch_estimate(F.hll_union_agg("patients"))
    return [
        F.sum("stays").alias("admission_count"),
        patient_count.alias("approx_patients"),
    ]


def _aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, list[str]], *measures: Column
) -> DataFrame:
    """Aggregate at each named `level` in one pass. The first must list all grouping columns."""
    columns = next(iter(levels.values()))

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )

    labels = [
        F.when(F.grouping_id() == get_grouping_id(keys), name)
        for name, keys in levels.items()
    ]
    grouped = df.groupingSets(list(levels.values()), *columns)
    result_df = grouped.agg(*measures, F.coalesce(*labels).alias("level"))
    return result_df.select("level", *result_df.columns[:-1])
