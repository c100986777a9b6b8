"""Build the published admissions table and its metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.hashing import surrogate_key
from wardlake.functions.numbers import rounded_mean
from wardlake.functions.times import month_start
from wardlake.schemas import PUBLISHED_COLUMNS, STAY_KEY

# Maps each metric type to the dimension column used to group a tenant's admissions.
BREAKDOWNS = {
    "by_department": "department",
    "by_admit_type": "admit_type",
    "by_discharge_disposition": "discharge_disposition",
}
METRIC_KEY = ["metric_type", "tenant_id", "tenant_name", "dimension"]
MONTHLY_KEY = [*METRIC_KEY, "admit_month"]

_LOS_COLUMN = "length_of_stay_days"
_BREAKDOWNS_WITH_MEAN = ["by_department", "by_admit_type"]
_BREAKDOWNS_WITH_MIN_MAX = ["by_department"]


def admission_id() -> Column:
    """Return a stay's deterministic surrogate key."""
    return surrogate_key(*STAY_KEY).alias("admission_id")


def build_admissions(valid_df: DataFrame) -> DataFrame:
    """Add the surrogate key to valid stays and drop lineage columns. No masking is applied."""
    return valid_df.select(admission_id(), *PUBLISHED_COLUMNS)


def compute_metrics(valid_df: DataFrame) -> DataFrame:
    """Compute admission counts and length-of-stay metrics per tenant for all breakdowns.

    Uses one scan and one shuffle. Stays with a null length are counted but excluded from averages.
    """
    return _finalize_metrics(
        aggregate_totals(explode_metric_keys(valid_df), METRIC_KEY)
    )


def compute_breakdown(valid_df: DataFrame, metric_type: str) -> DataFrame:
    """Compute the metrics for one of `BREAKDOWNS` without reading the other dimensions.

    The dimension keeps its source column name.
    """
    column = BREAKDOWNS[metric_type]
    keyed_df = valid_df.withColumns(
        {"metric_type": F.lit(metric_type), "dimension": F.col(column)}
    )
    metrics_df = _finalize_metrics(aggregate_totals(keyed_df, METRIC_KEY))
    return metrics_df.drop("metric_type").withColumnRenamed("dimension", column)


def explode_metric_keys(
    valid_df: DataFrame, carry: Sequence[str] = (_LOS_COLUMN,)
) -> DataFrame:
    """Unpivot each stay into one row per metric key, retaining the `carry` columns."""
    return valid_df.unpivot(
        ["tenant_id", "tenant_name", *carry],
        [
            F.col(column).alias(metric_type)
            for metric_type, column in BREAKDOWNS.items()
        ],
        "metric_type",
        "dimension",
    )


def explode_monthly_keys(valid_df: DataFrame) -> DataFrame:
    """Apply `explode_metric_keys`, including each stay's `admit_month`."""
    with_month_df = valid_df.withColumn("admit_month", month_start("admit_datetime"))
    return explode_metric_keys(with_month_df, carry=("admit_month", _LOS_COLUMN))


def aggregate_totals(keyed_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute unrounded partial aggregates per `key`. Unlike means, these can be merged."""
    return keyed_df.groupBy(*key).agg(
        F.count("*").alias("stays"),
        F.count(_LOS_COLUMN).alias("timed"),
        F.sum(_LOS_COLUMN).alias("days"),
        F.min(_LOS_COLUMN).alias("shortest"),
        F.max(_LOS_COLUMN).alias("longest"),
    )


def metrics_from_totals(monthly_totals_df: DataFrame) -> DataFrame:
    """Merge monthly partial aggregates from `aggregate_totals` into overall metrics."""
    merged_df = monthly_totals_df.groupBy(*METRIC_KEY).agg(
        *[F.sum(name).alias(name) for name in ("stays", "timed", "days")],
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
    )
    return _finalize_metrics(merged_df)


def _finalize_metrics(totals_df: DataFrame) -> DataFrame:
    has_mean = F.col("metric_type").isin(_BREAKDOWNS_WITH_MEAN)
    has_min_max = F.col("metric_type").isin(_BREAKDOWNS_WITH_MIN_MAX)
    return totals_df.select(
        *METRIC_KEY,
        F.col("stays").alias("admission_count"),
        F.when(has_mean, rounded_mean("days", "timed")).alias(f"avg_{_LOS_COLUMN}"),
        F.when(has_min_max, F.col("shortest")).alias(f"min_{_LOS_COLUMN}"),
        F.when(has_min_max, F.col("longest")).alias(f"max_{_LOS_COLUMN}"),
    )


def preview(published_df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return a deterministic, pseudorandom sample of published admissions."""
    return published_df.orderBy("admission_id").limit(num_rows)
