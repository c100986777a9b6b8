"""Detect anomalous file deliveries by comparing each one with its tenant's baseline.

A delivery is one file in one load. The baseline is the interquartile range of the tenant's
deliveries, which is robust to outliers. The score is the distance from that range, scaled by both
the tenant's own variance and the sampling variance of small files. A format that the tenant uses
regularly, or has switched to, is not an anomaly.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import trim_upper
from wardlake.operators.joins import with_group_totals
from wardlake.operators.rules import is_valid
from wardlake.plans import audit, curation
from wardlake.schemas import FILE_FIELDS

DELIVERY_KEY = ["tenant_id", "source_path", "ingest_ts"]

# Fractions of a delivery's rows. Error rates are anomalous only when higher than usual; format
# rates can be anomalous in either direction.
ERROR_RATE_COLUMNS = [
    "null_share",
    "invalid_share",
    "lost_discharge_share",
    "foreign_tenant_share",
]
FORMAT_RATE_COLUMNS = ["day_first_share", "with_seconds_share"]

# Minimum number and share of a tenant's deliveries for a format to count as established.
_ESTABLISHED_FORMAT_MIN_DELIVERIES = 3
_ESTABLISHED_FORMAT_MIN_SHARE = 0.05

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Minimum standard deviation of the log row count, applied even if file sizes have never varied.
_MIN_SIZE_DEVIATION = 0.2


def score_deliveries(
    raw_df: DataFrame, clock: datetime, threshold: float = 3.5
) -> DataFrame:
    """Return each delivery's profile, `anomaly_score` and the `reasons` that exceed `threshold`."""
    profiles_df = _profile_deliveries(raw_df, clock)
    metrics = [*ERROR_RATE_COLUMNS, *FORMAT_RATE_COLUMNS, "row_count"]
    with_baseline_df = with_group_totals(
        profiles_df,
        ["tenant_id"],
        F.count("*").alias("deliveries"),
        *[
            F.count_if(F.col(name) > 0.5).alias(f"mostly_{name}")
            for name in FORMAT_RATE_COLUMNS
        ],
        *[_quartiles(name).alias(f"usual_{name}") for name in metrics],
    )
    scores = {name: _anomaly_score(name) for name in metrics}
    max_score = F.greatest(*scores.values())
    reasons = [F.when(score > threshold, name) for name, score in scores.items()]
    return with_baseline_df.select(
        *profiles_df.columns,
        max_score.alias("anomaly_score"),
        (max_score > threshold).alias("is_anomalous"),
        F.concat_ws(",", *reasons).alias("reasons"),
    )


def _stabilize_variance(metric: str) -> Column:
    """Transform the metric so that its sampling variance is 1 / row count."""
    return F.log(metric) if metric == "row_count" else 2 * F.asin(F.sqrt(metric))


def _quartiles(metric: str) -> Column:
    return F.percentile_approx(_stabilize_variance(metric), [0.25, 0.75])


def _anomaly_score(metric: str) -> Column:
    value = _stabilize_variance(metric)
    quartiles = F.col(f"usual_{metric}")
    distance_below = (
        F.lit(0.0) if metric in ERROR_RATE_COLUMNS else quartiles[0] - value
    )
    min_stddev = _MIN_SIZE_DEVIATION if metric == "row_count" else 0.0
    variance = (
        ((quartiles[1] - quartiles[0]) / _IQR_PER_STDDEV) ** 2
        + min_stddev**2
        + 1 / F.col("row_count")
    )
    score = F.greatest(value - quartiles[1], distance_below, F.lit(0.0)) / F.sqrt(
        variance
    )
    return (
        F.when(_is_established_format(metric), 0.0).otherwise(score)
        if metric in FORMAT_RATE_COLUMNS
        else score
    )


def _is_established_format(rate_column: str) -> Column:
    format_count = F.col(f"mostly_{rate_column}")
    delivery_count = F.col("deliveries")
    matching_count = F.when(F.col(rate_column) > 0.5, format_count).otherwise(
        delivery_count - format_count
    )
    return (matching_count >= _ESTABLISHED_FORMAT_MIN_DELIVERIES) & (
        matching_count >= _ESTABLISHED_FORMAT_MIN_SHARE * delivery_count
    )


def _profile_deliveries(raw_df: DataFrame, clock: datetime) -> DataFrame:
    admit = F.col("admit_datetime")
    row_metrics = {
        "null_share": sum(F.isnull(name).cast("int") for name in FILE_FIELDS)
        / len(FILE_FIELDS),
        "lost_discharge_share": audit.is_unparseable("discharge_datetime"),
        "foreign_tenant_share": trim_upper("source_file_tenant_id")
        != trim_upper("tenant_id"),
        "day_first_share": admit.like("__-__-____%"),
        "with_seconds_share": admit.like("%:__:__%"),
    }
    metric_columns = [
        metric.cast("double").alias(name) for name, metric in row_metrics.items()
    ]
    cleansed_df = raw_df.select(*curation.cleansed_columns().values(), *metric_columns)
    validated_df = curation.validate(cleansed_df.fillna(0.0, list(row_metrics)), clock)
    return (
        validated_df.withColumn("invalid_share", (~is_valid()).cast("double"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.avg(name).alias(name)
                for name in ERROR_RATE_COLUMNS + FORMAT_RATE_COLUMNS
            ],
        )
    )
