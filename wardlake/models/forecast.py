"""Forecast daily admissions per tenant.

A single tenant has too little data to estimate seasonality, so a Poisson regression on the daily
totals of all tenants fits the weekly and yearly pattern. That curve is then scaled to each tenant's
level using its recent admissions.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.joins import join_lookup
from wardlake.sources.scratch import materialize

BASELINE_DAYS = 56

# Half-life of the exponential decay weights used to estimate a tenant's level.
_HALF_LIFE_DAYS = 42

# The ridge penalty halves a coefficient whose feature has this variance over the training days.
# Trend and seasonality barely vary within a few weeks, so they gain influence as history grows.
_RIDGE_PENALTY = 0.02

# The trend saturates over about this many years, so that a very old outlier date cannot skew it.
_TREND_YEARS = 10


def forecast(valid_df: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast each tenant's `predicted_count` for `days` from `start`, using only earlier data.

    For comparison, each row includes the `actual_count` so far and a `baseline_count`, the tenant's
    daily mean over the `BASELINE_DAYS` before `start`.
    """
    offset = F.datediff(F.to_date("admit_datetime"), F.lit(start)).alias("offset")
    daily_counts_df = materialize(valid_df.groupBy("tenant_id", offset).count())
    history_df = daily_counts_df.where("offset < 0")

    global_forecast_df = materialize(_forecast_daily_totals(history_df, days))
    weight = F.pow(2, F.col("offset") / _HALF_LIFE_DAYS)
    count = F.col("count")
    recent_count = F.when(F.col("offset") >= -BASELINE_DAYS, count).otherwise(0)
    tenant_stats_df = history_df.groupBy("tenant_id").agg(
        F.min("offset").alias("opened"),
        F.sum(weight * count).alias("admitted"),
        (F.sum(recent_count) / BASELINE_DAYS).alias("baseline_count"),
    )

    # Days without admissions count as zero, but only after a tenant's first admission. The
    # unpartitioned window is safe because its input has only one row per day.
    cumulative_expected = F.sum(weight * F.col("shape")).over(
        Window.orderBy(F.desc("offset"))
    )
    expected_df = (
        global_forecast_df.where("offset < 0")
        .select("offset", cumulative_expected)
        .toDF("opened", "expected")
    )
    levels_df = join_lookup(tenant_stats_df, expected_df, ["opened"])
    levels_df = levels_df.withColumn(
        "level", F.zeroifnull(F.try_divide("admitted", "expected"))
    )
    horizon_df = levels_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    return (
        join_lookup(horizon_df, global_forecast_df.where("offset >= 0"), ["offset"])
        .join(daily_counts_df, ["tenant_id", "offset"], "left")
        .fillna(0, ["count"])
        .select(
            "tenant_id",
            F.date_add(F.lit(start), "offset").alias("forecast_date"),
            count.alias("actual_count"),
            (F.col("level") * F.col("shape")).alias("predicted_count"),
            "baseline_count",
        )
    )


def evaluate(forecasts_df: DataFrame) -> dict[str, float | None]:
    """Return the forecast and baseline mean absolute errors, per row and for daily totals."""
    actual = F.col("actual_count")
    errors = {
        "error": F.col("predicted_count") - actual,
        "baseline_error": F.col("baseline_count") - actual,
    }
    daily_errors_df = forecasts_df.groupBy("forecast_date").agg(
        *[F.avg(F.abs(error)).alias(f"row_{name}") for name, error in errors.items()],
        *[F.abs(F.sum(error)).alias(f"total_{name}") for name, error in errors.items()],
    )
    return (
        daily_errors_df.agg(
            *[F.avg(name).alias(name) for name in daily_errors_df.columns[1:]]
        )
        .first()
        .asDict()
    )


def _forecast_daily_totals(history_df: DataFrame, days: int) -> DataFrame:
    """Return the expected admissions across all tenants, as `shape`, for each day `offset`."""
    totals_df = materialize(
        history_df.groupBy("offset").agg(F.sum("count").alias("label"))
    )
    (min_offset,) = totals_df.agg(F.min("offset")).first()
    offsets_df = history_df.sparkSession.range(
        min_offset or 0, days, numPartitions=1
    ).toDF("offset")
    if min_offset is None:
        return offsets_df.withColumn("shape", F.lit(1.0))
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=_RIDGE_PENALTY, tol=1e-3, predictionCol="shape"
    )
    features = _calendar_features()
    model = regression.fit(totals_df.withColumn("features", features))
    return model.transform(offsets_df.withColumn("features", features)).select(
        "offset", "shape"
    )


def _calendar_features() -> Column:
    # Weekday effects need little history, so scale them up to leave them almost unregularized.
    weekday = F.pmod("offset", F.lit(7))
    years = F.col("offset") / 365.25
    weekday_indicators = [10 * (weekday == day).cast("double") for day in range(7)]
    trend = _TREND_YEARS * F.tanh(years / _TREND_YEARS)
    seasonality = F.sin(math.tau * years), F.cos(math.tau * years)
    return array_to_vector(F.array(*weekday_indicators, trend, *seasonality))
