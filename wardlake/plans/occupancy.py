"""Bed occupancy metrics.

Each stay becomes a +1 and a -1 delta, regardless of its length. The deltas are summed per
timestamp before sorting, and their running total is the occupancy.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.times import timestamp_literal, month_start
from wardlake.operators.timeline import Timeline
from wardlake.sources.scratch import materialize


def compute_midnight_census(valid: DataFrame, clock: datetime) -> DataFrame:
    """Return the nonzero `occupied_beds` per tenant and department at each midnight up to `clock`.

    Stays without a discharge time are excluded, since open stays and parse failures look alike.
    """

    def ceil_to_midnight(column: str) -> Column:
        return F.date_add(
            F.to_date(F.col(column) - F.lit(timedelta(microseconds=1))), 1
        )

    ward_key = ["tenant_id", "department"]
    cutoff_date = F.date_add(F.to_date(timestamp_literal(clock)), 1)
    intervals = valid.where("discharge_datetime IS NOT NULL").select(
        *ward_key,
        ceil_to_midnight("admit_datetime").alias("start"),
        F.least(ceil_to_midnight("discharge_datetime"), cutoff_date).alias("end"),
    )
    deltas = intervals.where("start < end").select(
        *ward_key, F.inline(_occupancy_deltas())
    )
    net_deltas = deltas.groupBy(*ward_key, "moment").agg(F.sum("step").alias("step"))

    # Each window partition has at most one row per calendar day, regardless of its number of stays.
    window = Window.partitionBy(*ward_key).orderBy("moment")
    occupancy = net_deltas.withColumns(
        {
            "occupied_beds": F.sum("step").over(window),
            "until": F.lead("moment").over(window),
        }
    )
    census_date = F.explode(F.sequence("moment", F.date_sub("until", 1))).alias(
        "census_date"
    )
    return occupancy.where("occupied_beds > 0").select(
        *ward_key, census_date, "occupied_beds"
    )


def compute_monthly_peaks(valid: DataFrame, clock: datetime) -> DataFrame:
    """Return peak concurrent stays per tenant and month up to `clock`, and when first reached."""
    last_month = month_start(timestamp_literal(clock))
    intervals = valid.withColumnsRenamed(
        {"admit_datetime": "start", "discharge_datetime": "end"}
    )
    intervals = intervals.where(
        (F.col("start") < F.col("end")) & (month_start("start") <= last_month)
    )

    # A peak may occur at the very start of a month, so add a zero delta at each month start.
    bounds = {
        "first": month_start("start"),
        "last": F.least(month_start("end"), last_month),
    }
    month_starts = (
        intervals.withColumns(bounds)
        .select("tenant_id", *bounds)
        .distinct()
        .withColumn("month", F.explode(F.sequence(*bounds, F.expr("INTERVAL 1 MONTH"))))
        .select("tenant_id", F.col("month").cast("timestamp_ntz"), F.lit(0))
    )
    deltas = intervals.select("tenant_id", F.inline(_occupancy_deltas())).union(
        month_starts
    )
    net_deltas = materialize(
        deltas.groupBy("tenant_id", "moment").agg(F.sum("step").alias("step"))
    )

    timeline = Timeline.fit(net_deltas, ["tenant_id"], "moment")
    return (
        timeline.scan(net_deltas, before={"opening": (F.sum, F.col("step"))})
        .withColumn("stays", F.coalesce("opening", F.lit(0)) + F.col("step"))
        .withColumn("month_start", month_start("moment"))
        .where((F.col("stays") > 0) & (F.col("month_start") <= last_month))
        .groupBy("tenant_id", "month_start")
        .agg(
            F.max("stays").alias("peak_stays"),
            F.min(F.struct(-F.col("stays"), "moment"))["moment"].alias("peak_ts"),
        )
    )


def _occupancy_deltas() -> Column:
    admit_delta = F.struct(F.col("start").alias("moment"), F.lit(1).alias("step"))
    discharge_delta = F.struct(F.col("end").alias("moment"), F.lit(-1).alias("step"))
    return F.array(admit_delta, discharge_delta)
