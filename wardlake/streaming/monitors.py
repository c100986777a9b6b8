"""Streaming jobs that monitor feeds and wards and write their results to tables.

As in `layers`, late data is never dropped, and each job function returns its running queries.
Without a `clock`, rows are validated as of their ingestion time.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake import tables
from wardlake.functions.times import is_within, whole_hours_between
from wardlake.operators.joins import join_lookup
from wardlake.operators.rules import is_valid
from wardlake.plans import curation, pathways
from wardlake.schemas import PATIENT_KEY, STAY_KEY
from wardlake.sources import layout
from wardlake.sources.layout import Partitioning
from wardlake.sources.scratch import materialize
from wardlake.sources.warehouse import Warehouse
from wardlake.streaming import layers, runner

ALERT_INPUT_COLUMNS = [*STAY_KEY, "discharge_datetime", "department"]


def watch_error_rates(
    warehouse: Warehouse,
    raw: DataFrame,
    clock: datetime | None = None,
    *,
    alert_rate: float = 0.2,
    alert_min_rows: int = 20,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Track each tenant's invalid-row rate and alert flag over 7-day windows that slide daily.

    Windows start at midnight. The state holds two counts per tenant and day.
    """
    sliding_window = F.window("ingest_ts", "7 days", "1 day")
    counts_df = (
        curation.validate(curation.cleanse(raw), clock)
        .select("tenant_id", "ingest_ts", (~is_valid()).alias("invalid"))
        .groupBy("tenant_id", sliding_window)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("invalid").alias("invalid_count"),
        )
    )
    invalid_rate = F.col("invalid_count") / F.col("row_count")
    rates_df = counts_df.select(
        "tenant_id",
        F.col("window.start").alias("window_start"),
        "row_count",
        "invalid_count",
        invalid_rate.alias("invalid_rate"),
        ((F.col("row_count") >= alert_min_rows) & (invalid_rate > alert_rate)).alias(
            "alert"
        ),
    )

    def upsert_error_rates(batch_df: DataFrame, _: int) -> None:
        warehouse.upsert(tables.ERROR_RATES, batch_df, ["tenant_id", "window_start"])

    return [
        runner.start(
            warehouse, "error_rates", rates_df, upsert_error_rates, every, "update"
        )
    ]


def watch_silences(
    warehouse: Warehouse,
    raw: DataFrame,
    *,
    max_silent_days: int = 7,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Track each tenant's ingestion gaps longer than `max_silent_days`, including ongoing ones.

    Such gaps always exceed a day, so the state holds only each tenant's first and last ingestion
    time per day. Alerts are recomputed from it, since a late row can shorten or remove a gap.
    """
    if max_silent_days < 1:
        raise ValueError("silences of less than a day are not tracked")
    by_day = raw.groupBy(
        F.trim("tenant_id").alias("tenant_id"), F.to_date("ingest_ts").alias("day")
    )
    activity_df = by_day.agg(
        F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last")
    )

    def overwrite_gaps(batch_df: DataFrame, _: int) -> None:
        gaps_df = _find_activity_gaps(
            materialize(batch_df), timedelta(days=max_silent_days)
        )
        warehouse.replace(tables.FEED_SILENCES, gaps_df)

    return [
        runner.start(
            warehouse, "silences", activity_df, overwrite_gaps, every, "complete"
        )
    ]


def _find_activity_gaps(activity_df: DataFrame, max_gap: timedelta) -> DataFrame:
    gaps_df = activity_df.select(
        "tenant_id",
        F.col("last").alias("silent_since"),
        F.lead("first")
        .over(Window.partitionBy("tenant_id").orderBy("day"))
        .alias("resumed_ts"),
    ).withColumn("present", activity_df.agg(F.max("last")).scalar())
    start = F.col("silent_since")
    end = F.coalesce("resumed_ts", "present")
    long_gaps_df = gaps_df.where(~is_within(start, end, max_gap))
    return long_gaps_df.withColumn(
        "silent_hours", whole_hours_between(start, end)
    ).drop("present")


def watch_readmissions(
    warehouse: Warehouse, valid: DataFrame, *, every: str | None = None
) -> list[StreamingQuery]:
    """Record an alert for each readmission, even when stays arrive out of order.

    Admit and discharge events are stored in a table partitioned by month, because per-patient state
    would grow without bound for a placeholder record number. Each batch reads only the months
    within the readmission window of its events. New stays can only add an alert or shorten its
    gap, so alerts are never deleted.
    """

    def upsert_alerts(stays_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(_to_stay_events(stays_df))
        warehouse.write_batch(tables.STAY_EVENTS, events_df, batch_id, month_of="time")
        candidates_df = warehouse.read(
            tables.STAY_EVENTS, _get_readmission_window_months(events_df)
        )
        warehouse.upsert(
            tables.READMISSION_ALERTS,
            _find_readmission_alerts(events_df, candidates_df),
            STAY_KEY,
        )

    return [
        runner.start(
            warehouse,
            "readmissions",
            valid.select(*ALERT_INPUT_COLUMNS),
            upsert_alerts,
            every,
        )
    ]


def _to_stay_events(stays_df: DataFrame) -> DataFrame:
    """Unpivot stays into admit and discharge rows with `event` and `time` columns."""
    times = {
        "admit": F.col("admit_datetime"),
        "discharge": F.when(pathways.is_discharged(), F.col("discharge_datetime")),
    }
    events_df = stays_df.withColumns(times).unpivot(
        ALERT_INPUT_COLUMNS, list(times), "event", "time"
    )
    return events_df.dropna(subset="time")


def _get_readmission_window_months(events_df: DataFrame) -> list[str]:
    """Return the months in the readmission window before each admit and after each discharge."""
    time = F.col("time")
    window = F.lit(pathways.READMISSION_WINDOW)
    bound = F.when(F.col("event") == "admit", time - window).otherwise(time + window)
    ranges_df = events_df.select(
        F.to_date(time).alias("day"), F.to_date(bound).alias("end")
    ).distinct()
    dates_df = ranges_df.select(F.explode(F.sequence("day", "end")).alias("day"))
    by_month = Partitioning.MONTH
    return layout.scope_of(dates_df, {by_month.value: by_month.expression("day")})


def _find_readmission_alerts(
    new_events_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return alerts whose admit or most recent prior discharge is in `new_events_df`."""
    patient_keys = new_events_df.select(*PATIENT_KEY).distinct()
    events_df = materialize(
        join_lookup(candidates_df, patient_keys, PATIENT_KEY, "left_semi")
    )
    admits_df = events_df.where("event = 'admit'")
    discharges_df = events_df.where("event = 'discharge'")
    alerts_df = pathways.find_readmissions(admits_df, discharges_df)
    times = {"admit": F.col("admit_datetime"), "discharge": F.col("previous_discharge")}
    alert_events_df = alerts_df.withColumns(times).unpivot(
        alerts_df.columns, list(times), "event", "time"
    )
    triggered_df = alert_events_df.join(
        new_events_df, [*PATIENT_KEY, "event", "time"], "left_semi"
    )
    return triggered_df.select(*alerts_df.columns).distinct()


def watch_open_stays(
    warehouse: Warehouse,
    raw: DataFrame,
    clock: datetime | None = None,
    *,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Track the number of valid stays without a discharge time, per tenant and department.

    Open stays are also stored in a separate table, so counting them does not scan closed stays.
    """

    def update_open_stays(latest_df: DataFrame, stale_keys: DataFrame) -> None:
        is_open = is_valid() & F.col("discharge_datetime").isNull()
        open_df = (
            curation.validate(latest_df, clock)
            .where(is_open)
            .select(*STAY_KEY, "department")
        )
        warehouse.upsert(
            tables.AWAITING_DISCHARGE, open_df, STAY_KEY, delete=stale_keys
        )
        by_dept = warehouse.read(tables.AWAITING_DISCHARGE).groupBy(
            "tenant_id", "department"
        )
        oldest_admit = F.min("admit_datetime").alias("oldest_admit")
        warehouse.replace(
            tables.OPEN_STAYS,
            by_dept.agg(F.count("*").alias("open_stays"), oldest_admit),
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        layers.merge_batch(warehouse, tables.STAY_VERSIONS, batch_df, update_open_stays)

    return [runner.start(warehouse, "open_stays", raw, upsert_batch, every)]
