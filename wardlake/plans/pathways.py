"""Patient pathways across stays: readmissions, episodes, transfers and handoffs.

These plans avoid self-joins by sorting each patient's stays into a `Timeline`, which remains
linear and parallel under skew, such as a placeholder MRN with a large share of all stays.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import is_non_empty
from wardlake.functions.times import (
    hours_between,
    is_within,
    month_start,
    whole_hours_between,
)
from wardlake.operators.pagerank import pagerank
from wardlake.operators.timeline import Timeline, join_nearest_event
from wardlake.plans import patients
from wardlake.schemas import PATIENT_KEY, STAY_KEY
from wardlake.sources.scratch import materialize

READMISSION_WINDOW = timedelta(days=30)
TRANSFER_WINDOW = timedelta(hours=24)


def is_discharged() -> Column:
    """Check whether a stay has a discharge time at or after its admit time."""
    return F.col("discharge_datetime") >= F.col("admit_datetime")


def with_readmitted(discharged: DataFrame, valid: DataFrame) -> DataFrame:
    """Add a `readmitted` flag to each `discharged` stay, based on the admissions in `valid`."""
    with_next_admit = join_nearest_event(
        discharged,
        valid,
        PATIENT_KEY,
        "discharge_datetime",
        "admit_datetime",
        "next",
        later=True,
    )
    in_window = is_within(
        F.col("discharge_datetime"), F.col("next"), READMISSION_WINDOW
    )
    return with_next_admit.withColumn("readmitted", in_window.eqNullSafe(True)).drop(
        "next"
    )


def compute_readmission_rates(valid: DataFrame) -> DataFrame:
    """Compute the readmission rate per tenant, department and discharge month."""
    discharged = valid.where(is_discharged()).select(
        *STAY_KEY, "discharge_datetime", "department"
    )
    discharge_count = F.count("*")
    readmitted_count = F.count_if("readmitted")
    return (
        with_readmitted(discharged, valid)
        .groupBy(
            "tenant_id",
            "department",
            month_start("discharge_datetime").alias("discharge_month"),
        )
        .agg(
            discharge_count.alias("discharge_count"),
            readmitted_count.alias("readmitted_count"),
            (readmitted_count / discharge_count).alias("readmission_rate"),
        )
    )


def find_readmissions(admitted: DataFrame, valid: DataFrame) -> DataFrame:
    """Find the readmissions in `admitted`, each with its latest prior discharge in `valid`."""
    admit_ts = F.col("admit_datetime")
    previous_discharge = F.col("previous_discharge")
    with_previous = join_nearest_event(
        admitted.select(*STAY_KEY, "department"),
        valid.where(is_discharged()),
        PATIENT_KEY,
        "admit_datetime",
        "discharge_datetime",
        "previous_discharge",
        later=False,
    )
    readmissions = with_previous.where(
        is_within(previous_discharge, admit_ts, READMISSION_WINDOW)
    )
    return readmissions.withColumn(
        "gap_hours", whole_hours_between(previous_discharge, admit_ts).cast("int")
    )


def build_episodes(valid: DataFrame) -> DataFrame:
    """Merge each patient's overlapping or contiguous stays into episodes.

    A stay without a usable discharge time ends at its admit time.
    """
    admit_ts = F.col("admit_datetime")
    end_ts = F.greatest(admit_ts, "discharge_datetime").alias("end")
    stays = valid.select(*STAY_KEY, "department", end_ts)
    timeline = Timeline.fit(stays, PATIENT_KEY, "admit_datetime")
    with_max_end = timeline.scan(stays, before={"reach": (F.max, F.col("end"))})
    new_start = F.when(F.col("reach").isNull() | (admit_ts > F.col("reach")), admit_ts)
    with_last_start = timeline.scan(
        with_max_end, before={"last_start": (F.max, new_start)}
    )
    episode_start = F.coalesce(new_start, "last_start").alias("episode_start")
    return with_last_start.groupBy(*PATIENT_KEY, episode_start).agg(
        F.max("end").alias("episode_end"),
        F.count("*").alias("stay_count"),
        F.min_by("department", admit_ts).alias("first_department"),
        F.max_by("department", admit_ts).alias("last_department"),
    )


def summarize_transfers(valid: DataFrame) -> DataFrame:
    """Count transfers between each pair of tenants, with the average discharge-to-admit gap.

    Each discharge is matched to the person's first later admit at another tenant. That is the next
    admit or, if that one is at the same tenant, the next admit at which the tenant changes.
    """
    event_structs = [
        F.struct(F.col(column).alias("time"), F.lit(is_admit).alias("is_admit"))
        for column, is_admit in (
            ("discharge_datetime", False),
            ("admit_datetime", True),
        )
    ]
    events = patients.with_identity(valid)
    events = events.select(
        *patients.IDENTITY_COLUMNS, *STAY_KEY, F.inline(F.array(*event_structs))
    )
    events = events.where("time IS NOT NULL")
    timeline = Timeline.fit(
        events, patients.IDENTITY_COLUMNS, "time", tiebreak=["is_admit", "tenant_id"]
    )

    is_admit = F.col("is_admit")
    event_ts = F.col("time")
    admit_event = F.when(is_admit, F.struct("time", "tenant_id"))
    external_admit = F.when(
        F.col("next.tenant_id") != F.col("tenant_id"), F.col("next")
    )
    events = timeline.scan(events, after={"next": (F.min, admit_event)})
    events = timeline.scan(
        events, after={"change": (F.min, F.when(is_admit, external_admit))}
    )
    return (
        events.withColumn("receiver", F.coalesce(external_admit, "change"))
        .where(~is_admit & is_within(event_ts, F.col("receiver.time"), TRANSFER_WINDOW))
        .groupBy(
            F.col("tenant_id").alias("from_tenant_id"),
            F.col("receiver.tenant_id").alias("to_tenant_id"),
        )
        .agg(
            F.count("*").alias("transfer_count"),
            F.avg(hours_between(event_ts, F.col("receiver.time"))).alias(
                "avg_gap_hours"
            ),
        )
    )


def compute_provider_centrality(valid: DataFrame) -> DataFrame:
    """Compute each provider's inbound and outbound handoffs and PageRank `score` per tenant.

    A handoff is a patient's change of provider from one stay to the next.
    """
    provider_column = "attending_provider_id"
    stays = valid.where(is_non_empty(provider_column)).select(
        *STAY_KEY, F.col(provider_column).alias("target")
    )
    timeline = Timeline.fit(stays, PATIENT_KEY, "admit_datetime")
    with_previous = timeline.scan(
        stays, before={"last": (F.max, F.struct("admit_datetime", "target"))}
    )

    # Treat a patient's first stay as a self-loop, so that every provider appears in the graph.
    source = F.coalesce("last.target", "target").alias("source")
    edges = with_previous.groupBy(
        F.col("tenant_id").alias("graph"), source, "target"
    ).count()
    edges = materialize(
        edges.withColumn("weight", F.expr("if(source <> target, count, 0)"))
    )

    def count_handoffs(role: str) -> Column:
        return F.sum(F.when(F.col("role") == role, F.col("weight")).otherwise(0))

    providers = (
        edges.unpivot(["graph", "weight"], ["source", "target"], "role", "node")
        .groupBy("graph", "node")
        .agg(
            count_handoffs("target").alias("handoffs_in"),
            count_handoffs("source").alias("handoffs_out"),
        )
    )
    ranked = providers.join(
        pagerank(providers, edges.where("weight > 0")), ["graph", "node"]
    )
    return ranked.withColumnsRenamed({"graph": "tenant_id", "node": provider_column})
