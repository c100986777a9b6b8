"""Merge job: apply a new load incrementally instead of reprocessing the full history.

A load's changes are computed once and written to the merge log before any table is modified.
Later steps only apply that log, so an interrupted merge can be completed by rerunning it.
"""

import logging
from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardlake import tables
from wardlake.jobs import curate
from wardlake.jobs.publish import write_gold, write_monthly_totals
from wardlake.operators.joins import join_lookup
from wardlake.operators.sieve import Sieve
from wardlake.plans import changes, curation, publishing
from wardlake.plans.publishing import METRIC_KEY, MONTHLY_KEY
from wardlake.schemas import STAY_KEY, VALID_SCHEMA
from wardlake.session import SMALL_SPLIT_SETTINGS, overridden
from wardlake.sources import scratch
from wardlake.sources.frames import create_local_dataframe
from wardlake.sources.journal import RunJournal
from wardlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_STAGE_BEGUN = "begun"
_STAGE_LOGGED = "logged"
_STAGE_APPLIED = "applied"


class UnfinishedMergeError(RuntimeError):
    """Raised when an earlier load was only partially applied and must be merged again first."""


@dataclass(frozen=True)
class MergeReport:
    """Number of stays in a load per merge action."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    rejected: int = 0
    stale: int = 0


@scratch.scope()
def merge(
    warehouse: Warehouse,
    raw: DataFrame,
    clock: datetime,
    load: str,
    *,
    publish: bool = True,
) -> MergeReport:
    """Merge the `raw` rows into the silver tables. Idempotent for a given `load` name.

    If `publish` is set, also write the changes to the change feed and both gold tables.
    """
    journal = RunJournal(warehouse, "merge")
    with overridden(warehouse.spark, SMALL_SPLIT_SETTINGS):
        if not journal.has(load, _STAGE_LOGGED):
            _begin_merge(journal, load)
            # The join with the existing rows reuses the partitioning from deduplication.
            validated_df = curate.validate_raw_rows(raw, clock)
            existing_df = _read_existing_stays(warehouse, curation.cleanse(raw))
            counts = _write_merge_log(
                warehouse, changes.build_merge_log(existing_df, validated_df), load
            )
            journal.record(load, _STAGE_LOGGED, **counts)

        merge_log = warehouse.read_batch(tables.MERGE_LOG, load)
        if not journal.has(load, _STAGE_APPLIED):
            accepted_df = changes.get_accepted_rows(merge_log)
            quarantined_df = changes.get_quarantined_rows(merge_log)
            curate.apply_silver_changes(
                warehouse, accepted_df, quarantined_df, quarantined_df, accepted_df
            )
            if publish:
                _update_gold(warehouse, merge_log, load)
            journal.record(load, _STAGE_APPLIED)

    # Journal entries written by older releases have no counts.
    counts = (
        journal.facts(load, _STAGE_LOGGED)
        or merge_log.groupBy("merge_action").count().collect()
    )
    report = MergeReport(**dict(counts))
    log.info("merged load %s into %s: %s", load, warehouse.namespace, report)
    return report


def write_change_feed(warehouse: Warehouse, merge_log: DataFrame, load: str) -> int:
    """Write a load's changes to the change feed and return the number of rows written."""
    return warehouse.write_batch(
        tables.CHANGE_FEED, changes.build_change_feed(merge_log), load
    )


@scratch.scope()
def update_metrics(warehouse: Warehouse, merge_log: DataFrame) -> None:
    """Update only the metric groups affected by a merge.

    The affected months of those groups are recomputed from the affected partitions of the valid
    table and combined with the stored totals for the other months. Unlike applying deltas, this is
    idempotent and stays correct when a minimum or maximum is removed.
    """
    months_df = scratch.materialize(
        changes.get_affected_months(changes.get_effective_changes(merge_log))
    )
    # Tenant and month identify a partition, so there is no need to rescan the merge log.
    partition_keys_df = months_df.withColumnRenamed("admit_month", "admit_datetime")
    scope = warehouse.scope_of(tables.VALID, partition_keys_df)
    exploded_df = publishing.explode_monthly_keys(warehouse.read(tables.VALID, scope))
    # Aggregate before the exact join to avoid shuffling stays, however many groups changed.
    aggregated_df = publishing.aggregate_totals(
        Sieve.of(months_df, MONTHLY_KEY).caught(exploded_df), MONTHLY_KEY
    )
    recomputed_df = join_lookup(aggregated_df, months_df, MONTHLY_KEY, "left_semi")
    warehouse.upsert(
        tables.MONTHLY_TOTALS, recomputed_df, MONTHLY_KEY, delete=months_df
    )

    groups_df = months_df.select(*METRIC_KEY).distinct()
    totals_df = warehouse.lookup(tables.MONTHLY_TOTALS, groups_df, METRIC_KEY)
    metrics_df = publishing.metrics_from_totals(totals_df)
    warehouse.upsert(tables.METRICS, metrics_df, METRIC_KEY, delete=groups_df)


def _begin_merge(journal: RunJournal, load: str) -> None:
    """Record `load` as the next merge, or raise if the previous one is unfinished.

    Only the previous load can be unfinished, so earlier ones are not checked.
    """
    order_journal = RunJournal(journal.warehouse, "merge-order")
    if latest_run := order_journal.latest_run(_STAGE_BEGUN):
        previous = order_journal.facts(latest_run, _STAGE_BEGUN)["load"]
        if journal.has(previous, _STAGE_LOGGED) and not journal.has(
            previous, _STAGE_APPLIED
        ):
            raise UnfinishedMergeError(f"finish load {previous} before {load}")
    order_journal.record(order_journal.next_run(_STAGE_BEGUN), _STAGE_BEGUN, load=load)


def _read_existing_stays(warehouse: Warehouse, stays: DataFrame) -> DataFrame:
    """Return the rows of the valid table that match `stays` on the stay key."""
    if not warehouse.exists(tables.VALID):
        return create_local_dataframe(warehouse.spark, [], VALID_SCHEMA)
    return warehouse.lookup(tables.VALID, stays, STAY_KEY)


def _write_merge_log(
    warehouse: Warehouse, merge_log: DataFrame, load: str
) -> dict[str, int]:
    """Write a load's merge log and return the row count per action.

    The log is sorted by action because readers filter on it.
    """
    actions = [field.name for field in fields(MergeReport)]
    observation = Observation()
    count_exprs = [
        F.count_if(F.col("merge_action") == action).alias(action) for action in actions
    ]
    observed_df = merge_log.observe(observation, *count_exprs)
    warehouse.write_batch(tables.MERGE_LOG, observed_df, load, sort_by=["merge_action"])
    return observation.get


def _update_gold(warehouse: Warehouse, merge_log: DataFrame, load: str) -> None:
    write_change_feed(warehouse, merge_log, load)
    if not warehouse.exists(tables.MONTHLY_TOTALS):
        # The first merge publishes in full and initializes the totals for incremental updates.
        write_gold(warehouse)
        write_monthly_totals(warehouse)
        return
    admissions_df = publishing.build_admissions(changes.get_accepted_rows(merge_log))
    superseded_df = changes.get_superseded_rows(merge_log)
    warehouse.upsert(tables.ADMISSIONS, admissions_df, STAY_KEY, delete=superseded_df)
    update_metrics(warehouse, merge_log)
