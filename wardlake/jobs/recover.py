"""Recovery jobs that fix the silver tables after bad loads. The raw table is never modified."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wardlake import tables
from wardlake.jobs import curate
from wardlake.operators.joins import join_null_safe
from wardlake.operators.schema_check import require_schema
from wardlake.plans import curation, recovery
from wardlake.schemas import RAW_SCHEMA, RECORD_COLUMNS, STAY_KEY
from wardlake.session import run_concurrently
from wardlake.sources import scratch
from wardlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@scratch.scope()
def replay_quarantine(warehouse: Warehouse, clock: datetime) -> DataFrame:
    """Repair and reprocess the raw rows, and return the stays added to the valid table.

    Stays that are already valid are left unchanged, so a second replay recovers nothing. Rows that
    still fail validation after repair remain in quarantine. Only changes are written, and stays
    that cannot change are filtered out before full rows are shuffled.
    """
    repaired_df = require_schema(
        recovery.repair(warehouse.read(tables.RAW)), RAW_SCHEMA
    )
    valid_df = warehouse.read(tables.VALID)
    candidates_df = scratch.materialize(
        recovery.find_stays_to_reprocess(repaired_df, valid_df, clock)
    )
    validated_df = curate.validate_and_materialize(
        recovery.prefilter_by_stays(repaired_df, candidates_df), clock
    )
    new_valid_df = curation.valid_rows(validated_df).join(
        candidates_df.where("NOT stored"), STAY_KEY, "left_semi"
    )
    recovered_df = scratch.materialize(new_valid_df.select(*RECORD_COLUMNS))
    invalid_df = curation.quarantined_rows(validated_df)
    quarantined_df = warehouse.read(tables.QUARANTINE)
    changed_df = join_null_safe(
        invalid_df, quarantined_df, invalid_df.columns, "left_anti"
    )
    resolved_df = join_null_safe(quarantined_df, invalid_df, STAY_KEY, "left_anti")
    writes = [
        partial(warehouse.upsert, tables.VALID, recovered_df, STAY_KEY),
        partial(
            warehouse.upsert,
            tables.QUARANTINE,
            changed_df,
            STAY_KEY,
            delete=resolved_df,
        ),
    ]
    run_concurrently(warehouse.spark, writes)
    return scratch.promote_to_parent_scope(recovered_df)


@scratch.scope()
def roll_back_bad_files(warehouse: Warehouse, clock: datetime) -> DataFrame:
    """Roll back files in which most rows are invalid, and restore the records they superseded.

    Returns each affected stay's source file and validation result before and after the rollback.
    """
    raw_df = warehouse.read(tables.RAW)
    bad_file_count = warehouse.replace(
        tables.WITHDRAWN_FILES, recovery.find_bad_files(raw_df, clock)
    )
    log.info("withdrawing %d files from %s", bad_file_count, warehouse.namespace)

    affected_df = recovery.build_rollback_log(
        raw_df, warehouse.read(tables.WITHDRAWN_FILES), clock
    )
    affected_df = scratch.materialize(affected_df)
    restored_df = affected_df.where("restored IS NOT NULL").select("restored.*")
    valid_df = curation.valid_rows(restored_df)
    quarantined_df = curation.quarantined_rows(restored_df)
    curate.apply_silver_changes(
        warehouse, valid_df, quarantined_df, affected_df, affected_df
    )
    return scratch.promote_to_parent_scope(
        scratch.materialize(recovery.summarize_rollback(affected_df))
    )
