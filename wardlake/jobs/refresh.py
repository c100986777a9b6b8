"""Full refresh: a resumable run of the pipeline from landing files to the masked table.

Each layer reads the previous layer's tables, and each completed stage is recorded in the journal.
The run's clock and options are also recorded, so a resumed run produces the same tables as an
uninterrupted one.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from wardlake import tables
from wardlake.jobs import curate, ingest, mask, publish, reports
from wardlake.plans import curation
from wardlake.session import run_concurrently
from wardlake.sources import scratch
from wardlake.sources.journal import RunJournal
from wardlake.sources.landing import LandingArea, load_feeds
from wardlake.sources.layout import Partitioning
from wardlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLE_STAGES = {
    "raw": tables.RAW,
    "valid": tables.VALID,
    "quarantine": tables.QUARANTINE,
    "admissions": tables.ADMISSIONS,
    "metrics": tables.METRICS,
}
OPTIONAL_STAGES = ("masks", "reports")
STAGES = (*TABLE_STAGES, *OPTIONAL_STAGES)

_STAGE_STARTED = "started"


def refresh(
    warehouse: Warehouse,
    landing: LandingArea,
    clock: datetime,
    *,
    strict: bool = False,
    skip: Collection[str] = (),
    stop_after: str | None = None,
) -> dict[str, int]:
    """Start a new run that rebuilds every table from all landing files; see `resume`.

    `skip` may contain any of `OPTIONAL_STAGES`. Existing mask bindings stay in effect regardless.
    """
    if not set(skip) <= set(OPTIONAL_STAGES):
        raise ValueError(f"only {' and '.join(OPTIONAL_STAGES)} can be skipped")
    journal = RunJournal(warehouse, "refresh")
    options = {"clock": clock.isoformat(), "strict": strict, "skip": list(skip)}
    journal.record(journal.next_run(_STAGE_STARTED), _STAGE_STARTED, **options)
    return resume(warehouse, landing, stop_after=stop_after)


def resume(
    warehouse: Warehouse, landing: LandingArea, *, stop_after: str | None = None
) -> dict[str, int]:
    """Execute the latest run's pending stages and return the row count of each table it wrote.

    If a stage fails, downstream layers do not run. Use `stop_after` to stop early and inspect a
    stage's output before continuing.
    """
    journal = RunJournal(warehouse, "refresh")
    if not (run_id := journal.latest_run(_STAGE_STARTED)):
        raise LookupError(f"namespace {warehouse.namespace} has no refresh to resume")
    options = journal.facts(run_id, _STAGE_STARTED)
    requested = STAGES[: STAGES.index(stop_after) + 1] if stop_after else STAGES
    pending = {stage for stage in requested if not journal.has(run_id, stage)} - set(
        options["skip"]
    )

    run = _RefreshRun(journal, run_id, pending)
    _run_stages(
        run,
        warehouse,
        landing,
        datetime.fromisoformat(options["clock"]),
        options["strict"],
    )
    counts = run.row_counts()
    log.info(
        "rows written by refresh %s of %s: %s", run_id, warehouse.namespace, counts
    )
    return counts


@dataclass(frozen=True)
class _RefreshRun:
    journal: RunJournal
    name: str
    due: set[str]

    def do(self, **actions: Callable[[], object]) -> None:
        """Run the pending stages in `actions` concurrently and record each in the journal."""
        steps = [
            partial(self._do_one, *item)
            for item in actions.items()
            if item[0] in self.due
        ]
        run_concurrently(self.journal.warehouse.spark, steps)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each table this run has written so far."""
        return {
            str(table): self.journal.facts(self.name, stage)["result"]
            for stage, table in TABLE_STAGES.items()
            if self.journal.has(self.name, stage)
        }

    def _do_one(self, stage: str, action: Callable[[], object]) -> None:
        self.journal.record(self.name, stage, result=action())
        log.info("refresh %s finished stage %s", self.name, stage)


@scratch.scope()
def _run_stages(
    run: _RefreshRun,
    warehouse: Warehouse,
    landing: LandingArea,
    clock: datetime,
    strict: bool,
) -> None:
    run.do(raw=lambda: _ingest_raw(warehouse, landing, clock, strict))
    if run.due & {"valid", "quarantine"}:
        validated_df = curate.validate_and_materialize(
            warehouse.read(tables.RAW), clock, strict=strict
        )
        valid_df = curation.valid_rows(validated_df)
        quarantined_df = curation.quarantined_rows(validated_df)
        run.do(
            valid=lambda: warehouse.replace(tables.VALID, valid_df),
            quarantine=lambda: warehouse.replace(tables.QUARANTINE, quarantined_df),
        )
    run.do(
        admissions=lambda: publish.write_admissions(warehouse),
        metrics=lambda: publish.write_metrics(warehouse),
    )
    run.do(
        masks=lambda: mask.mask(warehouse),
        reports=lambda: reports.write_all_reports(warehouse),
    )


def _ingest_raw(
    warehouse: Warehouse, landing: LandingArea, clock: datetime, strict: bool
) -> int:
    """Overwrite the raw table.

    If partitioned by tenant, first snapshot the file listing to support per-tenant rebuilds.
    """
    if Partitioning.TENANT in warehouse.partition_by:
        feeds = load_feeds(warehouse.read(tables.TENANT_CONFIG))
        warehouse.replace(
            tables.REFRESHED_FILES, ingest.snapshot_file_listing(landing, feeds)
        )
    return ingest.write_raw(warehouse, landing, clock, strict=strict)
