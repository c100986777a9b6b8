"""Run a job on a warehouse, or a predefined query on a snapshot."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from wardlake import schemas, tables
from wardlake.functions.times import utc_now
from wardlake.jobs import (
    curate,
    export,
    ingest,
    mask,
    merge,
    publish,
    recover,
    refresh,
    tenants,
)
from wardlake.jobs.compact import compact
from wardlake.jobs.load import load_new_files
from wardlake.operators.schema_check import require_schema
from wardlake.queries.registry import get_all_queries
from wardlake.session import build_session
from wardlake.sources.journal import RunJournal
from wardlake.sources.landing import LandingArea
from wardlake.sources.layout import Partitioning
from wardlake.sources.warehouse import DEFAULT_PARTITIONING, Warehouse
from wardlake.streaming import layers, runner

_CONTROL_TABLES = {
    "tenant_config": (tables.TENANT_CONFIG, schemas.TENANT_CONFIG_SCHEMA),
    "group_members": (tables.GROUP_MEMBERS, schemas.GROUP_MEMBERS_SCHEMA),
    "column_masks": (tables.COLUMN_MASKS, schemas.COLUMN_MASKS_SCHEMA),
}

_ARGUMENTS = {
    "--root": {"required": True, "help": "the folder that holds all namespaces"},
    "--namespace": {"required": True, "help": "the environment, such as dev"},
    "--partition-by": {
        "action": "append",
        "choices": ["tenant", "month", "none"],
        "help": "how to split tables from now on (at first: by tenant); may be given twice",
    },
    "--landing": {
        "required": True,
        "help": "the folder below which relative feed folders lie",
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "the run's time in UTC (default: now)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an idle feed or a bad length of stay",
    },
    "--stop-after": {"choices": refresh.STAGES, "help": "the last stage to do for now"},
    "--merge": {
        "action": "store_true",
        "help": "merge new rows into the silver and gold tables",
    },
    "--every": {
        "help": "keep running, and look for files at this interval, e.g. '1 minute'"
    },
    "table": {"choices": _CONTROL_TABLES},
    "path": {"help": "the Parquet file or folder to read"},
    "load": {"help": "a name for the load, under which it is merged only once"},
    "tenant": {"help": "the tenant's id"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        _run_query(spark, args)
        return

    if "landing" in args:
        args.landing = LandingArea(spark, args.landing)
    result = args.job(_open_warehouse(spark, args), args)
    if result is not None:
        print(result)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Persist any `--partition-by` setting and open the warehouse with the latest one."""
    journal = RunJournal(Warehouse(spark, args.root, args.namespace), "partitioning")
    if args.partition_by:
        journal.record(journal.next_run("chosen"), "chosen", names=args.partition_by)
    partition_by = DEFAULT_PARTITIONING
    if run_id := journal.latest_run("chosen"):
        names = journal.facts(run_id, "chosen")["names"]
        partition_by = [Partitioning[name.upper()] for name in names if name != "none"]
    return Warehouse(spark, args.root, args.namespace, partition_by)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, job: Callable[[Warehouse, Namespace], object], *arguments: str
    ) -> None:
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        for argument in ("--root", "--namespace", "--partition-by", *arguments):
            command.add_argument(argument, **_ARGUMENTS[argument])
        command.set_defaults(job=job, clock=utc_now())

    add_job("import", _run_import, "table", "path")
    add_job("ingest", _run_ingest, "--landing", "--clock", "--strict")
    add_job("curate", _run_curate, "--clock", "--strict")
    add_job("publish", _run_publish)
    add_job("mask", _run_mask)
    add_job("refresh", _run_refresh, "--landing", "--clock", "--strict", "--stop-after")
    add_job("resume", _run_resume, "--landing", "--stop-after")
    add_job("refresh-changed", _run_refresh_changed, "--landing", "--clock")
    add_job("offboard", _run_offboard, "tenant", "--landing", "--clock")
    add_job("load", _run_load, "--landing", "--clock", "--merge", "--every")
    add_job("merge", _run_merge, "load", "path", "--clock")
    add_job("compact", _run_compact)
    add_job("replay-quarantine", _run_replay_quarantine, "--clock")
    add_job("roll-back", _run_rollback, "--clock")
    add_job("export", _run_export)

    query = commands.add_parser(
        "query", help=_run_query.__doc__, description=_run_query.__doc__
    )
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir", help="the snapshot's folder")
    query.add_argument("--output", help="write the result to this new Parquet folder")
    return parser


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Show or write the result of a predefined query."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _run_import(warehouse: Warehouse, args: Namespace) -> int:
    """Overwrite a control table."""
    table, schema = _CONTROL_TABLES[args.table]
    df = require_schema(warehouse.spark.read.parquet(args.path), schema)
    return warehouse.replace(table, df.select(*schema.names))


def _run_ingest(warehouse: Warehouse, args: Namespace) -> ingest.IngestReport:
    """Overwrite the raw table with all landing files."""
    return ingest.ingest(warehouse, args.landing, args.clock, strict=args.strict)


def _run_curate(warehouse: Warehouse, args: Namespace) -> curate.CurateReport:
    """Split the raw table into valid and quarantined stays."""
    return curate.curate(warehouse, args.clock, strict=args.strict)


def _run_publish(warehouse: Warehouse, _: Namespace) -> dict[str, int]:
    """Overwrite the admissions and metrics tables."""
    return publish.publish(warehouse)


def _run_mask(warehouse: Warehouse, _: Namespace) -> dict[str, str]:
    """Bind column masks to the published identifiers."""
    return mask.mask(warehouse)


def _run_refresh(warehouse: Warehouse, args: Namespace) -> dict[str, int]:
    """Ingest, curate, publish and mask in one run."""
    return refresh.refresh(
        warehouse,
        args.landing,
        args.clock,
        strict=args.strict,
        stop_after=args.stop_after,
    )


def _run_resume(warehouse: Warehouse, args: Namespace) -> dict[str, int]:
    """Resume an incomplete refresh."""
    return refresh.resume(warehouse, args.landing, stop_after=args.stop_after)


def _run_refresh_changed(warehouse: Warehouse, args: Namespace) -> list[str]:
    """Rebuild only the tenants whose files changed. Requires partitioning by tenant."""
    return tenants.refresh_changed(warehouse, args.landing, args.clock)


def _run_offboard(warehouse: Warehouse, args: Namespace) -> None:
    """Deactivate a tenant and delete its rows from every layer."""
    row_counts = tenants.offboard(warehouse, args.landing, args.clock, args.tenant)
    row_counts.where("rows_before <> rows_after").show(truncate=False)


def _run_load(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally load new files into the raw table."""
    if args.every:
        options = {"merge_loads": args.merge, "every": args.every}
        runner.await_streams(layers.ingest_files(warehouse, args.landing, **options))
    else:
        load_new_files(
            warehouse, args.landing, clock=args.clock, merge_loads=args.merge
        )


def _run_compact(warehouse: Warehouse, _: Namespace) -> list[str]:
    """Compact the revisions written by merges and streams into their base tables."""
    return compact(warehouse)


def _run_merge(warehouse: Warehouse, args: Namespace) -> merge.MergeReport:
    """Merge raw rows into the silver and gold tables."""
    return merge.merge(
        warehouse, warehouse.spark.read.parquet(args.path), args.clock, args.load
    )


def _run_replay_quarantine(warehouse: Warehouse, args: Namespace) -> str:
    """Recover quarantined stays by repairing known formatting errors."""
    return f"{recover.replay_quarantine(warehouse, args.clock).count()} stays recovered"


def _run_rollback(warehouse: Warehouse, args: Namespace) -> str:
    """Roll back files with mostly invalid rows from the silver tables."""
    return f"{recover.roll_back_bad_files(warehouse, args.clock).count()} stays rolled back"


def _run_export(warehouse: Warehouse, _: Namespace) -> str:
    """Export each tenant's masked admissions as CSV."""
    return f"{export.export(warehouse)} folders written to {export.get_export_folder(warehouse)}"
