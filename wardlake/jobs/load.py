"""The incremental load job: append files missing from the loaded-files ledger to the raw table.

A load writes its rows and then its ledger entries, each as a batch keyed by the load ID. An
interrupted load is retried with the same ID, so no rows are lost or duplicated.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake import tables
from wardlake.functions.times import utc_now
from wardlake.jobs import ingest, merge
from wardlake.sources import scratch
from wardlake.sources.journal import RunJournal
from wardlake.sources.landing import LandingArea, load_feeds
from wardlake.sources.warehouse import Warehouse

_STARTED = "started"
_APPENDED = "appended"
_FINISHED = "finished"


@scratch.scope()
def load_new_files(
    warehouse: Warehouse,
    landing: LandingArea,
    *,
    clock: datetime | None = None,
    merge_loads: bool = False,
    files_per_load: int = 100_000,
    older_by: timedelta | None = None,
) -> int:
    """Load all new files in batches of about `files_per_load` and return the appended row count.

    The ingestion timestamp is `clock`, defaulting to the load's start time. With `merge_loads`,
    each load is also merged into the silver and gold tables. `older_by` selects only files
    modified at least that long before the newest file.
    """
    feeds = load_feeds(warehouse.read(tables.TENANT_CONFIG))
    journal = RunJournal(warehouse, "load")

    def load_batch(files: Sequence[str], load_id: str) -> int:
        return append_load(
            warehouse, landing.read(feeds, files), load_id, clock, merge_loads
        )

    load_id = journal.latest_run(_STARTED)
    if (
        load_id
        and journal.has(load_id, _APPENDED)
        and not journal.has(load_id, _FINISHED)
    ):
        load_batch([], load_id)
    if not load_id or journal.has(load_id, _FINISHED):
        load_id = journal.next_run(_STARTED)

    with landing.packed_reads():
        listing = landing.list_arrivals(feeds)
        if older_by is not None:
            latest_mtime = listing.agg(F.max("modified_micros")).scalar()
            age = latest_mtime - F.col("modified_micros")
            listing = listing.where(age >= older_by // timedelta(microseconds=1))
        new_files, file_count = scratch.store_with_metric(
            filter_unloaded_rows(warehouse, listing, load_id), F.count("*")
        )

        # Run even an empty load to overwrite an interrupted one or create the tables for readers.
        force_load = journal.has(load_id, _STARTED) or not warehouse.exists(
            tables.LOADED_FILES
        )
        load_count, appended_count = (
            max(-(-file_count // files_per_load), int(force_load)),
            0,
        )
        for bucket in range(load_count):
            batch = new_files.where(
                F.pmod(F.xxhash64("source_path"), F.lit(load_count)) == bucket
            )
            appended_count += load_batch(
                sorted({uri for (uri,) in batch.select("uri").collect()}), load_id
            )
            load_id = journal.next_run(_STARTED)
    return appended_count


def filter_unloaded_rows(
    warehouse: Warehouse, df: DataFrame, load_id: str
) -> DataFrame:
    """Exclude rows whose `source_path` is in the ledger under a load other than `load_id`."""
    if not warehouse.exists(tables.LOADED_FILES):
        return df
    ledger = warehouse.read_other_batches(tables.LOADED_FILES, load_id)
    return df.join(ledger, "source_path", "left_anti").select(*df.columns)


def append_load(
    warehouse: Warehouse,
    df: DataFrame,
    load_id: str,
    clock: datetime | None,
    merge_load: bool,
) -> int:
    """Run the remaining steps of a load and return the number of rows this call appends.

    Retries reuse the timestamp of the first attempt.
    """
    journal = RunJournal(warehouse, "load")
    appended_count = 0
    if not journal.has(load_id, _STARTED):
        journal.record(load_id, _STARTED, clock=(clock or utc_now()).isoformat())
    load_ts = datetime.fromisoformat(journal.facts(load_id, _STARTED)["clock"])

    if not journal.has(load_id, _APPENDED):
        appended_count = warehouse.write_batch(
            tables.RAW, ingest.with_load_time(df, load_ts), load_id
        )
        raw_batch = warehouse.read_batch(tables.RAW, load_id)
        by_file = raw_batch.groupBy("tenant_id", "source_path", "ingest_ts")
        warehouse.write_batch(
            tables.LOADED_FILES, by_file.agg(F.count("*").alias("row_count")), load_id
        )
        journal.record(load_id, _APPENDED)
    if not journal.has(load_id, _FINISHED):
        if merge_load:
            merge.merge(
                warehouse,
                warehouse.read_batch(tables.RAW, load_id),
                load_ts,
                f"load-{load_id}",
            )
        journal.record(load_id, _FINISHED)
    return appended_count
