"""Streaming jobs for ingestion, curation and publishing.

No watermarks are used, because corrections can arrive months late and must still be applied.
Each job function returns its running queries. See `runner.start` for the `every` trigger interval.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake import tables
from wardlake.jobs import curate, load
from wardlake.operators.joins import join_null_safe
from wardlake.operators.schema_check import require_schema
from wardlake.operators.sieve import Sieve
from wardlake.plans import curation, publishing
from wardlake.schemas import RAW_SCHEMA, STAY_KEY, VALID_SCHEMA
from wardlake.sources.landing import STREAM_MAX_FILE_AGE, LandingArea, load_feeds
from wardlake.sources.layout import LayoutError
from wardlake.sources.scratch import materialize
from wardlake.sources.warehouse import Table, Warehouse
from wardlake.streaming import runner


def ingest_files(
    warehouse: Warehouse,
    landing: LandingArea,
    *,
    clock: datetime | None = None,
    files_per_batch: int | None = None,
    merge_loads: bool = False,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append each landing file to the raw table exactly once, sharing the `jobs.load` ledger.

    The file source only tracks recent files. Files that arrive with an old modification time are
    checked against the ledger at startup and, if `every` is set, after each micro-batch. The
    tenant configuration is read at startup.
    """
    feeds = load_feeds(warehouse.read(tables.TENANT_CONFIG))

    def load_backdated_files() -> None:
        options = {
            "clock": clock,
            "merge_loads": merge_loads,
            "older_by": STREAM_MAX_FILE_AGE,
        }
        load.load_new_files(warehouse, landing, **options)

    def append_raw_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_name = f"stream-{batch_id}"
        unloaded_df = load.filter_unloaded_rows(warehouse, batch_df, load_name)
        load.append_load(warehouse, unloaded_df, load_name, clock, merge_loads)
        if every:
            load_backdated_files()

    load_backdated_files()
    with landing.packed_reads():
        stream_df = landing.read_stream(feeds, files_per_batch)
        return [runner.start(warehouse, "ingest", stream_df, append_raw_batch, every)]


def curate_rows(
    warehouse: Warehouse,
    raw: DataFrame,
    clock: datetime | None = None,
    *,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Incrementally update the valid and quarantine tables to match a full curation of `raw`.

    Rows are validated as of `clock`, defaulting to their ingestion time. Both tables derive from
    a table of the latest record per stay, so a stay whose validity changes cannot appear in both.
    On the first run, that table is bootstrapped from any silver tables built by batch jobs.
    """

    def update_silver(latest_df: DataFrame, stale_keys: DataFrame) -> None:
        validated_df = curation.validate(latest_df, clock)
        valid_df = curation.valid_rows(validated_df)
        invalid_df = curation.quarantined_rows(validated_df)
        curate.apply_silver_changes(
            warehouse, valid_df, invalid_df, stale_keys, stale_keys
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        merge_batch(warehouse, tables.CURRENT, batch_df, update_silver)

    require_schema(raw, RAW_SCHEMA)
    if warehouse.exists(tables.VALID) and not runner.has_checkpoint(
        warehouse, "curate"
    ):
        warehouse.replace(tables.CURRENT, _read_latest_records(warehouse))
    return [runner.start(warehouse, "curate", raw, upsert_batch, every)]


def _read_latest_records(warehouse: Warehouse) -> DataFrame:
    birth_date_str = F.col("date_of_birth").cast("string")
    latest_df = warehouse.read(tables.VALID).withColumn(
        "date_of_birth_raw", birth_date_str
    )
    if warehouse.exists(tables.QUARANTINE):
        latest_df = latest_df.union(
            warehouse.read(tables.QUARANTINE).select(*latest_df.columns)
        )
    return latest_df.select(*curation.cleansed_columns())


def publish_rows(
    warehouse: Warehouse, valid: DataFrame, *, every: str | None = None
) -> list[StreamingQuery]:
    """Publish curated stays and update their metrics. Each stay must appear only once in `valid`.

    The metrics' exact sums and counts are kept in Spark's state store.
    """

    def append_batch(admissions_df: DataFrame, batch_id: int) -> None:
        warehouse.write_batch(tables.ADMISSIONS, admissions_df, batch_id)

    def upsert_metrics(metrics_df: DataFrame, _: int) -> None:
        warehouse.upsert(tables.METRICS, metrics_df, publishing.METRIC_KEY)

    require_schema(valid, VALID_SCHEMA)
    if warehouse.exists(tables.METRICS) and not runner.has_checkpoint(
        warehouse, "metrics"
    ):
        raise LayoutError(
            "the metrics were built by a batch job, so the stream would miss stays"
        )
    return [
        runner.start(
            warehouse,
            "admissions",
            publishing.build_admissions(valid),
            append_batch,
            every,
        ),
        runner.start(
            warehouse,
            "metrics",
            publishing.compute_metrics(valid),
            upsert_metrics,
            every,
            "update",
        ),
    ]


def merge_batch(
    warehouse: Warehouse,
    target_table: Table,
    raw: DataFrame,
    on_changes: Callable[[DataFrame, DataFrame], None],
) -> None:
    """Deduplicate a raw batch against stored records with the same stay keys and upsert changes.

    `on_changes` receives the new or updated records and the keys of the records they supersede.
    It runs before `target_table` is written, so retrying an interrupted batch yields the same
    changes.
    """
    changes_df = materialize(curation.deduplicate(curation.cleanse(raw)))
    stale_df = changes_df.limit(0)
    if warehouse.exists(target_table):
        stored_df = materialize(warehouse.lookup(target_table, changes_df, STAY_KEY))
        # New stays are already deduplicated, so route them around the second shuffle.
        key_filter = Sieve.of(stored_df, STAY_KEY)
        latest_df = curation.deduplicate(
            key_filter.caught(changes_df).unionByName(stored_df)
        )
        latest_df = materialize(
            join_null_safe(
                latest_df, stored_df.hint("merge"), latest_df.columns, "left_anti"
            )
        )
        changes_df = materialize(key_filter.passed(changes_df).unionByName(latest_df))
        stale_df = join_null_safe(stored_df, latest_df, STAY_KEY, "left_semi")
    on_changes(changes_df, stale_df.select(*STAY_KEY))
    warehouse.upsert(target_table, changes_df, STAY_KEY, rebalance=False)
