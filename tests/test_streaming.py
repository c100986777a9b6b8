"""Test that streams converge to the batch result despite out-of-order rows and mid-batch crashes."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

import pytest

from tests.builders import (
    write_tenant_config,
    write_landing_file,
    make_csv_line,
    make_raw_df,
    make_raw_row,
    make_valid_row,
    make_valid_df,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.harness import crash_at, list_scratch_files
from wardlake import tables
from wardlake.jobs import curate, publish
from wardlake.jobs.load import load_new_files
from wardlake.queries import streams
from wardlake.queries.expected import expected_sql
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot
from wardlake.sources.landing import FeedError
from wardlake.sources.layout import LayoutError
from wardlake.sources.warehouse import Warehouse
from wardlake.streaming import layers, monitors
from wardlake.streaming.runner import await_streams

# Job name -> (job function, input dataset, {output table: query giving its expected final rows}).
JOBS = {
    "curation": (
        partial(layers.curate_rows, clock=RUN_TIMESTAMP),
        "raw",
        {tables.QUARANTINE: "silver_quarantine", tables.VALID: "silver_curate"},
    ),
    "publishing": (
        layers.publish_rows,
        "valid",
        {tables.METRICS: "gold_metrics", tables.ADMISSIONS: "gold_publish"},
    ),
    "error_rates": (
        partial(monitors.watch_error_rates, clock=RUN_TIMESTAMP),
        "raw",
        {tables.ERROR_RATES: "stream_error_rates"},
    ),
    "silences": (
        monitors.watch_silences,
        "raw",
        {tables.FEED_SILENCES: "stream_feed_silence"},
    ),
    "readmissions": (
        monitors.watch_readmissions,
        "valid",
        {tables.READMISSION_ALERTS: "stream_readmission_alerts"},
    ),
    "open_stays": (
        partial(monitors.watch_open_stays, clock=RUN_TIMESTAMP),
        "raw",
        {tables.OPEN_STAYS: "stream_open_stays"},
    ),
}


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Return a function that appends a DataFrame to a file source and runs a streaming job on it."""

    def append_and_run(job, df):
        input_dir = str(tmp_path / "inbox")
        df.write.parquet(input_dir, mode="append")
        await_streams(
            job(warehouse, spark.readStream.schema(df.schema).parquet(input_dir))
        )

    return append_and_run


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_despite_random_order_and_crash(
    spark, warehouse, odd_dir, feed, name
):
    job, source, outputs = JOBS[name]
    first_df, second_df, third_df = getattr(
        Snapshot(spark, odd_dir), source
    ).randomSplit([1.0] * 3, seed=5)
    feed(job, first_df)
    with crash_at(next(iter(outputs))):
        feed(job, second_df)
    feed(job, third_df)
    for table, query in outputs.items():
        assert_matches_sql(warehouse.read(table), expected_sql(query), odd_dir)


def test_micro_batches_write_incrementally(spark, tmp_path, odd_dir, monkeypatch):
    raw_df = Snapshot(spark, odd_dir).raw
    input_dir = str(tmp_path / "inbox")
    raw_df.repartition(20).write.parquet(input_dir)
    writes, overwrite = [], Warehouse._overwrite

    def overwrite_spy(*args):
        writes.append(result := overwrite(*args))
        return result

    monkeypatch.setattr(Warehouse, "_overwrite", overwrite_spy)
    warehouse = Warehouse(spark, str(tmp_path), "many_batches", ())
    files_before = list_scratch_files(spark)
    stream = (
        spark.readStream.schema(raw_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    await_streams(layers.curate_rows(warehouse, stream, RUN_TIMESTAMP))

    assert (
        len(writes) == 3 * 20
        and sum(row_count for row_count, _ in writes) <= 2.5 * raw_df.count()
    )
    assert list_scratch_files(spark) <= files_before
    for table, query in JOBS["curation"][2].items():
        assert_matches_sql(warehouse.read(table), expected_sql(query), odd_dir)


def test_late_discharge_reads_only_relevant_month_partitions(
    spark, warehouse, feed, monkeypatch
):
    def make_stay(month, day):
        overrides = {"admit_datetime": datetime(2024, month, day)}
        return make_valid_row(
            **overrides, discharge_datetime=datetime(2024, month, day, 12)
        )

    feed(
        monitors.watch_readmissions,
        make_valid_df(spark, *[make_stay(m, 1) for m in (1, 3, 6, 9)]),
    )
    read_dfs, read = [], warehouse.read
    monkeypatch.setattr(
        warehouse, "read", lambda *a: read_dfs.append(df := read(*a)) or df
    )
    feed(monitors.watch_readmissions, make_valid_df(spark, make_stay(5, 31)))

    month_partitions = {
        path.split("/")[-3] for df in read_dfs for path in df.inputFiles()
    }
    assert month_partitions == {"month_part=2024-05-01", "month_part=2024-06-01"}
    assert_same_rows(read(tables.READMISSION_ALERTS).select("gap_hours"), [(12,)])


def test_streaming_curation_accepts_batch_tables_but_publishing_rejects_them(
    spark, warehouse, feed
):
    existing_rows = [
        make_raw_row(),
        make_raw_row(mrn="M2", gender="X"),
        make_raw_row(mrn="M3", gender="X"),
    ]
    warehouse.replace(tables.RAW, make_raw_df(spark, *existing_rows))
    curate.curate(warehouse, RUN_TIMESTAMP, audit=False)
    publish.write_gold(warehouse)

    feed(
        layers.curate_rows,
        make_raw_df(spark, make_raw_row(mrn="M2", source_path="north/batch_2.txt")),
    )
    assert_same_rows(warehouse.read(tables.VALID).select("mrn"), [("M1",), ("M2",)])
    assert_same_rows(warehouse.read(tables.QUARANTINE).select("mrn"), [("M3",)])
    with pytest.raises(LayoutError):
        layers.publish_rows(warehouse, warehouse.read(tables.VALID))


def test_feed_silence_alert_opens_closes_and_is_retracted_by_late_row(
    spark, warehouse, feed
):
    def ingest_and_get_alerts(*arrivals):
        rows = [
            make_raw_row(tenant_id=tenant, ingest_ts=datetime(2024, 4, day))
            for tenant, day in arrivals
        ]
        feed(monitors.watch_silences, make_raw_df(spark, *rows))
        return warehouse.read(tables.FEED_SILENCES).drop("silent_since")

    assert_same_rows(
        ingest_and_get_alerts(("a", 1), ("b", 2), ("b", 9)), [("a", None, 192)]
    )
    assert_same_rows(
        ingest_and_get_alerts(("a", 10)), [("a", datetime(2024, 4, 10), 216)]
    )
    assert_same_rows(ingest_and_get_alerts(("a", 5)), [])


def test_streaming_ingestion_matches_batch_ingestion(spark, odd_dir):
    raw_df = streams.stream_bronze_ingest(spark, odd_dir)
    assert raw_df.where("ingest_ts IS NULL").isEmpty()
    assert_matches_sql(raw_df.drop("ingest_ts"), expected_sql("union_feeds"), odd_dir)


def test_loads_exactly_once_after_crash_between_append_and_ledger_write(
    warehouse, landing
):
    write_tenant_config(warehouse, "north")
    load_new_files(warehouse, landing)
    assert warehouse.read(tables.RAW).isEmpty()

    write_landing_file(landing, "north/a.txt", make_csv_line(), make_csv_line())
    write_landing_file(landing, "south/a.txt", make_csv_line())
    with crash_at(tables.LOADED_FILES):
        load_new_files(warehouse, landing)
    write_tenant_config(warehouse, "north", "south")
    load_new_files(warehouse, landing)

    expected = [("north/a.txt", 2), ("south/a.txt", 1)]
    assert_same_rows(
        warehouse.read(tables.RAW).groupBy("source_path").count(), expected
    )
    assert_same_rows(
        warehouse.read(tables.LOADED_FILES).drop("tenant_id", "ingest_ts"), expected
    )


def test_stream_skips_batch_loaded_files_and_ingests_backdated_files(
    warehouse, landing
):
    write_tenant_config(warehouse, "north")
    write_landing_file(landing, "north/loaded.txt", make_csv_line())
    load_new_files(warehouse, landing)
    await_streams(layers.ingest_files(warehouse, landing))
    for name in ("new", "backdated"):
        write_landing_file(landing, f"north/{name}.txt", make_csv_line())
    os.utime(f"{landing.root}/north/backdated.txt", (1, 1))
    await_streams(layers.ingest_files(warehouse, landing))
    expected = [(f"north/{name}.txt",) for name in ("loaded", "new", "backdated")]
    assert_same_rows(warehouse.read(tables.RAW).select("source_path"), expected)


def test_running_stream_ingests_files_without_blocking_monitors(
    spark, warehouse, landing, feed
):
    write_tenant_config(warehouse, "north")
    (query,) = layers.ingest_files(warehouse, landing, every="200 milliseconds")
    try:
        write_landing_file(landing, "north/a.txt", make_csv_line())
        with ThreadPoolExecutor() as pool:
            pool.submit(
                feed, monitors.watch_silences, make_raw_df(spark, make_raw_row())
            ).result(120)
        # Wait twice: the first call may return after a listing that began before the file existed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(tables.RAW).count() == 1


def test_stream_does_not_start_without_active_feed(warehouse, landing):
    write_tenant_config(warehouse)
    with pytest.raises(FeedError):
        layers.ingest_files(warehouse, landing)
