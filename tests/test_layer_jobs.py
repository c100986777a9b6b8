"""Tests for layer job reports, failure handling and crash recovery."""

from datetime import datetime

import pytest

from tests.builders import (
    write_tenant_config,
    list_data_files,
    write_landing_file,
    make_csv_line,
    make_raw_df,
    make_raw_row,
)
from tests.compare import assert_same_rows
from tests.harness import crash_at, list_scratch_files
from wardlake import tables
from wardlake.jobs import curate, ingest, refresh, tenants
from wardlake.jobs.load import load_new_files
from wardlake.operators.schema_check import SchemaError
from wardlake.queries import layers, steps
from wardlake.queries.snapshot import RUN_TIMESTAMP
from wardlake.sources.landing import FeedError
from wardlake.sources.layout import Partitioning
from wardlake.sources.warehouse import Warehouse

TABLES_ONLY = refresh.OPTIONAL_STAGES


def assert_matches_full_refresh(warehouse, landing, root, clock=RUN_TIMESTAMP):
    expected_warehouse = Warehouse(
        warehouse.spark, str(root), f"{warehouse.namespace}_fresh"
    )
    expected_warehouse.replace(
        tables.TENANT_CONFIG, warehouse.read(tables.TENANT_CONFIG)
    )
    refresh.refresh(expected_warehouse, landing, clock, skip=TABLES_ONLY)
    for table in tables.LAYER_TABLES:
        assert_same_rows(warehouse.read(table), expected_warehouse.read(table))


def test_ingest_reports_audit_findings_without_rejecting_rows(warehouse, landing):
    write_tenant_config(warehouse, "north", "idle")
    write_landing_file(
        landing,
        "north/a.txt",
        make_csv_line(),
        make_csv_line(source_file_tenant_id="south"),
    )
    write_landing_file(landing, "north/b.txt", make_csv_line(mrn="M2"))
    assert ingest.ingest(warehouse, landing, RUN_TIMESTAMP) == ingest.IngestReport(
        rows=3,
        findings={
            "audit.tenant_mismatches": 1,
            "audit.rows_per_file": 2,
            "audit.repeated_raw_keys": 1,
        },
    )


@pytest.mark.parametrize("load", [ingest.write_raw, load_new_files])
def test_load_compacts_small_files_and_restores_spark_conf(
    spark, warehouse, landing, load
):
    parallelism = spark.sparkContext.defaultParallelism
    write_tenant_config(warehouse, "north")
    for i in range(80 * parallelism):
        write_landing_file(landing, f"north/{i}.txt", make_csv_line())
    conf_before = spark.conf.getAll
    load(warehouse, landing, clock=RUN_TIMESTAMP)
    assert warehouse.read(tables.RAW).count() == 80 * parallelism
    assert len(list_data_files(warehouse, tables.RAW)) <= parallelism + 1
    assert spark.conf.getAll == conf_before


def test_ingest_fails_before_writing_without_feeds_or_in_strict_mode(
    warehouse, landing
):
    write_tenant_config(warehouse, "north")
    with pytest.raises(FeedError, match="does not exist"):
        ingest.ingest(warehouse, landing, RUN_TIMESTAMP)
    write_landing_file(landing, "north/a.txt", make_csv_line())
    write_landing_file(landing, "south/a.csv", make_csv_line())
    write_tenant_config(warehouse, ("north", "North", "north", "csv_admission", False))
    with pytest.raises(FeedError, match="no active"):
        ingest.ingest(warehouse, landing, RUN_TIMESTAMP)
    write_tenant_config(warehouse, "north", "south")
    with pytest.raises(FeedError, match=r"for south \(south\)$"):
        ingest.ingest(warehouse, landing, RUN_TIMESTAMP, strict=True)
    assert not warehouse.exists(tables.RAW)


def test_curate_reconciles_row_counts_and_validates_before_writing(spark, warehouse):
    rows = [
        make_raw_row(),
        make_raw_row(length_of_stay_days="3.5"),
        make_raw_row(admit_datetime="soon"),
    ]
    warehouse.replace(tables.RAW, make_raw_df(spark, *rows))
    scratch_before = list_scratch_files(spark)
    report = curate.curate(warehouse, RUN_TIMESTAMP)
    assert list_scratch_files(spark) <= scratch_before
    assert (report.read, report.removed, report.valid, report.quarantined) == (
        3,
        1,
        1,
        1,
    )
    assert list(report.findings.values()) == [0, 1, 1, 1]

    files_before = list_data_files(warehouse, tables.VALID)
    with pytest.raises(curate.StayLengthError):
        curate.curate(warehouse, RUN_TIMESTAMP, strict=True)
    warehouse.replace(tables.RAW, make_raw_df(spark, *rows).drop("gender"))
    with pytest.raises(SchemaError, match="gender"):
        curate.curate(warehouse, RUN_TIMESTAMP)
    assert list_data_files(warehouse, tables.VALID) == files_before


@pytest.mark.parametrize("query", [layers.silver_curate, steps.schema_contract])
@pytest.mark.parametrize("fault", ["missing", "int"])
def test_queries_validate_input_file_schema(spark, tmp_path, query, fault):
    raw_df = make_raw_df(spark, make_raw_row()).drop("mrn")
    invalid_df = raw_df if fault == "missing" else raw_df.selectExpr("*", "7 AS mrn")
    invalid_df.write.parquet(str(tmp_path / "admission_raw.parquet"))
    scratch_before = list_scratch_files(spark)
    with pytest.raises(SchemaError, match=f"mrn should be string but is {fault}"):
        query(spark, str(tmp_path))
    assert list_scratch_files(spark) <= scratch_before


def test_incremental_load_reads_only_new_files_in_bounded_batches(
    warehouse, landing, monkeypatch
):
    write_tenant_config(warehouse, "north")
    write_landing_file(landing, "north/old.txt", make_csv_line())
    assert load_new_files(warehouse, landing) == 1

    file_batches = []
    original_read = type(landing).read
    monkeypatch.setattr(
        type(landing),
        "read",
        lambda *args: file_batches.append(args[2]) or original_read(*args),
    )
    for i in range(9):
        write_landing_file(landing, f"north/[{i}] %41+.txt", make_csv_line())
    assert [load_new_files(warehouse, landing, files_per_load=5) for _ in range(2)] == [
        9,
        0,
    ]
    assert len(file_batches) == 2 and sum(map(len, file_batches)) == 9
    assert warehouse.read(tables.LOADED_FILES).count() == 10


def test_refresh_resumes_after_crash_at_each_write(warehouse, landing, tmp_path):
    clock = datetime(2024, 6, 1)
    write_tenant_config(warehouse, "north")
    write_landing_file(
        landing, "north/a.txt", make_csv_line(), make_csv_line(mrn="M2", gender="X")
    )
    refresh.refresh(warehouse, landing, clock, skip=TABLES_ONLY)
    gold_rows_before = warehouse.read(tables.ADMISSIONS).collect()
    future_admission = make_csv_line(
        admit_datetime="2024-06-02 00:00", discharge_datetime=None
    )
    write_landing_file(
        landing,
        "north/b.txt",
        make_csv_line(gender="X"),
        make_csv_line(mrn="M2"),
        future_admission,
    )

    with crash_at(tables.RAW):
        refresh.refresh(warehouse, landing, clock, skip=TABLES_ONLY)
    for stage in ("valid", "quarantine", "admissions"):
        with crash_at(refresh.TABLE_STAGES[stage]):
            refresh.resume(warehouse, landing, stop_after=stage)
        assert_same_rows(warehouse.read(tables.ADMISSIONS), gold_rows_before)
    raw_files = list_data_files(warehouse, tables.RAW)
    with crash_at(tables.METRICS):
        refresh.resume(warehouse, landing)

    assert list(refresh.resume(warehouse, landing).values()) == [5, 1, 2, 1, 3]
    assert list_data_files(warehouse, tables.RAW) == raw_files
    assert_matches_full_refresh(warehouse, landing, tmp_path, clock)


def test_only_changed_tenants_are_rebuilt(spark, landing, tmp_path, namespace):
    warehouse = Warehouse(spark, str(tmp_path), namespace, Partitioning)
    write_tenant_config(warehouse, "north", "south", "west")
    for tenant in ("north", "south", "west"):
        write_landing_file(
            landing,
            f"{tenant}/a.txt",
            make_csv_line(),
            make_csv_line(mrn="M2", gender="X"),
        )
    write_landing_file(landing, "south/blank.txt", "")
    refresh.refresh(warehouse, landing, RUN_TIMESTAMP, skip=TABLES_ONLY)

    def list_south_partition_files():
        data_files = (
            path
            for table in tables.LAYER_TABLES
            for path in list_data_files(warehouse, table)
        )
        return {path for path in data_files if "tenant_part=south" in path.parts}

    files_before = list_south_partition_files()
    write_landing_file(landing, "north/b.txt", make_csv_line(mrn="M2"))
    write_tenant_config(warehouse, "north", "south")
    with crash_at(tables.METRICS):
        tenants.refresh_changed(warehouse, landing, RUN_TIMESTAMP)

    assert tenants.refresh_changed(warehouse, landing, RUN_TIMESTAMP) == [
        "north",
        "west",
    ]
    assert tenants.refresh_changed(warehouse, landing, RUN_TIMESTAMP) == []
    assert len(files_before) == 5 and list_south_partition_files() == files_before
    assert_matches_full_refresh(warehouse, landing, tmp_path)


def test_offboard_clears_reports_and_fails_for_last_active_tenant(warehouse, landing):
    write_tenant_config(warehouse, "north", "south")
    write_landing_file(landing, "north/a.txt", make_csv_line())
    write_landing_file(landing, "south/a.txt", make_csv_line(), make_csv_line())
    refresh.refresh(warehouse, landing, RUN_TIMESTAMP)
    assert warehouse.read(tables.DUPLICATE_STAYS).count() == 1

    tenants.offboard(warehouse, landing, RUN_TIMESTAMP, "south")
    assert warehouse.read(tables.DUPLICATE_STAYS).isEmpty()
    with pytest.raises(FeedError):
        tenants.offboard(warehouse, landing, RUN_TIMESTAMP, "north")
    assert warehouse.read(tables.TENANT_CONFIG).where("active_flag").count() == 1
