"""Test landing folders, warehouse tables and scratch space."""

import re
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    list_data_files,
    write_landing_file,
    make_csv_line,
    make_valid_row,
    make_valid_df,
)
from tests.compare import assert_same_rows
from tests.harness import crash_at, get_physical_plan, list_scratch_files
from wardlake import tables
from wardlake.jobs.compact import compact
from wardlake.schemas import LANDING_LINES_SCHEMA, STAY_KEY
from wardlake.session import run_concurrently
from wardlake.sources import scratch
from wardlake.sources.archive import RestoredLandingArea
from wardlake.sources.frames import collect_bounded, create_local_dataframe
from wardlake.sources.journal import RunJournal
from wardlake.sources.landing import Feed
from wardlake.sources.layout import LayoutError, Partitioning
from wardlake.sources.warehouse import MissingTableError, Warehouse

MARCH = datetime(2024, 3, 5)
APRIL = datetime(2024, 4, 5)


@pytest.fixture
def warehouse(spark, tmp_path, namespace):
    """Return an unpartitioned warehouse whose tables accept any schema."""
    return Warehouse(spark, str(tmp_path / "lake"), namespace, ())


@pytest.fixture
def partitioned(spark, tmp_path, namespace):
    return Warehouse(spark, str(tmp_path / "lake"), namespace, Partitioning)


def test_reads_only_visible_top_level_txt_files(landing):
    for name in [
        "a (1) +%.txt",
        "b.TXT",
        "c.csv",
        "_d=1.txt",
        ".e.txt",
        "old/f.txt",
        "k=v/g.txt",
    ]:
        write_landing_file(landing, f"north/{name}", make_csv_line())
    df = landing.read([Feed("id", "Name", "north"), Feed("idle", None, "missing")])
    assert_same_rows(
        df.select("tenant_id", "source_path"), [("id", "north/a (1) +%.txt")]
    )


def test_pads_or_truncates_records_without_changing_values(landing):
    write_landing_file(
        landing,
        "north/a.txt",
        'x, 1 ,"A, \\"B\\"",""',
        "",
        "  ",
        make_csv_line() + ",extra",
    )
    df = landing.read([Feed("north", None, "north")])
    result = df.select(
        "mrn", "patient_first_name", "patient_last_name", "length_of_stay_days"
    )
    assert_same_rows(
        result, [(" 1 ", 'A, "B"', None, None), ("M1", "Ada", "Testwood", "3")]
    )


def test_absolute_folder_keeps_full_source_path(landing):
    write_landing_file(landing, "far/a.txt", make_csv_line())
    folder = f"file://{landing.root}/far"
    assert (
        landing.read([Feed("far", None, folder)]).first().source_path
        == f"{folder}/a.txt"
    )


def test_restore_splits_long_files_and_prevents_path_traversal(spark, tmp_path):
    landing = RestoredLandingArea(spark, str(tmp_path / "root"), piece_lines=2)
    archived_lines = [
        ("../in/a.txt", n, make_csv_line(mrn=f"M{n}"), MARCH) for n in range(1, 6)
    ]
    landing.restore(create_local_dataframe(spark, archived_lines, LANDING_LINES_SCHEMA))

    files = list(tmp_path.rglob("*.txt"))
    assert len(files) == 3 and all(tmp_path / "root" in path.parents for path in files)
    df = landing.read([Feed("north", None, "../in")]).select("source_path", "mrn")
    assert_same_rows(df, [("../in/a.txt", f"M{n}") for n in range(1, 6)])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replace_overwrites_rows_and_schema(spark, tmp_path, namespace, file_format):
    warehouse = Warehouse(spark, str(tmp_path / "a lake"), namespace, (), file_format)
    warehouse.replace(tables.VALID, spark.range(3))
    assert warehouse.replace(tables.VALID, make_valid_df(spark, make_valid_row())) == 1
    assert_same_rows(
        spark.table(warehouse.name(tables.VALID)),
        make_valid_df(spark, make_valid_row()),
    )
    assert_same_rows(
        warehouse.read(tables.VALID), make_valid_df(spark, make_valid_row())
    )
    assert warehouse.replace(tables.VALID, make_valid_df(spark)) == 0
    assert spark.table(warehouse.name(tables.VALID)).isEmpty()


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.replace(tables.VALID, spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        failing_expr = F.when(
            F.col("id") == 99, F.raise_error("made-up failure")
        ).otherwise(1)
        warehouse.replace(
            tables.VALID, spark.range(100).select(failing_expr.alias("id"))
        )
    assert_same_rows(warehouse.read(tables.VALID), spark.range(3))


def assert_valid_table_matches(warehouse, *stays):
    expected = make_valid_df(warehouse.spark, *stays)
    assert_same_rows(warehouse.read(tables.VALID), expected)
    assert_same_rows(warehouse.spark.table(warehouse.name(tables.VALID)), expected)


def test_upsert_keeps_base_files_and_compaction_rewrites_only_affected_partitions(
    spark, partitioned
):
    untouched = make_valid_row(tenant_id="south", admit_datetime=MARCH)
    retained = make_valid_row(mrn="M2", admit_datetime=None)
    updated = make_valid_row(mrn=None, admit_datetime=None)
    deleted = make_valid_row(admit_datetime=APRIL)
    partitioned.replace(
        tables.VALID, make_valid_df(spark, untouched, retained, updated, deleted)
    )
    files_before = list_data_files(partitioned, tables.VALID)

    deletes_df = make_valid_df(spark, deleted, updated)
    for department in ("Oncology", "Urology"):
        correction = updated | {"department": department}
        partitioned.upsert(
            tables.VALID, make_valid_df(spark, correction), STAY_KEY, delete=deletes_df
        )
        assert_valid_table_matches(partitioned, untouched, retained, correction)
    assert list_data_files(partitioned, tables.VALID) == files_before

    assert [compact(partitioned) for _ in range(2)] == [[str(tables.VALID)], []]
    assert_valid_table_matches(partitioned, untouched, retained, correction)
    (unchanged_file,) = files_before & list_data_files(partitioned, tables.VALID)
    assert "tenant_part=south" in unchanged_file.parts
    for purpose in ("revisions", "pending"):
        assert not list_data_files(partitioned, tables.VALID.beside(purpose))


def test_recovers_from_interrupted_compaction(spark, partitioned):
    stays = [make_valid_row(mrn=f"M{i}") for i in range(3)]
    partitioned.replace(tables.VALID, make_valid_df(spark, stays[0]))
    partitioned.upsert(tables.VALID, make_valid_df(spark, stays[1]), STAY_KEY)
    with crash_at(tables.VALID):
        partitioned.compact(tables.VALID)

    # Simulate a crash mid-swap: the old rows are deleted but the new ones are not yet in place.
    (data_file,) = list_data_files(partitioned, tables.VALID)
    make_valid_df(spark).write.parquet(str(data_file.parent), "overwrite")

    partitioned.upsert(tables.VALID, make_valid_df(spark, stays[2]), STAY_KEY)
    assert_valid_table_matches(partitioned, *stays)


def test_tenant_id_filter_prunes_partitions(spark, tmp_path, namespace):
    warehouse = Warehouse(spark, str(tmp_path), namespace)
    stays = [
        make_valid_row(tenant_id=tenant)
        for tenant in ("north", "North", "007", " Ü/1 ", "", "~", None)
    ]
    warehouse.replace(tables.VALID, make_valid_df(spark, *stays))
    for _ in range(2):
        assert_valid_table_matches(warehouse, *stays)
        for df in (
            warehouse.read(tables.VALID),
            spark.table(warehouse.name(tables.VALID)),
        ):
            filtered_df = df.where("tenant_id = 'north'")
            assert re.search(
                r"PartitionFilters: \[[^\]]*tenant_part", get_physical_plan(filtered_df)
            )
            assert filtered_df.count() == 1
        warehouse.upsert(tables.VALID, make_valid_df(spark, stays[0]), STAY_KEY)


def test_layout_change_requires_full_overwrite(spark, warehouse, partitioned):
    warehouse.replace(tables.VALID, make_valid_df(spark, make_valid_row()))
    new_df = make_valid_df(spark, make_valid_row(mrn="M2"))
    with pytest.raises(LayoutError):
        partitioned.upsert(tables.VALID, new_df, STAY_KEY)
    with pytest.raises(LayoutError):
        warehouse.write_batch(tables.VALID, new_df, 0)
    partitioned.replace(tables.VALID, new_df)
    assert_same_rows(partitioned.read(tables.VALID), new_df)


def test_reopened_warehouse_reads_empty_table(spark, tmp_path, partitioned):
    with pytest.raises(MissingTableError):
        partitioned.read(tables.VALID)
    partitioned.replace(tables.VALID, make_valid_df(spark))
    reopened = Warehouse(spark, str(tmp_path / "lake"), partitioned.namespace)
    assert reopened.read(tables.VALID).schema == make_valid_df(spark).schema


def test_write_batch_overwrites_same_batch_id(spark, warehouse):
    for batch_id, row_count in [(1, 2), (10, 3), (1, 4)]:
        warehouse.write_batch(tables.RAW, spark.range(row_count), batch_id)
    assert spark.table(warehouse.name(tables.RAW)).count() == 7
    assert warehouse.read_batch(tables.RAW, 1).count() == 4


def test_upsert_does_not_modify_attached_files(spark, tmp_path, warehouse):
    path = str(tmp_path / "foreign")
    spark.range(2).write.parquet(path)
    warehouse.attach(tables.VALID, path, spark.range(2).schema)
    warehouse.upsert(tables.VALID, spark.range(1, 4), ["id"])
    assert_same_rows(warehouse.read(tables.VALID), spark.range(4))
    assert_same_rows(spark.read.parquet(path), spark.range(2))


def test_replace_does_not_drop_managed_table_with_same_name(spark, warehouse):
    warehouse.create_layer(tables.VALID.layer)
    spark.range(2).write.saveAsTable(warehouse.name(tables.VALID))
    with pytest.raises(ValueError, match="belongs to the catalog"):
        warehouse.replace(tables.VALID, spark.range(5))
    assert spark.table(warehouse.name(tables.VALID)).count() == 2


def test_rejects_path_traversal_in_namespace(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "../other")


def test_journal_rejects_duplicate_step(warehouse):
    journal = RunJournal(warehouse, "job")
    journal.record("run", "step", rows=1)
    with pytest.raises(FileExistsError):
        journal.record("run", "step", rows=2)
    assert journal.facts("run", "step") == {"rows": 1}


def test_runs_are_numbered_sequentially(warehouse):
    journal = RunJournal(warehouse, "job")
    assert journal.latest_run("step") is None
    for run_number in range(1, 10):
        journal.record(journal.next_run("step"), "step")
        assert int(journal.latest_run("step")) == run_number


def test_scratch_scope_cleans_up_all_but_promoted_result(spark):
    files_before = list_scratch_files(spark)
    with scratch.scope():
        with scratch.scope():
            (df,) = run_concurrently(
                spark, [lambda: scratch.materialize(spark.range(3))]
            )
            result = scratch.promote_to_parent_scope(scratch.store(scratch.store(df)))
        assert {
            path.as_uri() for path in list_scratch_files(spark) - files_before
        } == set(result.inputFiles())
        assert result.count() == 3
    assert list_scratch_files(spark) <= files_before


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    folder = Path(scratch.create_scratch_folder(spark, "test").removeprefix("file:"))
    assert Path(spark.conf.get(scratch.CHECKPOINT_SETTING)) in folder.parents


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 feeds"):
        collect_bounded(spark.range(3), 2, "feeds")
