"""Tests for the output and idempotency of the merge, recovery and export jobs."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import (
    list_data_files,
    make_raw_df,
    make_raw_row,
    make_valid_row,
    make_valid_df,
)
from tests.compare import assert_same_rows
from tests.harness import crash_at
from wardlake import tables
from wardlake.jobs import curate, export, merge, recover
from wardlake.plans import access, curation, publishing
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot
from wardlake.sources.layout import Partitioning
from wardlake.sources.warehouse import Warehouse

LATER = datetime(2024, 5, 1)


def test_interrupted_merge_completes_on_rerun(spark, tmp_path, namespace):
    warehouse = Warehouse(spark, str(tmp_path), namespace, Partitioning)
    target_rows = [make_valid_row(mrn=mrn) for mrn in ("corrected", "resent", "stale")]
    target_rows += [
        make_valid_row(mrn="spoiled", department="Oncology"),
        make_valid_row(tenant_id="south", mrn="other"),
    ]
    target_rows += [
        make_valid_row(
            mrn="older", admit_datetime=datetime(2024, 1, 1), length_of_stay_days=1
        )
    ]
    warehouse.replace(tables.VALID, make_valid_df(spark, *target_rows))
    merge.merge(warehouse, make_raw_df(spark), RUN_TIMESTAMP, "empty")
    batch_df = make_raw_df(
        spark,
        make_raw_row(mrn="corrected", ingest_ts=LATER, length_of_stay_days="9"),
        make_raw_row(mrn="resent", ingest_ts=LATER),
        make_raw_row(mrn="stale", length_of_stay_days="1"),
        make_raw_row(mrn="spoiled", ingest_ts=LATER, gender="X"),
        make_raw_row(mrn="new"),
        make_raw_row(mrn=None),
    )

    with crash_at(tables.METRICS):
        merge.merge(warehouse, batch_df, RUN_TIMESTAMP, "first")
    with pytest.raises(merge.UnfinishedMergeError):
        merge.merge(warehouse, batch_df, RUN_TIMESTAMP, "second")
    assert merge.merge(
        warehouse, batch_df, RUN_TIMESTAMP, "first"
    ) == merge.MergeReport(1, 2, 1, 1, 1)
    assert merge.merge(
        warehouse, batch_df, RUN_TIMESTAMP, "second"
    ) == merge.MergeReport(rejected=2, stale=4)

    valid_df = warehouse.read(tables.VALID)
    expected_stay_days = {
        "corrected": 9,
        "resent": 3,
        "stale": 3,
        "other": 3,
        "older": 1,
        "new": 3,
    }
    assert_same_rows(
        valid_df.select("mrn", "length_of_stay_days"), expected_stay_days.items()
    )
    assert_same_rows(
        warehouse.read(tables.QUARANTINE).select("mrn"), [("spoiled",), (None,)]
    )
    assert_same_rows(
        warehouse.read(tables.ADMISSIONS), publishing.build_admissions(valid_df)
    )
    assert_same_rows(
        warehouse.read(tables.METRICS), publishing.compute_metrics(valid_df)
    )
    assert_same_rows(
        warehouse.read(tables.CHANGE_FEED).select(
            "mrn", "change_type", "length_of_stay_days"
        ),
        [("corrected", "update", 9), ("spoiled", "delete", 3), ("new", "insert", 3)],
    )


def test_quarantine_replay_recovers_each_stay_once(spark, warehouse):
    # The invalid values are synthetic test data.
    repairable_row = make_raw_row(
        mrn="M2", admit_datetime=" 2024/03/05T10:00", gender="female"
    )
    unrepairable_row = make_raw_row(mrn="M3", gender="?")
    warehouse.replace(
        tables.RAW, make_raw_df(spark, make_raw_row(), repairable_row, unrepairable_row)
    )
    raw_files = list_data_files(warehouse, tables.RAW)
    curate.curate(warehouse, RUN_TIMESTAMP, audit=False)

    assert [
        recover.replay_quarantine(warehouse, RUN_TIMESTAMP).count() for _ in range(2)
    ] == [1, 0]
    assert_same_rows(warehouse.read(tables.VALID).select("mrn"), [("M1",), ("M2",)])
    assert_same_rows(warehouse.read(tables.QUARANTINE).select("mrn"), [("M3",)])
    assert list_data_files(warehouse, tables.RAW) == raw_files


def test_rollback_matches_curation_without_bad_files(spark, warehouse, odd_dir):
    raw_df = Snapshot(spark, odd_dir).raw
    warehouse.replace(tables.RAW, raw_df)
    curate.curate(warehouse, RUN_TIMESTAMP, audit=False)
    with crash_at(tables.QUARANTINE):
        recover.roll_back_bad_files(warehouse, RUN_TIMESTAMP)
    recover.roll_back_bad_files(warehouse, RUN_TIMESTAMP)

    withdrawn_df = warehouse.read(tables.WITHDRAWN_FILES)
    assert ("b/spoiled.txt", 40, 40) in map(tuple, withdrawn_df.collect())
    validated_df = curation.cleanse_and_validate(
        raw_df.join(withdrawn_df, "source_path", "left_anti"), RUN_TIMESTAMP
    )
    assert_same_rows(warehouse.read(tables.VALID), curation.valid_rows(validated_df))
    assert_same_rows(
        warehouse.read(tables.QUARANTINE), curation.quarantined_rows(validated_df)
    )


def test_export_preserves_values_and_overwrites_on_rerun(spark, warehouse, odd_dir):
    valid_df = Snapshot(spark, odd_dir).valid
    export_dir = export.get_export_folder(warehouse)
    warehouse.replace(tables.VALID, valid_df)
    export.export(warehouse)
    expected_df = access.redact_identifiers(publishing.build_admissions(valid_df))
    assert_same_rows(
        export.read_export(spark, export_dir, expected_df.schema), expected_df
    )

    warehouse.replace(
        tables.VALID, make_valid_df(spark, make_valid_row(department='Ear, "Nose"'))
    )
    assert export.export(warehouse) == 1
    (path,) = Path(export_dir.removeprefix("file:")).rglob("*.csv")
    (record,) = csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    assert path.parts[-3:-1] == ("tenant=north", "year=2024")
    assert list(record) == expected_df.columns
    assert (record["mrn"], record["department"]) == ("REDACTED", 'Ear, "Nose"')


def test_export_with_missing_rows_fails_without_writing_manifest(
    spark, warehouse, monkeypatch
):
    warehouse.replace(
        tables.VALID, make_valid_df(spark, make_valid_row(), make_valid_row(mrn="M2"))
    )
    original_read = export.read_export
    monkeypatch.setattr(
        export, "read_export", lambda *args: original_read(*args).limit(1)
    )
    with pytest.raises(export.ExportError):
        export.export(warehouse)
    assert not warehouse.exists(tables.EXPORT_MANIFEST)
