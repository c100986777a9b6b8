"""Tests that merge and explain_merge avoid redundant reads and handle null and duplicate keys."""

from datetime import datetime

import pyarrow.parquet as pq

from tests.builders import (
    list_data_files,
    make_raw_df,
    make_raw_row,
    make_valid_row,
    make_valid_df,
)
from tests.compare import assert_same_rows
from wardlake import tables
from wardlake.jobs import merge
from wardlake.plans import changes, curation
from wardlake.queries.snapshot import RUN_TIMESTAMP
from wardlake.sources.journal import RunJournal

LATER = datetime(2024, 5, 1)


def fail_on_read(df):
    return df.checkpoint().where("assert_true(mrn = 'nobody', 'read again') IS NULL")


def test_merge_log_is_sorted_and_counted_on_write(spark, warehouse, monkeypatch):
    # The invalid gender codes are synthetic test data.
    batch_df = make_raw_df(
        spark, *[make_raw_row(mrn=f"M{n}", gender="FX"[n % 2]) for n in range(40)]
    )
    expected_report = merge.MergeReport(inserted=20, rejected=20)
    assert (
        merge.merge(warehouse, batch_df, RUN_TIMESTAMP, "first", publish=False)
        == expected_report
    )
    (path,) = list_data_files(warehouse, tables.MERGE_LOG)
    actions = pq.ParquetFile(path).read()["merge_action"].to_pylist()
    assert actions == ["inserted"] * 20 + ["rejected"] * 20

    log_df = fail_on_read(warehouse.read_batch(tables.MERGE_LOG, "first"))
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "read_batch", lambda *_: log_df)
        assert (
            merge.merge(warehouse, batch_df, RUN_TIMESTAMP, "first", publish=False)
            == expected_report
        )
    monkeypatch.setattr(RunJournal, "facts", lambda *_: {})
    assert (
        merge.merge(warehouse, batch_df, RUN_TIMESTAMP, "first", publish=False)
        == expected_report
    )


def test_explain_merge_reads_merged_table_lazily(spark):
    target_df = make_valid_df(spark, make_valid_row())
    log_df = changes.build_merge_log(
        target_df,
        curation.cleanse_and_validate(
            make_raw_df(spark, make_raw_row(mrn="new")), RUN_TIMESTAMP
        ),
    )
    merged_df = fail_on_read(target_df.union(changes.get_accepted_rows(log_df)))
    assert changes.explain_merge(merged_df, log_df, target_df).columns == [
        *target_df.columns,
        "merge_action",
    ]


def test_explain_merge_assigns_logged_actions_with_null_and_duplicate_keys(
    spark, warehouse
):
    mrns = [None, None, "twice", "twice", "corrected", "corrected", "stale", "spoiled"]
    stays = [make_valid_row(mrn=mrn) for mrn in mrns] + [
        make_valid_row(mrn="unfiled", source_path=None)
    ]
    target_df = make_valid_df(
        spark, *stays, make_valid_row(mrn="apart", source_path="north/batch_0.txt")
    )
    # The invalid values are synthetic test data.
    batch_df = make_raw_df(
        spark,
        *[make_raw_row(mrn=mrn) for mrn in ("new", "new", "stale", "")],
        make_raw_row(mrn=None, admit_datetime=None),
        make_raw_row(mrn="new unfiled", source_path=None),
        make_raw_row(mrn="corrected", ingest_ts=LATER),
        make_raw_row(mrn="spoiled", ingest_ts=LATER, gender="X"),
    )
    warehouse.replace(tables.VALID, target_df)
    merge.merge(warehouse, batch_df, RUN_TIMESTAMP, "first", publish=False)

    log_df = warehouse.read_batch(tables.MERGE_LOG, "first")
    explained_df = changes.explain_merge(
        warehouse.read(tables.VALID), log_df, target_df
    )
    unchanged_mrns = [None, None, "twice", "twice", "stale", "unfiled", "apart"]
    expected = [(mrn, "kept") for mrn in unchanged_mrns] + [
        ("corrected", "updated")
    ] * 2
    expected += [("new", "inserted"), ("new unfiled", "inserted")]
    assert_same_rows(explained_df.select("mrn", "merge_action"), expected)
