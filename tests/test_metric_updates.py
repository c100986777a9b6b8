"""Tests for partition pruning and pre-join aggregation when updating metrics after a merge."""

from datetime import datetime

from tests.builders import make_raw_df, make_raw_row, make_valid_row, make_valid_df
from tests.compare import assert_same_rows
from wardlake import tables
from wardlake.jobs import merge, publish
from wardlake.operators.joins import join_lookup
from wardlake.plans import publishing
from wardlake.queries.snapshot import RUN_TIMESTAMP
from wardlake.sources.layout import Partitioning
from wardlake.sources.warehouse import Warehouse


def test_stays_are_aggregated_before_joining_changed_groups(
    spark, warehouse, monkeypatch
):
    stays = [
        make_valid_row(mrn=f"S{n}", department="Urology" if n % 2 else None)
        for n in range(50)
    ]
    warehouse.replace(tables.VALID, make_valid_df(spark, *stays))
    publish.write_metrics(warehouse)
    publish.write_monthly_totals(warehouse)
    merge.merge(
        warehouse,
        make_raw_df(spark, make_raw_row(department=None)),
        RUN_TIMESTAMP,
        "one",
        publish=False,
    )
    join_input_counts = []

    def spy_join_lookup(df, *args):
        join_input_counts.append(df.count())
        return join_lookup(df, *args)

    monkeypatch.setattr(merge, "join_lookup", spy_join_lookup)
    merge.update_metrics(warehouse, warehouse.read_batch(tables.MERGE_LOG, "one"))
    assert join_input_counts == [len(publishing.BREAKDOWNS)]
    expected_df = publishing.compute_metrics(warehouse.read(tables.VALID))
    assert_same_rows(warehouse.read(tables.METRICS), expected_df)


def test_only_partitions_with_changed_groups_are_recomputed(
    spark, tmp_path, namespace, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), namespace, Partitioning)
    older_row = make_valid_row(mrn="older", admit_datetime=datetime(2024, 1, 1))
    warehouse.replace(
        tables.VALID,
        make_valid_df(
            spark,
            make_valid_row(),
            make_valid_row(),
            make_valid_row(mrn=None),
            older_row,
        ),
    )
    publish.write_metrics(warehouse)
    publish.write_monthly_totals(warehouse)
    # The invalid values are synthetic test data.
    batch_df = make_raw_df(
        spark,
        make_raw_row(gender="X", ingest_ts=datetime(2024, 5, 1)),
        make_raw_row(
            tenant_id="S", tenant_name=None, department="", length_of_stay_days=None
        ),
        make_raw_row(mrn="rejected", gender="X", admit_datetime="2024-01-05 10:00"),
        make_raw_row(mrn="undated", admit_datetime=None),
    )
    merge.merge(warehouse, batch_df, RUN_TIMESTAMP, "one", publish=False)
    read_scopes, original_read = {}, warehouse.read

    def spy_read(table, scope=None):
        read_scopes[table] = scope
        return original_read(table, scope)

    monkeypatch.setattr(warehouse, "read", spy_read)
    merge.update_metrics(warehouse, warehouse.read_batch(tables.MERGE_LOG, "one"))
    assert_same_rows(
        original_read(tables.METRICS),
        publishing.compute_metrics(original_read(tables.VALID)),
    )
    changed_partitions = [
        f"tenant_part={tenant}/month_part=2024-03-01" for tenant in ("north", "~53")
    ]
    assert sorted(read_scopes[tables.VALID]) == changed_partitions
