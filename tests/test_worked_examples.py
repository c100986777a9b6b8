"""Query tests on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tests.builders import make_raw_row, make_valid_row, write_snapshot
from tests.compare import assert_same_rows
from wardlake.queries import analytics, audits, governance, maintenance

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_snapshot(tmp_path, **tables))


def make_timestamp(day, hour=0, month=3):
    return datetime(2024, month, day, hour)


def make_stay(mrn, admit, discharge, **overrides):
    return make_valid_row(
        mrn=mrn, admit_datetime=admit, discharge_datetime=discharge, **overrides
    )


def test_daily_census_includes_midnight_admit_and_excludes_midnight_discharge(run):
    stays = [
        make_stay("A", make_timestamp(1), make_timestamp(3)),
        make_stay("B", make_timestamp(1, 23), make_timestamp(2, 1)),
        make_stay("open", make_timestamp(1), None),
    ]
    stays += [
        make_stay("day case", make_timestamp(1, 8), make_timestamp(1, 20)),
        make_stay("C", make_timestamp(2), make_timestamp(2, 5), department=None),
    ]
    census = run(analytics.daily_census, admission_valid=stays).drop("tenant_id")
    march_2 = date(2024, 3, 2)
    expected = [
        ("Cardiology", MARCH, 1),
        ("Cardiology", march_2, 2),
        (None, march_2, 1),
    ]
    assert_same_rows(census, expected)


def test_peak_occupancy_treats_adjacent_stays_as_disjoint_and_carries_over_months(run):
    stays = [
        make_stay("A", make_timestamp(1), make_timestamp(5)),
        make_stay("B", make_timestamp(5), make_timestamp(9)),
        make_stay("C", make_timestamp(7), make_timestamp(2, month=4)),
    ]
    peaks = run(analytics.peak_occupancy, admission_valid=stays)
    assert_same_rows(
        peaks,
        [
            ("north", MARCH, 2, make_timestamp(7)),
            ("north", APRIL, 1, make_timestamp(1, month=4)),
        ],
    )


def test_transfer_matches_earliest_admission_at_another_tenant_within_24_hours(run):
    stays = [
        make_stay("A", make_timestamp(1), make_timestamp(2)),
        make_stay("A", make_timestamp(2, 1), None),
        make_stay(
            "B",
            make_timestamp(2, 6),
            make_timestamp(9),
            tenant_id="south",
            patient_first_name="ADA",
        ),
        make_stay("C", make_timestamp(2, 6), make_timestamp(20), tenant_id="west"),
        make_stay("A", make_timestamp(10), make_timestamp(11)),
        make_stay("B", make_timestamp(11), None, tenant_id="south"),
        make_stay("A", make_timestamp(21, 1), None),
    ]
    transfers = run(analytics.hospital_transfers, admission_valid=stays)
    assert_same_rows(
        transfers, [("north", "south", 2, 3.0), ("south", "north", 1, 24.0)]
    )


def test_nested_stay_does_not_end_care_episode(run):
    stays = [
        make_stay("A", make_timestamp(1), make_timestamp(10), department=None),
        make_stay("A", make_timestamp(2), make_timestamp(3)),
        make_stay("A", make_timestamp(10), make_timestamp(12), department="Oncology"),
        make_stay("A", make_timestamp(12, 1), make_timestamp(5)),
    ]
    episodes = run(analytics.care_episodes, admission_valid=stays).drop(
        "tenant_id", "mrn"
    )
    single_stay_episode = (
        make_timestamp(12, 1),
        make_timestamp(12, 1),
        1,
        "Cardiology",
        "Cardiology",
    )
    assert_same_rows(
        episodes,
        [
            (make_timestamp(1), make_timestamp(12), 3, None, "Oncology"),
            single_stay_episode,
        ],
    )


def test_late_loads_from_the_11th_restate_previous_month(run):
    on_time = make_timestamp(10, 23, month=4)
    late = make_timestamp(11, month=4)
    rows = [
        make_raw_row(mrn=mrn, ingest_ts=on_time)
        for mrn in ("resent", "revised", "withdrawn")
    ]
    rows += [
        make_raw_row(mrn=mrn, ingest_ts=late)
        for mrn in ("resent", "added", "added too")
    ]
    rows += [make_raw_row(mrn="revised", ingest_ts=late, length_of_stay_days=None)]
    rows += [make_raw_row(mrn="withdrawn", ingest_ts=late, gender="X")]
    restated = run(maintenance.metrics_restatement, admission_raw=rows)
    assert_same_rows(restated, [("north", MARCH, 3, 4, 2, 1, 1)])


def test_small_cell_pooling_adds_smallest_remaining_group_to_undersized_pool(run):
    groups = [("Rare", 2, 10), ("B", 11, 1), ("A", 11, 2), ("Large", 12, 3)]
    stays = [
        make_valid_row(mrn=f"{name}{n}", department=name, length_of_stay_days=days)
        for name, size, days in groups
        for n in range(size)
    ]
    stays += [make_valid_row(tenant_id="tiny", mrn=str(n)) for n in range(10)]
    metrics = run(governance.metrics_small_cell_pooling, admission_valid=stays)
    assert_same_rows(
        metrics.where("metric_type = 'by_department'").drop("metric_type", "tenant_id"),
        [(True, None, 13, 3.23), (False, "B", 11, 1.0), (False, "Large", 12, 3.0)],
    )


def test_category_drift_compares_only_consecutive_quarters(run):
    quarters = {1: ["A", "A", "A", None], 4: ["A", "a"], 10: ["B"]}
    stays = [
        make_stay(str(n), make_timestamp(1, month=month), None, department=name)
        for month, names in quarters.items()
        for n, name in enumerate(names)
    ]
    drift = run(analytics.category_drift, admission_valid=stays).drop("tenant_id")
    unchanged = [
        (name, APRIL, 2, 4, 0.0, 0, 0)
        for name in ("admit_type", "discharge_disposition")
    ]
    assert_same_rows(drift, [("department", APRIL, 2, 4, 0.5, 1, 1), *unchanged])


def test_quality_scorecard_groups_rows_by_ingestion_month(run):
    rows = [
        make_raw_row(ingest_ts=make_timestamp(20)),
        make_raw_row(),
        make_raw_row(mrn=None, source_path="north/b.txt"),
    ]
    rows += [make_raw_row(mrn="M2", gender="X"), make_raw_row(mrn="M3")]
    scorecard = run(audits.tenant_quality_scorecard, admission_raw=rows).drop(
        "tenant_id"
    )
    april = (APRIL, 2, 4, 0, 2, 2, 0.5, "Invalid gender value")
    assert_same_rows(scorecard, [(MARCH, 1, 1, 1, 0, 0, None, None), april])


def test_file_is_misrouted_when_most_rows_reference_another_known_tenant(run):
    files = {
        "most": [" south", "SOUTH", "north"],
        "half": ["south", None],
        "unknown": ["east"],
    }
    rows = [
        make_raw_row(source_path=path, source_file_tenant_id=tenant_id, mrn=str(n))
        for path, tenant_ids in files.items()
        for n, tenant_id in enumerate(tenant_ids)
    ]
    rows += [
        make_raw_row(tenant_id="south", source_file_tenant_id="south", mrn="0")
    ] * 2
    config = [("south", None, "south", "csv_admission", False)] * 2
    misrouted = run(audits.misfiled_files, admission_raw=rows, tenant_config=config)
    assert_same_rows(misrouted, [("NORTH", "most", "SOUTH", 3, 2, 1)])
