"""Tests for stay deduplication precedence and quarantine rules. All rows are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import make_raw_df, make_raw_row
from tests.compare import assert_same_rows
from wardlake.operators.schema_check import SchemaError, require_schema
from wardlake.plans import audit, curation
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot
from wardlake.schemas import VALID_SCHEMA

VALIDATION_CASES = [
    ({}, ""),
    ({"mrn": None}, "Missing or blank MRN"),
    ({"mrn": "  "}, "Missing or blank MRN"),
    ({"mrn": "\t"}, ""),
    ({"gender": None}, ""),
    ({"gender": " f "}, ""),
    ({"gender": " "}, "Invalid gender value"),
    ({"admit_datetime": "2024-03-05"}, "Unparseable or missing admit_datetime"),
    ({"date_of_birth": " 1980-03-05"}, "Unparseable date_of_birth"),
    ({"date_of_birth": "  "}, ""),
    ({"date_of_birth": "2024-03-05"}, ""),
    ({"date_of_birth": "2024-03-06"}, "date_of_birth is after admit_datetime"),
    (
        {"date_of_birth": "2025-01-02"},
        "Future date_of_birth; date_of_birth is after admit_datetime",
    ),
    ({"admit_datetime": "2025-01-01 00:00", "discharge_datetime": None}, ""),
    (
        {"admit_datetime": "2025-01-01 00:01", "discharge_datetime": None},
        "Future admit_datetime",
    ),
    ({"discharge_datetime": "05-03-2024 10:00"}, ""),
    (
        {"discharge_datetime": "05-03-2024 09:59"},
        "discharge_datetime is prior to admit_datetime",
    ),
    ({"discharge_datetime": "pending"}, ""),
    ({"length_of_stay_days": "-1", "source_file_tenant_id": "south"}, ""),
    ({"admit_diagnosis_code": " ", "discharge_diagnosis_code": "S72.001A"}, ""),
    (
        {"discharge_diagnosis_code": "I10.12345"},
        "Invalid discharge_diagnosis_code format (ICD-10)",
    ),
    (
        {"gender": "X", "admit_diagnosis_code": "I10."},
        "Invalid gender value; Invalid admit_diagnosis_code format (ICD-10)",
    ),
]

DEDUP_PRECEDENCE_CASES = [
    ({"source_path": "batch_9"}, {"source_path": "batch_10"}),
    ({"source_path": "a", "ingest_ts": datetime(2024, 5, 1)}, {"source_path": "b"}),
    ({"source_path": "b", "gender": "X"}, {"source_path": "a"}),
    ({"source_path": "z", "admit_datetime": "05-03-2024 10:00", "mrn": " M1 "}, {}),
    ({"source_path": "z", "admit_datetime": "soon"}, {"admit_datetime": "later"}),
    ({"department": "Z"}, {"department": None}),
    ({"department": "Z"}, {"department": "a"}),
    ({"length_of_stay_days": "9"}, {"length_of_stay_days": "10"}),
]


@pytest.mark.parametrize(("changes", "error"), VALIDATION_CASES)
def test_validation_status_and_error(spark, changes, error):
    row = curation.validate(
        curation.cleanse(make_raw_df(spark, make_raw_row(**changes))), RUN_TIMESTAMP
    ).first()
    assert (row.validation_status, row.validation_error) == (
        "INVALID" if error else "VALID",
        error,
    )


def test_validation_uses_ingest_time_without_run_timestamp(spark):
    raw_df = make_raw_df(
        spark, make_raw_row(), make_raw_row(ingest_ts=datetime(2024, 3, 1))
    )
    errors_df = curation.validate(curation.cleanse(raw_df), None).select(
        "validation_error"
    )
    assert_same_rows(errors_df, [("",), ("Future admit_datetime",)])


@pytest.mark.parametrize(("winner", "loser"), DEDUP_PRECEDENCE_CASES)
def test_deduplication_precedence(spark, winner, loser):
    raw_df = make_raw_df(
        spark, make_raw_row(**loser), make_raw_row(**winner), make_raw_row(**loser)
    )
    expected_df = curation.cleanse(make_raw_df(spark, make_raw_row(**winner)))
    assert_same_rows(curation.deduplicate(curation.cleanse(raw_df)), expected_df)


def test_incremental_deduplication_matches_full_deduplication(spark, odd_dir):
    cleansed_df = curation.cleanse(Snapshot(spark, odd_dir).raw)
    first_df, second_df = cleansed_df.randomSplit([0.5, 0.5], seed=1)
    combined_df = (
        curation.deduplicate(second_df).union(first_df).union(first_df).repartition(5)
    )
    assert_same_rows(
        curation.deduplicate(combined_df), curation.deduplicate(cleansed_df)
    )


def test_schema_check_reports_all_mismatches_and_allows_extra_columns(spark):
    cleansed_df = curation.cleanse(make_raw_df(spark, make_raw_row()))
    require_schema(
        cleansed_df.withColumn("ingest_ts", F.current_timestamp()), VALID_SCHEMA
    )
    mismatched_df = cleansed_df.drop("mrn").withColumn(
        "length_of_stay_days", F.lit(1.5)
    )
    with pytest.raises(
        SchemaError, match="mrn .* missing; length_of_stay_days .* other"
    ):
        require_schema(mismatched_df, VALID_SCHEMA)
    assert_same_rows(
        audit.build_schema_report(mismatched_df).where("status <> 'ok'"),
        [
            ("mrn", "string", None, "missing", 0),
            ("length_of_stay_days", "int", "other", "wrong_type", 0),
        ],
    )
