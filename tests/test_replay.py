"""Test which rows a quarantine replay reprocesses and that skipping the rest is safe."""

from datetime import datetime

import pytest

from tests.builders import make_raw_df, make_raw_row
from tests.compare import assert_same_rows
from wardlake import tables
from wardlake.jobs import curate, recover
from wardlake.operators import sieve
from wardlake.plans import curation, recovery
from wardlake.queries.snapshot import RUN_TIMESTAMP

LATER = datetime(2024, 5, 1)


def test_replay_skips_deduplication_of_existing_valid_stays(
    spark, warehouse, monkeypatch
):
    # The validation errors are synthetic.
    invalid_rows = [
        make_raw_row(mrn="mended", gender="female"),
        make_raw_row(mrn="hopeless", gender="?"),
    ]
    valid_rows = [make_raw_row(mrn=f"M{i}") for i in range(100)]
    warehouse.replace(tables.RAW, make_raw_df(spark, *invalid_rows, *valid_rows))
    curate.curate(warehouse, RUN_TIMESTAMP, audit=False)
    input_counts = []
    deduplicate = curation.deduplicate

    def deduplicate_spy(df):
        input_counts.append(df.count())
        return deduplicate(df)

    monkeypatch.setattr(curation, "deduplicate", deduplicate_spy)
    assert_same_rows(
        recover.replay_quarantine(warehouse, RUN_TIMESTAMP).select("mrn"), [("mended",)]
    )
    assert input_counts == [len(invalid_rows)]


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_replay_matches_full_reprocessing(spark, warehouse, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    # The validation errors are synthetic.
    bad_date_fields = {"admit_datetime": "2024/03/05 10:00", "ingest_ts": LATER}
    rows = [
        make_raw_row(mrn=mrn) for mrn in (None, None, "", "resent", "spoiled", "hidden")
    ]
    rows += [
        make_raw_row(mrn=mrn, **bad_date_fields)
        for mrn in ("resent", " twice", "twice ", None)
    ]
    rows += [
        make_raw_row(mrn="spoiled", gender="?", **bad_date_fields),
        make_raw_row(admit_datetime=None),
    ]
    rows += [make_raw_row(mrn="hidden", gender="?", ingest_ts=LATER)]
    rows += [
        make_raw_row(mrn="corrected", gender="?"),
        make_raw_row(mrn="corrected", ingest_ts=LATER),
    ]
    rows += [make_raw_row(mrn=f"S{i}") for i in range(100)]
    warehouse.replace(tables.RAW, make_raw_df(spark, *rows))
    curate.curate(warehouse, RUN_TIMESTAMP, audit=False)
    existing_rows = warehouse.read(tables.VALID).collect()
    raw_df = make_raw_df(spark, *rows, make_raw_row(mrn="late"))
    warehouse.replace(tables.RAW, raw_df)

    recovered_rows = recover.replay_quarantine(warehouse, RUN_TIMESTAMP).collect()
    validated_df = curation.cleanse_and_validate(recovery.repair(raw_df), RUN_TIMESTAMP)
    assert_same_rows(
        recovered_rows,
        curation.valid_rows(validated_df).where("mrn IN ('twice', 'late')"),
    )
    assert_same_rows(warehouse.read(tables.VALID), existing_rows + recovered_rows)
    assert_same_rows(
        warehouse.read(tables.QUARANTINE), curation.quarantined_rows(validated_df)
    )
