"""Test the cost of merging a raw micro-batch into the stored deduplicated records."""

from tests.builders import make_raw_df, make_raw_row
from tests.compare import assert_same_rows
from wardlake import tables
from wardlake.plans import curation
from wardlake.streaming import layers


def test_second_deduplication_pass_covers_only_existing_stays(
    spark, warehouse, monkeypatch
):
    first_batch = [
        make_raw_row(mrn=mrn) for mrn in ("corrected", "resent", "stale", None)
    ]
    second_batch = [
        make_raw_row(mrn=mrn, source_path="north/batch_2.txt")
        for mrn in ("corrected", None)
    ]
    second_batch += [
        make_raw_row(mrn="resent"),
        make_raw_row(mrn="stale", source_path="north/batch_0.txt"),
    ]
    second_batch += [make_raw_row(mrn=f"new{i}") for i in range(100)]
    input_counts = []
    superseded_mrns = []
    deduplicate = curation.deduplicate

    def deduplicate_spy(df):
        input_counts.append(df.count())
        return deduplicate(df)

    def record_superseded(_, keys_df):
        superseded_mrns.append({key.mrn for key in keys_df.collect()})

    monkeypatch.setattr(curation, "deduplicate", deduplicate_spy)
    for batch in (first_batch, second_batch):
        layers.merge_batch(
            warehouse, tables.CURRENT, make_raw_df(spark, *batch), record_superseded
        )

    assert input_counts == [4, 104, 8] and superseded_mrns == [
        set(),
        {"corrected", None},
    ]
    expected = deduplicate(
        curation.cleanse(make_raw_df(spark, *first_batch, *second_batch))
    )
    assert_same_rows(warehouse.read(tables.CURRENT), expected)
