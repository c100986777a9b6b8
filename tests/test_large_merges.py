"""Tests for merges too large to broadcast: revisions written and key prefilter correctness."""

import pytest

from tests.builders import make_raw_df, make_raw_row, make_valid_row, make_valid_df
from tests.compare import assert_matches_sql, assert_same_rows
from wardlake import tables
from wardlake.jobs import merge
from wardlake.operators import joins, sieve
from wardlake.queries import maintenance
from wardlake.queries.expected import expected_sql
from wardlake.queries.snapshot import RUN_TIMESTAMP
from wardlake.sources import revisions


def test_merge_writes_one_revision_per_stay(spark, warehouse):
    warehouse.replace(tables.VALID, make_valid_df(spark, make_valid_row()))
    batch_df = make_raw_df(spark, *[make_raw_row(mrn=f"N{i}") for i in range(5)])
    merge.merge(warehouse, batch_df, RUN_TIMESTAMP, "first", publish=False)
    assert warehouse.read(tables.VALID.beside("revisions")).count() == 5


def test_prefilter_matches_all_shared_keys_with_few_false_positives(spark):
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id")
    shared_keys_df = df.where("id IS NULL OR id % 100 = 0")
    prefilter = sieve.Sieve.of_shared(df, shared_keys_df, ["id"]).computed()
    candidates = prefilter.caught(df).collect()
    assert set(shared_keys_df.collect()) <= set(candidates) and len(candidates) < 110
    assert_same_rows(prefilter.caught(df).union(prefilter.passed(df)), df)


@pytest.mark.parametrize("words", [16, sieve.WORDS])
def test_prefilter_preserves_merge_result_regardless_of_saturation(
    spark, odd_dir, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    monkeypatch.setattr(joins, "SIEVE_BYTES", 0)
    monkeypatch.setattr(revisions, "SIFTED_BYTES", 0)
    merged_df = maintenance.silver_merge(spark, odd_dir)
    assert_matches_sql(merged_df, expected_sql("silver_merge"), odd_dir)
