"""Tests for masking of published patient identifiers. All users and patients are synthetic."""

import logging
from datetime import date

import pytest

from tests.builders import (
    list_data_files,
    write_group_members,
    make_valid_row,
    make_valid_df,
)
from tests.compare import assert_same_rows
from wardlake import tables
from wardlake.jobs import mask
from wardlake.plans import privacy, publishing
from wardlake.plans.access import AUTHORIZED_GROUP, IDENTIFIER_MASKS
from wardlake.schemas import STAY_KEY
from wardlake.sources.warehouse import MissingTableError

MASKED_VALUES = ("REDACTED", "REDACTED", "REDACTED", None)


@pytest.fixture
def published(spark, warehouse):
    admissions_df = publishing.build_admissions(
        make_valid_df(spark, make_valid_row(patient_first_name=None))
    )
    warehouse.replace(tables.ADMISSIONS, admissions_df)
    return admissions_df


def test_masked_reads_reflect_group_membership_without_rewriting_data(
    spark, warehouse, published
):
    (user,) = spark.sql("SELECT current_user()").first()
    mask.mask(warehouse)
    files_before = list_data_files(warehouse, tables.ADMISSIONS)

    def read_via_view_and_api():
        view_df = spark.table(mask.get_masked_view_name(warehouse, tables.ADMISSIONS))
        return [view_df, mask.read_as_principal(warehouse, tables.ADMISSIONS, user)]

    for df in read_via_view_and_api():
        assert df.dtypes == published.dtypes
        assert_same_rows(df.select(*IDENTIFIER_MASKS), [MASKED_VALUES])
    write_group_members(warehouse, (user, AUTHORIZED_GROUP), (user, AUTHORIZED_GROUP))
    for df in read_via_view_and_api():
        assert_same_rows(df, published)
    write_group_members(
        warehouse, (user, AUTHORIZED_GROUP.upper()), ("other", AUTHORIZED_GROUP)
    )
    for df in read_via_view_and_api():
        assert df.where("mrn = 'M1'").isEmpty()
    assert list_data_files(warehouse, tables.ADMISSIONS) == files_before


def test_masking_is_idempotent_and_persists_after_table_rewrite(
    spark, warehouse, published
):
    assert mask.mask(warehouse) == mask.mask(warehouse) == IDENTIFIER_MASKS
    assert warehouse.read(tables.COLUMN_MASKS).count() == 4
    warehouse.replace(tables.ADMISSIONS, published.union(published))
    new_admissions_df = publishing.build_admissions(
        make_valid_df(spark, make_valid_row(mrn="M2"))
    )
    warehouse.upsert(tables.ADMISSIONS, new_admissions_df, STAY_KEY)
    gold_df = spark.sql(f"SELECT * FROM {warehouse.namespace}_gold.csv_admissions")
    assert_same_rows(gold_df.select(*IDENTIFIER_MASKS), [MASKED_VALUES] * 3)


@pytest.mark.usefixtures("published")
def test_unmasked_table_is_not_registered_and_masks_check_current_user(
    spark, warehouse
):
    assert not spark.catalog.tableExists(f"{warehouse.namespace}_gold.csv_admissions")
    mask.mask(warehouse)
    governance_schema = f"{warehouse.namespace}_governance"
    query = f"SELECT {governance_schema}.mask_string('M1'), {governance_schema}.mask_date(DATE '1980-03-05')"
    assert_same_rows(spark.sql(query), [("REDACTED", None)])
    write_group_members(
        warehouse, (spark.sql("SELECT current_user()").first()[0], AUTHORIZED_GROUP)
    )
    assert_same_rows(spark.sql(query), [("M1", date(1980, 3, 5))])


@pytest.mark.usefixtures("published")
def test_invalid_masking_policies_fail_closed(spark, warehouse, caplog):
    with pytest.raises(MissingTableError):
        mask.read_as_principal(warehouse, tables.ADMISSIONS, "visitor")
    invalid_masks = {
        "mrn": "mask_date",
        "date_of_birth": "no_such_mask",
        "phone": "mask_string",
    }
    mask.bind_masks(warehouse, tables.ADMISSIONS, invalid_masks)
    with caplog.at_level(logging.WARNING):
        masked_df = mask.read_as_principal(warehouse, tables.ADMISSIONS, "visitor")
    for df in (
        masked_df,
        spark.table(mask.get_masked_view_name(warehouse, tables.ADMISSIONS)),
    ):
        assert_same_rows(df.select("mrn", "date_of_birth"), [(None, None)])
    assert "phone" in caplog.text


def test_pseudonyms_depend_on_the_secret(spark):
    valid_df = make_valid_df(spark, make_valid_row())
    # These are dummy secrets used only for testing.
    first, second = (
        privacy.pseudonymize(valid_df, secret).first() for secret in ("one", "two")
    )
    assert (
        first.patient_token != second.patient_token
        and first.admit_date != second.admit_date
    )
    with pytest.raises(ValueError):
        privacy.pseudonymize(valid_df, "")
