"""Test the physical plan properties that determine query cost on a cluster."""

import re

import pytest

from tests.harness import get_physical_plan
from wardlake.queries import analytics, audits, governance, steps


@pytest.fixture
def plan_of(spark, odd_dir):
    return lambda query: get_physical_plan(query(spark, odd_dir))


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_union_feeds_uses_one_scan_and_no_shuffle(plan_of):
    plan = plan_of(steps.union_feeds)
    assert (plan.count("FileScan csv"), count_shuffles(plan)) == (1, 0)


def test_curation_partially_deduplicates_before_single_shuffle(plan_of):
    plan = plan_of(steps.validate_rows)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)
    assert re.search(r"(?s)Exchange .*WindowGroupLimit .*Partial", plan)
    assert "Python" not in plan


@pytest.mark.parametrize("query", [steps.metrics_long, analytics.care_episodes])
def test_query_uses_one_scan_and_one_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)


def test_single_breakdown_reads_only_its_dimension(plan_of):
    plan = plan_of(steps.metrics_by_admit_type)
    assert (
        not re.search("Expand|department|discharge_disposition", plan)
        and count_shuffles(plan) == 1
    )


def test_cleansing_prunes_unused_columns(plan_of):
    expected = "ReadSchema: struct<tenant_id:string,mrn:string,admit_datetime:string>"
    assert expected in plan_of(audits.duplicate_keys_typed)


def test_policy_filters_are_pushed_down_to_scan(plan_of):
    plan = plan_of(governance.mask_audit)
    assert re.search(r"PushedFilters: \[.*EqualTo\(table_schema,gold\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        analytics.daily_census,
        analytics.hospital_transfers,
        analytics.readmissions_30d,
        steps.masked_admissions,
    ],
)
def test_plan_has_no_joins(plan_of, query):
    assert not re.search("Join|Cartesian", plan_of(query))
