"""Tests that each query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from wardlake.queries import layers
from wardlake.queries.expected import expected_sql, has_expected_sql
from wardlake.queries.registry import get_all_queries

QUERIES = {
    name: query for name, query in get_all_queries().items() if has_expected_sql(name)
}

TIMELINE_QUERIES = [
    "admission_history",
    "care_episodes",
    "hospital_transfers",
    "peak_occupancy",
    "pseudonymized_extract",
    "readmissions_30d",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Run the selected comparisons concurrently for speed and return completed futures by query name."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, odd_dir), expected_sql(name), odd_dir)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_rows(comparisons, name):
    comparisons[name].result()


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("name", TIMELINE_QUERIES)
def test_query_with_hot_keys_split(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), expected_sql(name), odd_dir)


@pytest.mark.parametrize(
    "query", [layers.full_refresh, layers.raw_to_metrics, layers.gold_masking]
)
def test_layers_on_sample_data(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, data_dir), expected_sql(query.__name__), data_dir)
