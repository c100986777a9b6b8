"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise

import pytest

from tests.compare import assert_same_rows, fetch_rows
from wardlake.plans import trends
from wardlake.queries import analytics, audits
from wardlake.queries.expected import expected_sql
from wardlake.queries.snapshot import Snapshot


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def test_approx_distinct_patients_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    sql = "SELECT tenant_id, mrn, admit_datetime FROM admission_valid"
    for tenant, mrn, admit_ts in fetch_rows(sql, data_dir):
        month = date(admit_ts.year, admit_ts.month, 1)
        year = date(admit_ts.year, 1, 1)
        for key in [
            ("month", tenant, month),
            ("year", tenant, year),
            ("tenant", tenant, None),
        ]:
            groups[key].append(mrn)
        groups["all", None, None].append((tenant, mrn))

    rows = analytics.approx_distinct_patients(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in rows:
        assert row.approx_patients == pytest.approx(
            len(set(groups[row[:3]])), rel=0.05, abs=2
        )


def test_sketches_support_arbitrary_month_ranges(spark, odd_dir):
    sketches_df = trends.build_patient_sketches(Snapshot(spark, odd_dir).valid)
    exact_sql = """
        SELECT tenant_id, count(*), count(DISTINCT mrn) FROM admission_valid
        WHERE admit_datetime >= '2020-12-01' AND admit_datetime < '2021-03-01' GROUP BY ALL
    """
    estimates_df = trends.estimate_patients_between(
        sketches_df, date(2020, 12, 1), date(2021, 2, 1)
    )
    assert_same_rows(estimates_df, fetch_rows(exact_sql, odd_dir))


def test_approx_stay_quantiles_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT tenant_id, department,
               list_sort(list(epoch(discharge_datetime - admit_datetime) / 3600))
        FROM admission_valid WHERE discharge_datetime >= admit_datetime GROUP BY ALL
    """
    hours_by_department = {
        (tenant, department): hours
        for tenant, department, hours in fetch_rows(sql, data_dir)
    }
    rows = analytics.approx_stay_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in hours_by_department.items()],
    )
    for row in rows:
        hours, count = hours_by_department[row[:2]], row.stay_count
        for quantile, estimate in zip([0.5, 0.9, 0.99], row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


def test_approx_overused_mrns_match_exact_counts(spark, data_dir):
    sql = "SELECT trim(tenant_id, ' '), trim(mrn, ' '), count(*) FROM admission_raw GROUP BY ALL"
    expected = [row for row in fetch_rows(sql, data_dir) if row[2] >= 10]
    assert_same_rows(audits.approx_overused_mrns(spark, data_dir), expected)


def test_overlapping_files_match_exact_jaccard_similarity(spark, data_dir):
    sql = f"SELECT source_path, list((mrn, admit_datetime)) FROM ({expected_sql('keyed_copies')})"
    stays_by_file = {
        path: set(stays) for path, stays in fetch_rows(f"{sql} GROUP BY ALL", data_dir)
    }
    expected = [
        (a, b, similarity)
        for a, b in combinations(sorted(stays_by_file), 2)
        if (
            similarity := len(stays_by_file[a] & stays_by_file[b])
            / len(stays_by_file[a] | stays_by_file[b])
        )
        >= 0.8
    ]
    assert expected
    assert_same_rows(audits.overlapping_files(spark, data_dir), expected)


def test_provider_scores_match_converged_pagerank(spark, data_dir):
    sql = """
        SELECT tenant_id, list(attending_provider_id ORDER BY admit_datetime) FROM admission_valid
        WHERE attending_provider_id <> '' GROUP BY tenant_id, mrn
    """
    providers_by_tenant = defaultdict(set)
    handoffs = defaultdict(list)
    for tenant, provider_sequence in fetch_rows(sql, data_dir):
        providers_by_tenant[tenant].update(provider_sequence)
        handoffs[tenant] += [
            (src, dst) for src, dst in pairwise(provider_sequence) if src != dst
        ]

    expected = {}
    for tenant, providers in providers_by_tenant.items():
        out_degree = Counter(src for src, _ in handoffs[tenant])
        in_degree = Counter(dst for _, dst in handoffs[tenant])
        scores = dict.fromkeys(providers, 1 / len(providers))
        for _ in range(100):
            contributions = Counter()
            for src, dst in handoffs[tenant]:
                contributions[dst] += 0.85 * scores[src] / out_degree[src]
            teleport = (1 - contributions.total()) / len(providers)
            scores = {
                provider: contributions[provider] + teleport for provider in providers
            }
        for provider in providers:
            score = pytest.approx(scores[provider], rel=1e-3)
            expected[tenant, provider] = (
                in_degree[provider],
                out_degree[provider],
                score,
            )

    rows = analytics.provider_handoff_rank(spark, data_dir).collect()
    assert len(rows) == len(expected) and {row[:2]: row[2:] for row in rows} == expected
