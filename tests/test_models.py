"""Tests for the models on held-out data and synthetic populations with known ground truth."""

import random
import string
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.builders import make_raw_df, make_raw_row, make_valid_row, make_valid_df
from tests.compare import assert_same_rows, fetch_rows
from wardlake import tables
from wardlake.jobs import learn
from wardlake.models import (
    file_anomalies,
    forecast,
    harmonization,
    matching,
    readmission_risk,
    stay_length,
)
from wardlake.queries import learning
from wardlake.queries.expected import expected_sql
from wardlake.queries.snapshot import RUN_TIMESTAMP, Snapshot
from wardlake.schemas import VALID_SCHEMA

JULY = date(2021, 7, 1)
DECEMBER = date(2021, 12, 1)
OPTIONAL_FIELDS = (
    "patient_first_name gender admit_type department admit_diagnosis_code".split()
)
COUNT_PATIENTS_SQL = "SELECT count(DISTINCT (tenant_id, mrn)) FROM admission_valid"


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def sample(spark, warehouse, data_dir):
    warehouse.attach(
        tables.VALID, Snapshot(spark, data_dir).path("admission_valid"), VALID_SCHEMA
    )
    return warehouse


@pytest.mark.parametrize(
    ("query", "count_sql", "condition"),
    [
        (
            learning.stay_length_model,
            f"SELECT count(*) FROM admission_valid WHERE admit_datetime >= '{JULY}'",
            "predicted_days BETWEEN 0 AND 1000",
        ),
        (
            learning.readmission_risk_model,
            f"SELECT count(*) FROM admission_valid WHERE discharge_datetime < '{DECEMBER}' "
            f"AND discharge_datetime >= greatest(admit_datetime, '{JULY}')",
            "risk BETWEEN 0 AND 1",
        ),
        (
            learning.admission_forecast,
            "SELECT 28 * count(DISTINCT tenant_id) FROM admission_valid "
            f"WHERE admit_datetime < '{DECEMBER}'",
            "predicted_count BETWEEN 0 AND 100",
        ),
        (learning.patient_segments, COUNT_PATIENTS_SQL, "segment BETWEEN 0 AND 5"),
        (
            learning.probabilistic_patient_matching,
            COUNT_PATIENTS_SQL,
            "(record_count > 1) = (match_probability IS NOT NULL)",
        ),
        (
            learning.anomalous_file_detection,
            "SELECT count(DISTINCT (trim(tenant_id), source_path, ingest_ts)) FROM admission_raw",
            "anomaly_score BETWEEN 0 AND 1000 AND is_anomalous = (reasons <> '')",
        ),
        (
            learning.category_harmonization,
            "SELECT count(DISTINCT (metric_type, tenant_id, dimension)) "
            f"FROM ({expected_sql('gold_metrics')}) WHERE dimension <> ''",
            "(method = 'unmatched') = (shared_category IS NULL)",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_models_return_valid_output_for_all_edge_case_rows(
    spark, odd_dir, query, count_sql, condition
):
    ((expected_count,),) = fetch_rows(count_sql, odd_dir)
    counts_df = query(spark, odd_dir).selectExpr("count(*)", f"count_if({condition})")
    assert tuple(counts_df.first()) == (expected_count, expected_count)


def test_harmonized_metrics_merge_categories_and_preserve_stay_counts(spark, odd_dir):
    metrics = learning.harmonized_metrics(spark, odd_dir).collect()
    assert (
        sum(row.admission_count for row in metrics)
        == 3 * Snapshot(spark, odd_dir).valid.count()
    )
    assert not {"cardiology", 'Home - ask TESTWOOD, "M0003"'} & {
        row.dimension for row in metrics
    }


def test_stay_length_beats_median_baseline_and_handles_unseen_categories(spark, sample):
    evaluation = learn.train_stay_length(sample, JULY)
    assert evaluation.figures["error"] <= 0.9 * evaluation.figures["baseline_error"]

    unseen_row = make_valid_row(
        tenant_id="new", department="?", admit_type=None, date_of_birth=None
    )
    model = learn.load_model(sample, learn.STAY_LENGTH_MODEL)
    assert (
        0
        <= stay_length.predict(model, make_valid_df(spark, unseen_row))
        .first()
        .predicted_days
        < 30
    )


def test_rare_category_of_high_cardinality_feature_affects_prediction(spark):
    common_rows = [
        make_valid_row(department=f"ward{n}") for n in range(1_200) for _ in range(9)
    ]
    rare_rows = [make_valid_row(department="rare", length_of_stay_days=60)] * 8
    model = stay_length.train(make_valid_df(spark, *common_rows, *rare_rows))
    common_prediction, rare_prediction = stay_length.predict(
        model, make_valid_df(spark, common_rows[0], rare_rows[0])
    ).collect()
    assert rare_prediction.predicted_days > 2 * common_prediction.predicted_days


def test_readmission_risk_meets_auc_threshold_and_is_calibrated(sample, data_dir):
    evaluation = learn.train_readmission_risk(sample, JULY, date(2021, 11, 30))
    outcomes_sql = f"""
        SELECT tenant_id, mrn, admit_datetime, readmitted
        FROM ({expected_sql("discharge_outcomes")})
        WHERE discharge_datetime >= '{JULY}' AND discharge_datetime < '{DECEMBER}'
    """
    assert_same_rows(
        evaluation.predictions.drop("risk"), fetch_rows(outcomes_sql, data_dir)
    )

    scored_pdf = evaluation.predictions.toArrow().to_pandas()
    readmission_count = scored_pdf.readmitted.sum()
    mean_rank = scored_pdf.risk.rank()[scored_pdf.readmitted].mean()
    auc = (mean_rank - (readmission_count + 1) / 2) / (
        len(scored_pdf) - readmission_count
    )
    assert auc >= 0.63 and evaluation.figures["auc"] == pytest.approx(auc, abs=1e-3)
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.readmitted.mean(), abs=0.04
    )


def test_readmission_features_do_not_leak_post_discharge_data(spark, odd_dir):
    valid_df = Snapshot(spark, odd_dir).valid
    cutoff_filter = "discharge_datetime < '2021-05-01'"
    full_history_df = readmission_risk.build_labelled_discharges(valid_df).where(
        cutoff_filter
    )
    point_in_time_df = readmission_risk.build_labelled_discharges(
        valid_df.where(cutoff_filter)
    )
    assert_same_rows(
        full_history_df.drop("readmitted"), point_in_time_df.drop("readmitted")
    )


def test_forecast_beats_recent_mean_baseline_without_data_leakage(sample):
    evaluation = learn.forecast_admissions(sample, DECEMBER)
    assert (
        evaluation.figures["total_error"]
        <= 0.85 * evaluation.figures["total_baseline_error"]
    )
    assert (
        evaluation.figures["row_error"]
        <= 1.1 * evaluation.figures["row_baseline_error"]
    )

    history_df = sample.read(tables.VALID).where(f"admit_datetime < '{DECEMBER}'")
    forecast_df = forecast.forecast(history_df, DECEMBER).drop("actual_count")
    assert_same_rows(forecast_df, evaluation.predictions.drop("actual_count"))
    assert forecast_df.count() == 28 * history_df.select("tenant_id").distinct().count()


@pytest.mark.parametrize("known_days", [14, 200])
def test_short_history_forecast_has_weekly_seasonality_and_no_spurious_trend(
    spark, known_days
):
    def get_admission_count(day):
        return 2 if day.weekday() > 4 else 10

    days = [datetime(2021, 12, 1) - timedelta(n + 1) for n in range(known_days)]
    stays = [
        make_valid_row(admit_datetime=day)
        for day in days
        for _ in range(get_admission_count(day))
    ]
    stays += [make_valid_row(admit_datetime=days[0])] * 3
    for row in forecast.forecast(make_valid_df(spark, *stays), DECEMBER).collect():
        assert row.predicted_count == pytest.approx(
            get_admission_count(row.forecast_date), rel=0.25
        )


def test_patient_segments_have_low_within_cluster_variance(sample, data_dir):
    segments_df = learn.segment_patients(sample)
    utilization_sql = """
        SELECT tenant_id, mrn, count(*), sum(greatest(length_of_stay_days, 0)),
               max(max(admit_datetime::DATE)) OVER () - max(admit_datetime::DATE)
        FROM admission_valid GROUP BY tenant_id, mrn
    """
    assert_same_rows(segments_df.drop("segment"), fetch_rows(utilization_sql, data_dir))

    segments_pdf = segments_df.toArrow().to_pandas()
    features = segments_pdf[["days_since_admit"]].assign(
        stays=np.log(segments_pdf.admission_count),
        days=np.log1p(segments_pdf.total_stay_days),
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(segments_pdf.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.32 * (features**2).to_numpy().sum()
    segment_sizes_df = sample.read(tables.SEGMENT_PROFILES).select(
        "segment", "patient_count"
    )
    assert_same_rows(segment_sizes_df, segments_pdf.segment.value_counts().items())


def make_patient_row(mrn, first_name, last_name, birth_date):
    return make_valid_row(
        mrn=mrn,
        patient_first_name=first_name,
        patient_last_name=last_name,
        date_of_birth=birth_date,
    )


@pytest.mark.parametrize("small_block", [8, 2])
def test_candidate_pairs_are_found_despite_third_record_in_block(
    spark, monkeypatch, small_block
):
    monkeypatch.setattr(matching, "_SMALL_BLOCK", small_block)
    birth_dates = [date(1980, 3, 5), date(1980, 4, 1), date(1980, 5, 3)]
    rows = [
        make_patient_row(f"Z{n}", "Zelda", "Quigley", birth_date)
        for n, birth_date in enumerate(birth_dates)
    ]
    last_names = ["Abel", "Newsome", "Oldname"]
    rows += [
        make_patient_row(last_name, "Mary", last_name, date(1950, 1, 1))
        for last_name in last_names
    ]
    rows += [
        make_patient_row(str(n), f"a{n}", f"b{n}", date(1990, 1, 1) + timedelta(n))
        for n in range(900)
    ]
    links_df, _ = matching.score_links(make_valid_df(spark, *rows))
    scored_pairs = {(link.a.mrn, link.b.mrn) for link in links_df.collect()}
    assert {("Z0", "Z2"), ("Newsome", "Oldname")} <= scored_pairs


def test_block_pruning_keeps_likely_pairs_and_skips_skewed_block(spark, monkeypatch):
    rng = random.Random(9)
    names = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(3_000)]

    def sample_name():
        return rng.choice(names[:3] if rng.random() < 0.3 else names)

    rows = [
        make_patient_row(f"baby{n}", "baby", names[n], date(1900, 1, 1))
        for n in range(300)
    ]
    for n in range(2_000):
        first_name = sample_name()
        last_name = sample_name()
        birth_date = date(1940, 1, 1) + timedelta(500 * rng.randrange(40))
        rows.append(make_patient_row(str(n), first_name, last_name, birth_date))
        if n < 600:
            perturbed_fields = (
                (last_name, birth_date + timedelta(59))
                if n % 2
                else (sample_name(), birth_date)
            )
            rows.append(
                make_patient_row(str(n), first_name, *perturbed_fields)
                | {"tenant_id": "south"}
            )

    def score_pairs():
        links_df, _ = matching.score_links(make_valid_df(spark, *rows))
        return {(link.a, link.b): link.match_probability for link in links_df.collect()}

    candidate_scores = score_pairs()
    monkeypatch.setattr(matching, "_hopeful", lambda blocks_df, *_: blocks_df)
    unpruned_scores = score_pairs()
    likely_pairs = {
        pair
        for pair, probability in unpruned_scores.items()
        if probability >= matching.REVIEW_PROBABILITY
    }
    assert (
        likely_pairs <= candidate_scores.keys()
        and len(candidate_scores) < len(unpruned_scores) / 5
    )
    assert sum(a.mrn == b.mrn for a, b in candidate_scores) >= 0.8 * 600


def test_matching_links_patients_despite_data_errors_and_ignores_placeholders(spark):
    rng = random.Random(6)

    def generate_name():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    first_names = [generate_name() for _ in range(150)]
    last_names = [generate_name() for _ in range(400)]
    rows = []
    for i in range(1_500):
        first_name = rng.choice(first_names)
        last_name = rng.choice(last_names)
        birth_date = date(1940, 1, 1) + timedelta(days=rng.randrange(25_000))
        demographics = {
            "patient_first_name": first_name,
            "patient_last_name": last_name,
            "date_of_birth": birth_date,
        }
        demographics["gender"] = rng.choice("FM")
        perturbations = [
            {"patient_first_name": first_name.upper(), "gender": None},
            {"patient_first_name": first_name[1:]},
            {
                "patient_first_name": f"{first_name}x",
                "patient_last_name": f"{last_name[:-1]}, Jr",
            },
            {"patient_last_name": rng.choice(last_names)},
            {"date_of_birth": birth_date + timedelta(days=rng.choice([1, -10, 365]))},
        ]
        rows.append(make_valid_row(tenant_id="north", mrn=str(i), **demographics))
        if i < 400:
            rows.append(
                make_valid_row(
                    tenant_id="south",
                    mrn=str(i),
                    **demographics | rng.choice(perturbations),
                )
            )
    rows += [
        make_valid_row(mrn=f"unknown{n}", date_of_birth=date(1900, 1, 1))
        for n in range(900)
    ]

    valid_df = make_valid_df(spark, *rows)
    mrns_by_person = defaultdict(list)
    for row in matching.resolve_persons(
        valid_df, matching.score_links(valid_df)[0]
    ).collect():
        mrns_by_person[row.person_tenant_id, row.person_mrn].append(row.mrn)
    true_match_flags = [
        a == b for mrns in mrns_by_person.values() for a, b in combinations(mrns, 2)
    ]
    assert sum(map(len, mrns_by_person.values())) == len(rows)
    assert sum(true_match_flags) >= 0.97 * 400 and sum(true_match_flags) >= 0.97 * len(
        true_match_flags
    )


def test_only_deliveries_with_injected_anomalies_are_flagged(spark):
    rng = random.Random(7)
    anomalies_by_day = {
        5: (40, {"gender": "?"}, "invalid_share"),
        10: (40, {"source_file_tenant_id": "south"}, "foreign_tenant_share"),
        15: (40, {"admit_datetime": "05-03-2024 10:00:00"}, "day_first_share"),
        20: (40, {"discharge_datetime": "n/a"}, "lost_discharge_share"),
        25: (400, {}, "row_count"),
        28: (3, {}, "row_count"),
        31: (40, dict.fromkeys(OPTIONAL_FIELDS), "null_share"),
    }
    rows = []
    for day in range(40):
        row_count, overrides, _ = anomalies_by_day.get(
            day, (rng.randrange(30, 50), {}, "")
        )
        if day >= 35:
            overrides = {"admit_datetime": "2024-03-05 10:00"}
        file_metadata = {
            "source_path": f"{day}.txt",
            "ingest_ts": datetime(2024, 4, 1) + timedelta(day),
        }
        for _ in range(row_count):
            noise = {"mrn": None} if rng.random() < 0.05 else {}
            rows.append(make_raw_row(**file_metadata | noise | overrides))

    scored_df = file_anomalies.score_deliveries(
        make_raw_df(spark, *rows), RUN_TIMESTAMP
    )
    expected = [
        (f"{day}.txt", reason) for day, (*_, reason) in anomalies_by_day.items()
    ]
    assert_same_rows(
        scored_df.where("is_anomalous").select("source_path", "reasons"), expected
    )


def test_categories_are_matched_by_wording_spelling_and_usage(spark):
    rng = random.Random(8)
    typical_stay_days = {"Emergency": 4, "Transfer": 12, "Observation": 1}
    labels_by_tenant = {
        **{tenant: list(typical_stay_days) for tenant in "abc"},
        "loud": ["EMERGENCY", "TRANSFER - called ahead", "Obsérvation"],
        "short": ["EMER", "XFER", "Obsrevation"],
        "foreign": ["Notfall", "Verlegung", "Beobachtung"],
    }
    rows = [
        make_valid_row(
            tenant_id=tenant,
            admit_type=label,
            length_of_stay_days=days + rng.randrange(2),
        )
        for tenant, labels in labels_by_tenant.items()
        for label, days in zip(labels, typical_stay_days.values())
        for _ in range(70 if tenant in "abc" else 60)
    ]
    valid_df = make_valid_df(
        spark, *rows, make_valid_row(tenant_id="a", admit_type="Qqq")
    )
    mapping_df = harmonization.build_category_mapping(valid_df)

    methods_df = mapping_df.where("column_name = 'admit_type' AND method <> 'wording'")
    expected = [("short", "spelling"), ("foreign", "usage")] * 3 + [("a", "unmatched")]
    assert_same_rows(methods_df.select("tenant_id", "method"), expected)
    counts_df = (
        harmonization.harmonize(valid_df, mapping_df).groupBy("admit_type").count()
    )
    assert_same_rows(
        counts_df, [*[(category, 390) for category in typical_stay_days], ("Qqq", 1)]
    )
