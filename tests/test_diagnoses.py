"""Tests for diagnosis category co-occurrence. All patients are synthetic."""

from tests.builders import make_valid_row, make_valid_df
from tests.compare import assert_same_rows
from wardlake.plans import diagnoses


def test_cooccurrence_includes_patients_with_many_categories(spark):
    all_codes = [f"A{i:02d}" for i in range(60)]
    codes_by_mrn = {f"wide{n}": all_codes[: 60 - n] for n in range(4)}
    codes_by_mrn |= {
        "pair": ["A00.1", "A01", "A01"],
        "single": ["A00"],
        "uncoded": ["", None],
    }
    rows = [
        make_valid_row(mrn=mrn, discharge_diagnosis_code=code)
        for mrn in codes_by_mrn
        for code in codes_by_mrn[mrn]
    ]
    result_df = diagnoses.compute_cooccurrence(
        make_valid_df(spark, *rows), min_patients=5
    )
    assert_same_rows(result_df, [("A00", "A01", 5, 6, 5, 1.0)])
