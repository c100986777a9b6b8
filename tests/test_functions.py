"""Edge case tests for column expressions. Malformed values are synthetic."""

from datetime import date, datetime, timedelta, timezone
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wardlake.functions import hashing, lines, numbers, parsing, text, times
from wardlake.sources.frames import create_local_dataframe


def assert_expression_results(spark, expression, cases, schema="value string"):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_parse_date_requires_exact_field_widths(spark):
    unparseable = [
        "1980-3-5",
        "1981-02-29",
        " 1980-03-05",
        "1980-03-05\n",
        "1980/03/05",
        "",
        None,
    ]
    cases = {"1980-03-05": date(1980, 3, 5), "29-02-1980": date(1980, 2, 29)}
    assert_expression_results(
        spark, parsing.parse_date("value"), cases | dict.fromkeys(unparseable)
    )


def test_timestamp_formats_parse_identically_in_dst_gap(spark):
    valid_inputs = [
        f"{day} 02:30{seconds}"
        for day in ("2024-03-10", "10-03-2024")
        for seconds in ("", ":00")
    ]
    unparseable = [
        "2024-03-10",
        "2024-03-10T02:30",
        "2024-03-10 24:00",
        "2024-03-10 02:30:60",
    ]
    cases = dict.fromkeys(valid_inputs, datetime(2024, 3, 10, 2, 30)) | dict.fromkeys(
        unparseable
    )
    assert_expression_results(spark, parsing.parse_timestamp("value"), cases)


def test_parse_date_accepts_custom_formats(spark):
    cases = {
        "03.05.1980": date(1980, 3, 5),
        "03x05x1980": None,
        "19800305": date(1980, 3, 5),
    }
    assert_expression_results(
        spark, parsing.parse_date("value", ("MM.dd.yyyy", "yyyyMMdd")), cases
    )


@pytest.mark.parametrize("formats", [("dd-MM-yyyy", "MM-dd-yyyy"), ("dd MMM yyyy",)])
def test_parse_date_rejects_ambiguous_or_unsupported_formats(formats):
    with pytest.raises(ValueError):
        parsing.parse_date("value", formats)


def test_parse_integer(spark):
    cases = {" -3\t": -3, "+7": 7} | dict.fromkeys(["3.5", "x", " ", "2147483648", "٣"])
    assert_expression_results(spark, parsing.parse_integer("value"), cases)


def test_mean_rounds_half_away_from_zero(spark):
    cases = {(41, 40): 1.03, (-41, 40): -1.03, (1, 3): 0.33, (None, 0): None}
    assert_expression_results(
        spark, numbers.rounded_mean("total", "n"), cases, "total long, n long"
    )


def test_elapsed_time_ignores_daylight_saving(spark):
    interval = (datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 3, 59, 59, 999999))
    hours = times.whole_hours_between(F.col("a"), F.col("b"))
    assert_expression_results(
        spark, hours, {interval: 2}, "a timestamp_ntz, b timestamp_ntz"
    )


def test_timezone_aware_timestamp_is_converted_to_utc():
    timestamp = datetime(2024, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert (
        times.timestamp_literal_sql(timestamp) == "TIMESTAMP_NTZ '2023-12-31 22:00:00'"
    )


def test_leap_day_birthday_increments_age_in_march_of_non_leap_years(spark):
    birth_date = date(2000, 2, 29)
    age_by_date = {
        date(2001, 2, 28): 0,
        date(2001, 3, 1): 1,
        date(2004, 2, 29): 4,
        date(2000, 2, 28): -1,
    }
    cases = {(birth_date, day): age for day, age in age_by_date.items()}
    assert_expression_results(
        spark, times.age_in_years("birth", "day"), cases, "birth date, day date"
    )


def test_surrogate_key_formats_fractional_seconds_without_trailing_zeros(spark):
    key = sha256("ü||2024-03-10 02:30:00.12".encode()).hexdigest()
    cases = {("ü", datetime(2024, 3, 10, 2, 30, 0, 120000)): key}
    assert_expression_results(
        spark, hashing.surrogate_key("a", "b"), cases, "a string, b timestamp_ntz"
    )


def test_fingerprints_ignore_order_but_not_duplicates(spark):
    words = ["aab", "aba", "ab", "abb", "b"]
    df = create_local_dataframe(
        spark,
        [(word, letter) for word in words for letter in word],
        "word string, x string",
    )
    fingerprints = dict(
        df.groupBy("word").agg(hashing.multiset_fingerprint("x")).collect()
    )
    assert fingerprints["aab"] == fingerprints["aba"]
    assert len(set(fingerprints.values())) == 4


def test_field_counts_respect_quotes(spark):
    long_line = '"' + 'so, \\"on\\" ' * 20_000 + '",b'
    cases = {
        "a,,": 3,
        '"a,b",c': 2,
        r'"a\",b",c': 2,
        'a"b,c"': 2,
        'a,"b,c': 2,
        long_line: 2,
    }
    assert_expression_results(spark, lines.count_fields("value"), cases)


def test_header_is_detected_by_second_field(spark):
    cases = {
        "a, MRN ,c": True,
        '"a,b","mrn",c': True,
        "a,mrn1,c": False,
        '"a,mrn,",b': False,
    }
    assert_expression_results(spark, lines.second_field_equals("value", "mrn"), cases)


def test_folder_names_preserve_safe_ids_and_hash_unsafe_ids(spark):
    hashed = {
        name: sha256(name.encode()).hexdigest() for name in ["A", "a/..", "a ", ""]
    }
    assert_expression_results(
        spark, text.safe_folder_name(F.col("value")), {"hosp-07": "hosp-07"} | hashed
    )


def test_normalize_category_lowercases_and_strips_accents_and_notes(spark):
    cases = {
        "MÉDECINE interne (bed 3)": "medecine interne",
        "Home, alone - x": "home alone",
    }
    assert_expression_results(spark, text.normalize_category("value"), cases)
