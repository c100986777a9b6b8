"""Property-based tests for text handling. Each example is a full table of generated values."""

import re
from datetime import datetime

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.builders import write_landing_file, make_valid_row, make_valid_df
from tests.compare import assert_same_rows
from wardlake import tables
from wardlake.functions.lines import count_fields
from wardlake.functions.parsing import parse_timestamp
from wardlake.jobs import export
from wardlake.plans import access, publishing
from wardlake.schemas import FILE_FIELDS
from wardlake.sources.frames import create_local_dataframe
from wardlake.sources.landing import Feed

# Each example runs Spark jobs, so limit the example count and skip shrinking. Fixtures are shared
# across examples, and each example overwrites the previous one's data.
few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

SPECIAL_CHARS = "a,;\"'\\#\t \u00a0\u00e9\u2028\ufeff\U0001f3e5"


def rows_strategy(element_strategy):
    return st.lists(element_strategy, min_size=60, max_size=60)


@st.composite
def near_timestamps(draw):
    year, month, day, hour, minute, second = (
        draw(st.integers(low, high))
        for low, high in [(1, 2100), (0, 13), (27, 32), (21, 24), (57, 60), (57, 60)]
    )
    dates = [
        f"{year:04}-{month:02}-{day}",
        f"{day}-{month:02}-{year:04}",
        f"{year}-{month}-{day}",
    ]
    suffix = draw(st.sampled_from(["", f":{second}", " "]))
    return f"{draw(st.sampled_from(dates))} {hour}:{minute}{suffix}"


def reference_parse_timestamp(text):
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4}) (\d\d:\d\d(?::\d\d)?)", text
    )
    if not match:
        return None
    date_parts = match[1].split("-")[:: -1 if text[2] == "-" else 1]
    try:
        return datetime(*map(int, date_parts + match[2].split(":")))
    except ValueError:
        return None


@few_examples
@given(rows_strategy(near_timestamps()))
def test_parse_timestamp_matches_reference_parser(spark, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    expected = [(text, reference_parse_timestamp(text)) for text in texts]
    assert_same_rows(df.select("text", parse_timestamp("text")), expected)


@few_examples
@given(rows_strategy(st.lists(st.text(SPECIAL_CHARS, max_size=3), max_size=17)))
def test_csv_reader_and_field_count_match_source_records(spark, landing, records):
    def quote_field(field):
        escaped = re.sub(r'(["\\])', r"\\\1", field)
        return f'"{escaped}"' if re.search('[",]', field) else field

    records = [["north", *fields] for fields in records]
    lines = [",".join(map(quote_field, fields)) for fields in records]
    write_landing_file(landing, "north/a.txt", *lines)

    width = len(FILE_FIELDS)
    expected = [
        [field or None for field in (fields + [""] * width)[:width]]
        for fields in records
    ]
    assert_same_rows(
        landing.read([Feed("north", None, "north")]).select(FILE_FIELDS), expected
    )
    lines_df = create_local_dataframe(
        spark, zip(lines, map(len, records)), "line string, sent int"
    )
    assert lines_df.where(count_fields("line") != lines_df.sent).isEmpty()


@few_examples
@given(rows_strategy(st.none() | st.text(SPECIAL_CHARS + "\r\n\0", max_size=4)))
def test_export_round_trips_arbitrary_text(spark, warehouse, texts):
    valid_df = make_valid_df(
        spark, *[make_valid_row(discharge_disposition=text) for text in texts]
    )
    warehouse.replace(tables.VALID, valid_df)
    export.export(warehouse)
    expected = access.redact_identifiers(publishing.build_admissions(valid_df))
    folder = export.get_export_folder(warehouse)
    assert_same_rows(export.read_export(spark, folder, expected.schema), expected)
