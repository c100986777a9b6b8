"""Cleanse, deduplicate and validate raw text into one typed row per stay.

Deduplication runs before validation. The latest delivery of a stay is authoritative even when it
is invalid, so an invalid correction quarantines the stay instead of restoring an older version.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.parsing import parse_date, parse_integer, parse_timestamp
from wardlake.functions.text import is_non_empty, trim_upper
from wardlake.functions.times import timestamp_literal_sql
from wardlake.operators.dedup import first_per_key
from wardlake.operators.rules import Rule, is_valid, with_validation_result
from wardlake.schemas import RECORD_COLUMNS, STAY_KEY

# The format of an ICD-10 code. Whether the code exists is not checked.
ICD10_REGEX = r"^[A-Z][0-9][0-9A-Z](\.[0-9A-Z]{1,4})?$"

# Orders duplicate records of a stay: greater values mean a later delivery.
DELIVERY_ORDER = ["ingest_ts", "source_path"]

# Spark sorts fastest with a high-cardinality leading column, so the tenant should not come first.
STAY_SORT_KEY = STAY_KEY[::-1]

# Cleansing function per raw column. All other columns are only trimmed.
_CONVERSIONS = {
    "date_of_birth": parse_date,
    "gender": trim_upper,
    "admit_datetime": parse_timestamp,
    "discharge_datetime": parse_timestamp,
    "length_of_stay_days": parse_integer,
    "source_path": F.col,
    "ingest_ts": lambda name: F.col(name).cast("timestamp_ntz"),
}


def admission_rules(clock: datetime | None) -> list[Rule]:
    """Return the validation rules that quarantine an admission, in reporting order.

    Unparseable discharge times, negative lengths of stay and mismatched tenant ids do not
    quarantine a row; the audit reports cover those.
    """
    now = timestamp_literal_sql(clock) if clock else "ingest_ts"
    return [
        Rule("mrn_required", "Missing or blank MRN", "coalesce(mrn, '') = ''"),
        Rule(
            "gender_domain",
            "Invalid gender value",
            "gender NOT IN ('M', 'F', 'O', 'U')",
        ),
        Rule(
            "admit_required",
            "Unparseable or missing admit_datetime",
            "admit_datetime IS NULL",
        ),
        Rule(
            "birth_parseable",
            "Unparseable date_of_birth",
            "date_of_birth IS NULL AND date_of_birth_raw <> ''",
        ),
        Rule("admit_not_future", "Future admit_datetime", f"admit_datetime > {now}"),
        Rule(
            "birth_not_future", "Future date_of_birth", f"date_of_birth > date({now})"
        ),
        Rule(
            "birth_before_admit",
            "date_of_birth is after admit_datetime",
            "date_of_birth > date(admit_datetime)",
        ),
        Rule(
            "discharge_after_admit",
            "discharge_datetime is prior to admit_datetime",
            "discharge_datetime < admit_datetime",
        ),
        Rule(
            "admit_code",
            "Invalid admit_diagnosis_code format (ICD-10)",
            _is_malformed("admit_diagnosis_code"),
        ),
        Rule(
            "discharge_code",
            "Invalid discharge_diagnosis_code format (ICD-10)",
            _is_malformed("discharge_diagnosis_code"),
        ),
    ]


def _is_malformed(code_column: str) -> str:
    return f"{code_column} <> '' AND {code_column} NOT RLIKE r'{ICD10_REGEX}'"


@cache
def cleansed_columns() -> dict[str, Column]:
    """Return the expressions that cleanse a raw row, keyed by column name in output order."""
    columns = {}
    for name in RECORD_COLUMNS:
        columns[name] = _CONVERSIONS.get(name, F.trim)(name)
        if name == "date_of_birth":
            columns["date_of_birth_raw"] = F.trim(name)
    return {name: column.alias(name) for name, column in columns.items()}


def cleanse(raw: DataFrame) -> DataFrame:
    """Trim and cast the raw columns. Unparseable values become null."""
    return raw.select(*cleansed_columns().values())


def has_stay_key() -> Column:
    """Check whether a cleansed row has the MRN and admit time that identify its stay."""
    return is_non_empty("mrn") & F.col("admit_datetime").isNotNull()


def deduplicate(cleansed: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Keep the latest delivered record per stay key and any `also_by` columns.

    Ties within one file and load are broken by the remaining columns, so the result is
    deterministic regardless of input order.
    """
    return first_per_key(cleansed, [*STAY_SORT_KEY, *also_by], _dedup_order())


@cache
def _dedup_order() -> list[Column]:
    tiebreakers = [
        name for name in cleansed_columns() if name not in STAY_KEY + DELIVERY_ORDER
    ]
    return [*map(F.desc, DELIVERY_ORDER), *map(F.asc_nulls_last, tiebreakers)]


def validate(cleansed: DataFrame, clock: datetime | None) -> DataFrame:
    """Add each row's validation result as of `clock`, or of its load time if `clock` is None."""
    return with_validation_result(cleansed, admission_rules(clock))


def cleanse_and_validate(raw: DataFrame, clock: datetime) -> DataFrame:
    """Cleanse, deduplicate and validate the raw rows, with one shuffle."""
    return validate(deduplicate(cleanse(raw)), clock)


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the diagnostic columns."""
    return validated.where(is_valid()).select(*RECORD_COLUMNS)


def quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their errors and raw birth date."""
    return validated.where(~is_valid())
