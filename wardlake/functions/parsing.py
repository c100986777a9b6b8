"""Parse dates and timestamps that may use any of several fixed-width formats.

Trying Spark's pattern parser once per format costs a Java exception for every mismatch and
converts through the session time zone. Instead, a regex selects the format, the fields are
rearranged into ISO order, and a single cast validates the date. No two formats in a list may
therefore share a digit and separator layout, as day-first and month-first formats do.
"""

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and timestamp formats used in hospital source files.
DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy")
TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "dd-MM-yyyy HH:mm",
)

_ISO = "yyyy-MM-dd HH:mm:ss"
_SEPARATOR_BEFORE = {"yyyy": "", "MM": "-", "dd": "-", "HH": " ", "mm": ":", "ss": ":"}


def parse_date(column: str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse a date in one of `formats` without trimming, returning null if invalid."""
    return _to_iso_format(column, formats).try_cast("date")


def parse_timestamp(
    column: str, formats: tuple[str, ...] = TIMESTAMP_FORMATS
) -> Column:
    """Parse a TIMESTAMP_NTZ in one of `formats` without trimming, returning null if invalid."""
    return _to_iso_format(column, formats).try_cast("timestamp_ntz")


def detect_format(column: str, formats: tuple[str, ...]) -> Column:
    """Return the format that parses the value as a valid date or timestamp, else null."""
    matches = [
        F.when(_matches_format(F.col(column), pattern), pattern) for pattern in formats
    ]
    return F.when(parse_timestamp(column, formats).isNotNull(), F.coalesce(*matches))


def parse_integer(column: str) -> Column:
    """Parse a 32-bit integer with an optional sign and padding, returning null if invalid."""
    return F.col(column).try_cast("int")


@cache
def _to_iso_format(column: str, formats: tuple[str, ...]) -> Column:
    if len(set(map(_format_to_regex, formats))) < len(formats):
        raise ValueError(f"formats of the same shape cannot be told apart: {formats}")
    text = F.col(column)
    return F.coalesce(
        *[
            F.when(_matches_format(text, fmt), _reorder_datetime_parts(text, fmt))
            for fmt in formats
        ]
    )


def _matches_format(text: Column, pattern: str) -> Column:
    # The length check is only an optimization: it is much cheaper than the regex.
    return (F.octet_length(text) == len(pattern.encode())) & text.rlike(
        _format_to_regex(pattern)
    )


def _format_to_regex(pattern: str) -> str:
    if re.search("[A-Za-z]", re.sub("|".join(_SEPARATOR_BEFORE), "", pattern)):
        raise ValueError(
            f"{pattern!r} has fields other than {', '.join(_SEPARATOR_BEFORE)}"
        )
    return (
        r"\A"
        + "".join(r"\d" if char.isalpha() else re.escape(char) for char in pattern)
        + r"\z"
    )


def _reorder_datetime_parts(text: Column, pattern: str) -> Column:
    if _ISO.startswith(pattern):
        return text
    parts = []
    for field, separator in _SEPARATOR_BEFORE.items():
        if field in pattern:
            parts += [
                F.lit(separator),
                F.substring(text, pattern.index(field) + 1, len(field)),
            ]
    return F.concat(*parts)
