"""Predicates and normalization functions for string columns."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_ACCENTED = "".join(map(chr, range(ord("à"), ord("ž") + 1)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def is_non_empty(column: str | Column) -> Column:
    """Check whether a string is non-empty. Null input yields null, which filters treat as false."""
    return F.octet_length(column) > 0


def has_non_space_chars(column: str | Column) -> Column:
    """Check for any non-space character. Tabs and non-breaking spaces count as non-space."""
    return is_non_empty(F.trim(column))


def trim_upper(column: str | Column) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return F.upper(F.trim(column))


def diagnosis_category(code: str | Column) -> Column:
    """Return the ICD-10 category of a diagnosis code (the three characters before the dot)."""
    return F.substring(code, 1, 3)


def safe_folder_name(value: Column) -> Column:
    """Return a folder name that is unique to the value and valid on every file system.

    Short lowercase IDs stay readable. Any other value is replaced by its SHA-256 digest, which is
    too long to collide with such an ID.
    """
    return F.when(value.rlike(r"\A[a-z0-9_-]{1,63}\z"), value).otherwise(
        F.sha2(value, 256)
    )


def parent_folder(path: str | Column) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has none."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def file_name(path: str | Column) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def normalize_text(column: str | Column) -> Column:
    """Normalize text to lowercase words without Latin accents, separated by single spaces."""
    unaccented = F.translate(F.lower(column), _ACCENTED, _UNACCENTED)
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def strip_note(column: str | Column) -> Column:
    """Remove the free-text note that staff append to a category after a dash or in parentheses."""
    return F.regexp_replace(column, r"(?s) (?:- |\().*", "")


def normalize_category(column: str) -> Column:
    """Normalize a category's case and punctuation, and remove any appended note."""
    return normalize_text(strip_note(column))
