"""Expressions that inspect raw CSV lines using the same rules as Spark's CSV reader."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted field extends to its closing quote, or to the end of the line if unterminated.
# Possessive quantifiers avoid a backtracking stack on very long fields.
_QUOTED_FIELD = r'(?s)"(?<![^,]")(?:[^"\\]++|\\.?)*+"?'


def is_record(line: str) -> Column:
    """Return false for whitespace-only lines, which the CSV reader skips."""
    return F.col(line).rlike(r"[^\x00-\x20]")


def count_fields(line: str) -> Column:
    """Count the fields in the line, including empty ones."""
    text = F.col(line)
    unquoted = F.when(
        text.contains('"'), F.regexp_replace(text, _QUOTED_FIELD, "")
    ).otherwise(text)
    return F.size(F.split(unquoted, ","))


def second_field_equals(line: str, value: str) -> Column:
    """Check whether the second field equals `value`, ignoring case, quoting and padding."""
    padded = f" *{re.escape(value)} *"
    return F.col(line).rlike(
        rf'(?i)\A(?:{_QUOTED_FIELD})?+[^,]*+,(?:{padded}|"{padded}")(?![^,])'
    )
