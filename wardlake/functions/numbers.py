"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: str | Column, count: str | Column) -> Column:
    """Return `total / count` rounded to two decimals (HALF_UP), or null if `count` is zero."""
    return F.round(F.try_divide(total, count), 2)
