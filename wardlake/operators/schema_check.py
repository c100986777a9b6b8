"""Validate a table's columns against an expected schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

_TYPE_FAMILIES = {
    "string": "string",
    "date": "date",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp",
    "int": "int",
}


class ColumnCheck(NamedTuple):
    """Validation result for one column. `status` is `ok`, `wrong_type` or `missing`."""

    column_name: str
    expected_type: str
    actual_type: str | None
    status: str


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def check_schema(actual: StructType, expected: StructType) -> list[ColumnCheck]:
    """Check each expected column, ignoring nullability, order, time zones and extra columns."""
    actual_types = {field.name: field.dataType for field in actual}
    return [
        _check_column(field.name, field.dataType, actual_types.get(field.name))
        for field in expected
    ]


def require_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Return `df` if it matches `expected`; otherwise raise `SchemaError` with every mismatch."""
    mismatches = [
        f"{check.column_name} should be {check.expected_type} "
        f"but is {check.actual_type or 'missing'}"
        for check in check_schema(df.schema, expected)
        if check.status != "ok"
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df


def _check_column(
    name: str, expected: DataType, actual: DataType | None
) -> ColumnCheck:
    if actual is None:
        return ColumnCheck(name, _get_type_family(expected), None, "missing")
    is_compatible = (
        actual == expected
        or _get_type_family(actual) == _get_type_family(expected) != "other"
    )
    return ColumnCheck(
        name,
        _get_type_family(expected),
        _get_type_family(actual),
        "ok" if is_compatible else "wrong_type",
    )


def _get_type_family(data_type: DataType) -> str:
    return _TYPE_FAMILIES.get(data_type.simpleString(), "other")
