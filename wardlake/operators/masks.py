"""Column masking based on group membership."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField


@dataclass(frozen=True)
class Mask:
    """A SQL literal replacing every value of a type, including null, for unauthorized readers."""

    name: str
    sql_type: str
    replacement: str


STRING_MASK = Mask("mask_string", "string", "'REDACTED'")
DATE_MASK = Mask("mask_date", "date", "NULL")
MASKS = {mask.name: mask for mask in (STRING_MASK, DATE_MASK)}


def resolve_mask(field: StructField, mask_name: str) -> Mask | None:
    """Return the named mask, or None if it is unknown or does not match the field's type."""
    mask = MASKS.get(mask_name)
    return mask if mask and mask.sql_type == field.dataType.simpleString() else None


def is_member(members_df: DataFrame, principal: str, group: str) -> Column:
    """Check whether `members_df` lists the principal in the group. Evaluated once per query."""
    is_match = (F.col("principal") == principal) & (F.col("group_name") == group)
    return members_df.where(is_match).exists()


def apply_masks(
    df: DataFrame, bindings: Mapping[str, str], is_authorized: Column
) -> DataFrame:
    """Mask the columns in `bindings` (column name to mask name) unless `is_authorized` is true.

    An unknown or incompatible mask yields null, so an invalid binding never exposes a value.
    Bindings for missing columns are ignored. Downstream filters and aggregates see masked values.
    """
    masked_columns = {}
    for field in df.schema:
        if field.name in bindings:
            mask = resolve_mask(field, bindings[field.name])
            value_if_authorized = F.when(F.col("_authorized"), F.col(field.name))
            masked_columns[field.name] = (
                value_if_authorized.otherwise(F.expr(mask.replacement))
                if mask
                else value_if_authorized
            )
    return (
        df.withColumn("_authorized", is_authorized)
        .withColumns(masked_columns)
        .drop("_authorized")
    )
