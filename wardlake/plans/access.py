"""Access control and column masking for patient identifiers.

Masking is not de-identification. The surrogate key is an unsalted hash of the medical record number
and two unmasked columns, and free text may name a patient. `plans.privacy` measures residual risk.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.masks import DATE_MASK, STRING_MASK, apply_masks, is_member
from wardlake.schemas import GROUP_MEMBERS_SCHEMA
from wardlake.sources.frames import collect_bounded, create_local_dataframe

AUTHORIZED_GROUP = "phi_authorized_users"

# The published columns that identify a patient, with their masks.
IDENTIFIER_MASKS = {
    "mrn": STRING_MASK.name,
    "patient_first_name": STRING_MASK.name,
    "patient_last_name": STRING_MASK.name,
    "date_of_birth": DATE_MASK.name,
}

MAX_BINDINGS_PER_TABLE = 10_000


def mask_for_reader(
    df: DataFrame, members_df: DataFrame, reader: str, bindings: Mapping[str, str]
) -> DataFrame:
    """Mask `df` unless `reader` is authorized. Readers not in `members_df` are unauthorized."""
    return apply_masks(df, bindings, is_member(members_df, reader, AUTHORIZED_GROUP))


def redact_identifiers(published_df: DataFrame) -> DataFrame:
    """Mask patient identifiers in the published admissions, as for an unauthorized reader."""
    return apply_masks(published_df, IDENTIFIER_MASKS, F.lit(False))


def get_entitlements(
    members_df: DataFrame, other_readers: Iterable[str] = ()
) -> DataFrame:
    """Return whether each principal in `members_df` or `other_readers` may view identifiers."""
    ungrouped_readers = [(reader, None) for reader in other_readers]
    other_readers_df = create_local_dataframe(
        members_df.sparkSession, ungrouped_readers, GROUP_MEMBERS_SCHEMA
    )
    return (
        members_df.select(*other_readers_df.columns)
        .unionByName(other_readers_df)
        .groupBy(F.col("principal").alias("reader"))
        .agg(
            F.bool_or(F.col("group_name").eqNullSafe(AUTHORIZED_GROUP)).alias(
                "authorized"
            )
        )
    )


def get_mask_bindings(policy_df: DataFrame, layer: str, table_name: str) -> DataFrame:
    """Return the `column_name` and `mask_name` of each policy binding for the given table."""
    is_target_table = (F.col("table_schema") == layer) & (
        F.col("table_name") == table_name
    )
    return policy_df.where(is_target_table).select("column_name", "mask_name")


def load_bindings(policy_df: DataFrame, layer: str, table_name: str) -> dict[str, str]:
    """Collect the result of `get_mask_bindings` into a mapping from column name to mask name."""
    bindings_df = get_mask_bindings(policy_df, layer, table_name)
    return dict(
        collect_bounded(bindings_df, MAX_BINDINGS_PER_TABLE, "masks on one table")
    )
