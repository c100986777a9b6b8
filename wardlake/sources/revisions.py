"""Merge-on-read revisions, stored alongside a base table until compaction.

Each upsert appends a numbered batch of new rows and tombstones for deleted keys. The current row
for a key is its latest revision, or its base table row if it has no revisions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.sieve import Sieve
from wardlake.sources.catalog import quote_name
from wardlake.sources.layout import BATCH_PARTITION_COLUMN

# When revision files exceed this total size, pre-filter for duplicate keys before merging.
SIFTED_BYTES = 8 * 2**20

_DELETED_COLUMN = "_deleted"


def build_revision(
    rows: DataFrame, key: Sequence[str], delete: DataFrame | None
) -> DataFrame:
    """Build a revision batch that deletes the keys in `delete` and then upserts `rows`."""
    upserts_df = rows.withColumn(_DELETED_COLUMN, F.lit(False))
    if delete is None:
        return upserts_df
    tombstones_df = delete.select(*key, F.lit(True).alias(_DELETED_COLUMN))
    return upserts_df.unionByName(tombstones_df, allowMissingColumns=True)


def build_current_rows_sql(
    base: str, revisions: str, columns: Sequence[str], key: Sequence[str]
) -> str:
    """Build SQL that merges the two relations into current rows, using null-safe key equality."""
    select_list, key = ", ".join(map(quote_name, columns)), list(map(quote_name, key))
    join_condition = " AND ".join(f"base.{name} <=> revised.{name}" for name in key)
    return f"""
        SELECT {select_list} FROM {base} AS base LEFT ANTI JOIN {revisions} AS revised ON {join_condition}
        UNION ALL
        SELECT {select_list} FROM (
            SELECT *, row_number() OVER (
                PARTITION BY {", ".join(key)} ORDER BY int({BATCH_PARTITION_COLUMN}) DESC, {_DELETED_COLUMN}
            ) AS _age
            FROM {revisions}
        ) WHERE _age = 1 AND NOT {_DELETED_COLUMN}
    """


def present_rows(
    base: DataFrame, revisions: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the current rows after applying `revisions` to `base`."""
    query = build_current_rows_sql("{base}", "{revisions}", base.columns, key)
    return base.sparkSession.sql(query, base=base, revisions=revisions)


def sifted_present_rows(
    base: DataFrame, revisions: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute `present_rows` for large revisions, skipping the shuffle for single-version keys."""
    if base.select(*key).dtypes != revisions.select(*key).dtypes:
        return present_rows(base, revisions, key)
    duplicate_filter = Sieve.of_repeated(
        base.select(*key).union(revisions.select(*key)), key
    )
    inserts_df = (
        duplicate_filter.passed(revisions)
        .where(~F.col(_DELETED_COLUMN))
        .select(*map(quote_name, base.columns))
    )
    merged_df = present_rows(
        duplicate_filter.caught(base), duplicate_filter.caught(revisions), key
    )
    return duplicate_filter.passed(base).union(inserts_df).union(merged_df)
