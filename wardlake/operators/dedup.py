"""Detect duplicate keys and deduplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_column`.

    Spark also applies this limit in every map task, so a hot key shuffles at most `limit` rows
    per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).where(
        F.col(rank_column) <= limit
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key by `order_by`. Null key values are treated as equal."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `count`."""
    return df.groupBy(*keys).count().where("count > 1")


def reconcile_dedup_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the row counts before and after deduplication and their difference."""
    rows_before = F.coalesce(F.sum("count"), F.lit(0))
    rows_after = F.count("*")
    key_counts_df = df.groupBy(*keys).count()
    return key_counts_df.agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_removed"),
    )
