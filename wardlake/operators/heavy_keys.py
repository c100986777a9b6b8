"""Detect hot keys without shuffling a count for every key.

Keys are hashed into a much smaller number of buckets, and rows are counted per bucket. A bucket's
count is an upper bound on the count of any key in it, so there are no false negatives.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardlake.operators.joins import join_lookup

CELLS = 2**16

# A bucket is hot if its row count exceeds both MIN_HOT_ROWS and HOT_FACTOR times the mean.
MIN_HOT_ROWS = 20_000
HOT_FACTOR = 8

# Maximum rows of a single key per task. Larger tables use more buckets to stay within this limit.
MAX_TASK_ROWS = 2_000_000


class HotBuckets(NamedTuple):
    """Row `counts` of the buckets exceeding `task_rows`. `cells` is the total number of buckets."""

    counts: dict[int, int]
    cells: int
    task_rows: int


def key_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Return the hash bucket for a row's key."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def find_hot_buckets(rows: DataFrame, keys: Sequence[str]) -> HotBuckets:
    """Find the hash buckets with too many rows for a single task."""
    observation, num_buckets = Observation(), CELLS
    counts_df = (
        rows.groupBy(key_bucket(keys, num_buckets))
        .count()
        .observe(observation, F.sum("count").alias("rows"))
    )
    large_buckets = dict(counts_df.where(F.col("count") > MIN_HOT_ROWS).collect())
    if not large_buckets:
        return HotBuckets({}, num_buckets, MIN_HOT_ROWS)
    rows_per_task = max(
        MIN_HOT_ROWS, HOT_FACTOR * observation.get["rows"] // num_buckets
    )
    if rows_per_task > MAX_TASK_ROWS:
        num_buckets, rows_per_task = (
            HOT_FACTOR * observation.get["rows"] // MAX_TASK_ROWS,
            MAX_TASK_ROWS,
        )
        counts_df = rows.groupBy(key_bucket(keys, num_buckets)).count()
        large_buckets = dict(counts_df.where(F.col("count") > rows_per_task).collect())
    hot_buckets = {
        bucket: count
        for bucket, count in large_buckets.items()
        if count > rows_per_task
    }
    return HotBuckets(hot_buckets, num_buckets, rows_per_task)


def find_frequent_keys(
    rows: DataFrame, keys: Sequence[str], min_count: float
) -> DataFrame:
    """Return every key that has at least `min_count` rows, with its exact `count`.

    A second pass counts only the keys in buckets that reached `min_count`.
    """
    bucketed_df = rows.select(*keys, key_bucket(keys, CELLS).alias("cell"))
    is_frequent = F.col("count") >= min_count
    frequent_buckets_df = (
        bucketed_df.groupBy("cell").count().where(is_frequent).select("cell")
    )
    candidates_df = join_lookup(bucketed_df, frequent_buckets_df, ["cell"], "left_semi")
    return candidates_df.groupBy(*keys).count().where(is_frequent)
