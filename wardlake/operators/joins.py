"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardlake.operators.sieve import Sieve
from wardlake.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20

# Key sets above this size are broadcast as a bitmap filter (`Sieve`), using one bit per key.
SIEVE_BYTES = 8 * 2**20

_BYTES_PER_FIELD = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def as_lookup(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if the estimated size is within `max_bytes`.

    Larger lookups use a sort-merge join. They still need materializing: adaptive query execution
    (AQE) splits a skewed partition only when both sides come directly from a shuffle, which is not
    the case after an aggregation on the join key.
    """
    materialized_df, size_bytes = _materialize_with_size(rows)
    return (
        F.broadcast(materialized_df)
        if size_bytes <= max_bytes
        else materialized_df.hint("merge")
    )


def _materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in rows.columns])
    row_bytes = F.octet_length(row_text) + _BYTES_PER_FIELD * len(rows.columns)
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    return materialized_df, observation.get["bytes"] or 0


@dataclass(frozen=True)
class KeySet:
    """Materialized `keys` and their estimated `size` in bytes, used to filter large tables."""

    keys: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "KeySet":
        """Build a key set from the `key` columns of `rows`."""
        return cls(*_materialize_with_size(rows.select(*key)))

    def matching(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to these keys with a null-safe semi join, shuffling few unmatched rows."""
        keys_df, key = self.keys, self.keys.columns
        if self.size <= SIEVE_BYTES:
            return join_null_safe(rows, F.broadcast(keys_df), key, "left_semi")
        if rows.select(*key).dtypes == keys_df.dtypes:
            bitmap_filter = Sieve.of_shared(rows, keys_df, key)
            rows = bitmap_filter.caught(rows)
            keys_df = bitmap_filter.caught(keys_df)
        return join_null_safe(rows, keys_df.hint("merge"), key, "left_semi")


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup_df` (one row per key) without sending a hot key to a single task."""
    return join_null_safe(rows, as_lookup(lookup_df), keys, how)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding the single task per group that a window needs."""
    rows = materialize(rows)
    return join_lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def pairs_sharing_a_key(entries_df: DataFrame, tile_rows: int = 1_000) -> DataFrame:
    """Return distinct ID pairs `a` < `b` that share a key. `entries_df` has columns (key, ID).

    The pair count is quadratic in a key's row count, which AQE does not account for. Keys with more
    than `tile_rows` rows are salted into chunks of about that size, and each chunk pair is joined
    separately.
    """
    entries_df = entries_df.toDF("key", "id")
    num_chunks = F.coalesce("parts", F.lit(1))
    chunk_counts_df = entries_df.groupBy("key").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    salted_df = entries_df.join(
        as_lookup(chunk_counts_df.where("parts > 1")), "key", "left"
    ).select(
        "key",
        "id",
        F.pmod(F.xxhash64("id"), num_chunks),
        F.explode(F.sequence(F.lit(0), num_chunks - 1)),
    )
    # The planner's size estimate ignores exploded rows, so it might broadcast without the hint.
    left = salted_df.toDF("key", "a", "row", "column")
    right = salted_df.toDF("key", "b", "column", "row")
    pairs_df = left.join(right.hint("merge"), ["key", "row", "column"])
    return pairs_df.where("a < b").select("a", "b").distinct()


def expand_pairs(pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Expand matched groups of identical items into pairs of their members.

    `pairs_df` has `group_a`, `group_b` and any other columns; a group may be paired with itself.
    `members_df` has `group` and `member`. The result has `member_a` < `member_b`. This is the only
    step that scales with the product of the group sizes, as the output does, so it repartitions
    first.
    """
    pairs_df = materialize(pairs_df)
    matched_groups_df = pairs_df.select(
        F.explode(F.array("group_a", "group_b")).alias("group")
    ).distinct()
    members_df = as_lookup(
        join_lookup(members_df, matched_groups_df, ["group"], "left_semi")
    )

    def alias_members(side: str) -> DataFrame:
        return members_df.withColumnsRenamed({"group": f"group_{side}", "member": side})

    num_partitions = pairs_df.sparkSession.sparkContext.defaultParallelism
    return (
        pairs_df.join(alias_members("a"), "group_a")
        .repartition(num_partitions, "a")
        .join(alias_members("b"), "group_b")
        .where("group_a <> group_b OR a < b")
        .withColumns({"member_a": F.least("a", "b"), "member_b": F.greatest("a", "b")})
        .drop("group_a", "group_b", "a", "b")
    )
