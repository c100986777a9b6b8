"""Prefilter wide rows before a shuffle that needs only a subset of their keys.

The relevant keys are computed from the key columns alone and broadcast as a bounded-size bitmap
(a single-hash Bloom filter). It has false positives but no false negatives, so matching rows still
need an exact check. A fuller bitmap prunes fewer rows but never affects correctness.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.sources.scratch import materialize

WORDS = 2**20


@dataclass(frozen=True)
class Sieve:
    """A bitmap filter on the `key` columns, which must have the same types in every DataFrame."""

    key: Sequence[str]
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "Sieve":
        """Build a filter for all keys in `rows`."""
        return cls._marking(_hash_keys(rows, key), key)

    @classmethod
    def of_repeated(cls, rows: DataFrame, key: Sequence[str]) -> "Sieve":
        """Build a filter for the duplicate keys in `rows`."""
        return cls._marking(
            _hash_keys(rows, key).groupBy("hash").count().where("count > 1"), key
        )

    @classmethod
    def of_shared(
        cls, left: DataFrame, right: DataFrame, key: Sequence[str]
    ) -> "Sieve":
        """Build a filter for the keys present on both sides, treating nulls as equal."""
        hash_dfs = [_hash_keys(rows, key).distinct() for rows in (left, right)]
        return cls._marking(hash_dfs[0].join(hash_dfs[1].hint("merge"), "hash"), key)

    def computed(self) -> "Sieve":
        """Return a copy with the bitmap materialized, to keep downstream query plans small."""
        return Sieve(self.key, materialize(self.words))

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key may be in the filter, including false positives."""
        return self._sift(rows, True)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key is definitely not in the filter."""
        return self._sift(rows, False)

    @classmethod
    def _marking(cls, hashes_df: DataFrame, key: Sequence[str]) -> "Sieve":
        word_index, bitmask = _place(F.col("hash"))
        return cls(
            key,
            hashes_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            ),
        )

    def _sift(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        word_index, bitmask = _place(F.xxhash64(*self.key))
        is_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) != 0
        joined_df = rows.join(
            F.broadcast(self.words), word_index == F.col("_word"), "left"
        )
        return joined_df.where(is_match if keep_matches else ~is_match).drop(
            "_word", "_bits"
        )


def _hash_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(F.xxhash64(*key).alias("hash"))


def _place(key_hash: Column) -> tuple[Column, Column]:
    """Return a word index from the hash's low bits and a single-bit mask from its top six bits."""
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    return key_hash.bitwiseAND(WORDS - 1), bitmask
