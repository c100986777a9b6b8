"""Edit-distance similarity self-join that avoids all-pairs comparison in large blocks.

A block that fits in one task is shuffled once, and most of its pairs are pruned using a character
bitmask per string. Larger blocks are joined on signatures, generated so that any two similar
strings share at least one. Every candidate pair is verified, so the result is exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import pairs_sharing_a_key, with_group_totals

# Up to this block size, comparing strings directly is cheaper than computing signatures.
SMALL_BLOCK_SIZE = 32

# Up to this block size, comparing character bitmasks is cheaper than shuffling signatures.
TASK_BLOCK = 8_192

# Deletion signatures are the most selective, but their count grows polynomially with length.
SHORT_TEXT_LENGTH = 40


def find_similar_texts(
    rows: DataFrame, block_keys: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """Return pairs `text_a` < `text_b` within a block whose `distance` is at most `max_edits`."""
    distinct_df = rows.select(*block_keys, F.col(text).alias("text")).distinct()
    texts_df = with_group_totals(
        distinct_df, block_keys, F.count("*").alias("block_size")
    )
    small_blocks_df = texts_df.where(F.col("block_size").between(2, TASK_BLOCK))
    large_blocks_df = texts_df.where(F.col("block_size") > TASK_BLOCK).drop(
        "block_size"
    )
    signature_pairs_df = _pair_by_signature(
        large_blocks_df, block_keys, max_edits
    ).withColumn("is_candidate", F.lit(True))
    distances_df = signature_pairs_df.unionByName(
        _pair_within_blocks(small_blocks_df, block_keys, max_edits)
    ).select(
        *block_keys,
        F.least("a", "b").alias("text_a"),
        F.greatest("a", "b").alias("text_b"),
        F.when(F.col("is_candidate"), F.levenshtein("a", "b", max_edits)).alias(
            "distance"
        ),
    )
    return distances_df.where("distance >= 0")


def _pair_within_blocks(
    texts_df: DataFrame, block_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Self-join each block into pairs `a`, `b`, flagging possible matches once as `is_candidate`.

    An edit removes at most one character from a string's character set and adds at most one.
    """
    char_bitmask = F.expr(
        "aggregate(split(text, ''), 0L, (bits, one) -> bits | shiftleft(1L, ascii(one) % 64))"
    )
    filter_bitmask = F.when(
        F.col("block_size") > SMALL_BLOCK_SIZE, char_bitmask
    ).otherwise(0)
    texts_df = texts_df.where(F.col("text").isNotNull()).select(
        *block_keys, "text", filter_bitmask
    )
    left = texts_df.toDF(*block_keys, "a", "set_a")
    right = texts_df.toDF(*block_keys, "b", "set_b")
    is_candidate = F.expr(f"bit_count(set_a ^ set_b) <= {2 * max_edits} AND a < b")
    pairs_df = left.join(right.hint("merge"), list(block_keys))
    return pairs_df.select(*block_keys, "a", "b", is_candidate.alias("is_candidate"))


def _pair_by_signature(
    texts_df: DataFrame, block_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return the distinct string pairs `a`, `b` within a block that share a signature."""
    texts_df = texts_df.withColumn("id", F.xxhash64(*block_keys, "text"))
    length = F.length("text")
    signatures_df = _deletion_signatures(
        texts_df.where(length <= SHORT_TEXT_LENGTH), max_edits
    ).unionByName(
        _segment_signatures(
            texts_df.where(length > SHORT_TEXT_LENGTH - max_edits), max_edits
        )
    )
    # Each string has many signatures, so shuffle only the signature hash and the string ID.
    return (
        pairs_sharing_a_key(
            signatures_df.select(F.xxhash64(*block_keys, "variant"), "id")
        )
        .toDF("id_a", "id_b")
        .join(texts_df.toDF(*block_keys, "a", "id_a"), "id_a")
        .join(texts_df.toDF(*block_keys, "b", "id_b"), ["id_b", *block_keys])
        .select(*block_keys, "a", "b")
    )


def _deletion_signatures(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate every variant of each string with up to `max_edits` characters deleted.

    Deleting the edited characters from two similar strings yields the same variant.
    """
    variants_df = texts_df.withColumns({"variant": F.col("text"), "at": F.lit(1)})
    for _ in range(max_edits):
        positions = F.sequence("at", F.length("variant") + 1)
        variants_df = variants_df.withColumn("at", F.explode(positions))
        variants_df = variants_df.withColumn(
            "variant", F.overlay("variant", F.lit(""), "at", 1)
        )
    return variants_df.drop("at")


def _segment_signatures(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate segments at every shift, for each string's length and up to `max_edits` shorter.

    When split into `max_edits + 1` segments, the shorter of two similar strings has an unedited
    segment that appears at a nearby offset in the longer one (Li et al., Pass-Join, VLDB 2011).
    """
    num_segments = max_edits + 1

    def explode_range(first: Column | int, last: Column | int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    segment_length = F.floor(F.col("size") / num_segments).cast("int")
    start = F.col("part") * segment_length + F.col("shift") + 1
    segment = F.substring("text", start, segment_length)
    return (
        texts_df.withColumn(
            "size", explode_range(F.length("text") - max_edits, F.length("text"))
        )
        .withColumn("part", explode_range(0, max_edits))
        .withColumn("shift", explode_range(-max_edits, max_edits))
        .where(start >= 1)
        .select(
            *texts_df.columns,
            F.concat_ws(":", "size", "part", segment).alias("variant"),
        )
    )
