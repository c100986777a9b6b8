"""Find near-duplicate sets using MinHash locality-sensitive hashing (LSH).

Identical sets are first deduplicated by fingerprint. MinHash banding then generates candidate
pairs of distinct sets, and each candidate's similarity is computed exactly. No set is ever
collected in a single task, since fingerprints and MinHash values are both ordinary aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.hashing import multiset_fingerprint
from wardlake.operators.joins import as_lookup, expand_pairs, pairs_sharing_a_key
from wardlake.sources.scratch import materialize

# A pair with similarity s becomes a candidate with probability 1 - (1 - s ** 5) ** 18. That is
# above 99.9% for s >= 0.8 and below 1% for s <= 0.2.
BANDS = 18
HASHES_PER_BAND = 5


def find_similar_sets(elements_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return set pairs `member_a` < `member_b` with Jaccard `similarity` >= `min_similarity`.

    `elements_df` has `member` (the set ID) and `element`. Duplicate elements are allowed.
    """
    elements_df = materialize(elements_df.select("member", "element").distinct())
    sets_df = materialize(_compute_signatures(elements_df))
    distinct_sets_df = sets_df.groupBy("group", "size", "bands").agg(
        F.min("member").alias("member"), F.count("*").alias("copies")
    )
    distinct_sets_df = materialize(distinct_sets_df)

    scored_pairs_df = _compute_jaccard_similarity(
        _find_candidate_pairs(distinct_sets_df, min_similarity), elements_df
    )
    exact_matches_df = distinct_sets_df.where("copies > 1").select(
        "group", "group", F.lit(1.0)
    )
    pairs_df = scored_pairs_df.where(F.col("similarity") >= min_similarity).union(
        exact_matches_df
    )
    return expand_pairs(pairs_df, sets_df.select("group", "member"))


def _compute_signatures(elements_df: DataFrame) -> DataFrame:
    def build_band_sql(band_index: int) -> str:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        return f"xxhash64({', '.join(f'min(xxhash64({seed}, element))' for seed in seeds)})"

    return elements_df.groupBy("member").agg(
        multiset_fingerprint("element").alias("group"),
        F.count("*").alias("size"),
        F.array(
            *[F.expr(build_band_sql(band_index)) for band_index in range(BANDS)]
        ).alias("bands"),
    )


def _find_candidate_pairs(sets_df: DataFrame, min_similarity: float) -> DataFrame:
    # Skip sets too small to reach the threshold even against a superset with one extra element.
    sets_df = sets_df.where(F.col("size") / (F.col("size") + 1) >= min_similarity)
    pairs_df = pairs_sharing_a_key(sets_df.select(F.explode("bands"), "member"))
    pairs_df = pairs_df.toDF("member_a", "member_b")
    metadata_columns = ["group", "member", "size"]
    for side in "ab":
        metadata_df = sets_df.select(
            *[F.col(name).alias(f"{name}_{side}") for name in metadata_columns]
        )
        pairs_df = pairs_df.join(metadata_df, f"member_{side}")
    size_ratio = F.least("size_a", "size_b") / F.greatest("size_a", "size_b")
    return pairs_df.where(size_ratio >= min_similarity)


def _compute_jaccard_similarity(
    candidates_df: DataFrame, elements_df: DataFrame
) -> DataFrame:
    left, right = (
        elements_df.withColumnRenamed("member", f"member_{side}") for side in "ab"
    )
    intersection_sizes_df = (
        left.join(as_lookup(candidates_df), "member_a")
        .join(right, ["element", "member_b"], "left_semi")
        .groupBy("group_a", "group_b", "size_a", "size_b")
        .count()
    )
    similarity = F.col("count") / (F.col("size_a") + F.col("size_b") - F.col("count"))
    return intersection_sizes_df.select(
        "group_a", "group_b", similarity.alias("similarity")
    )
