"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each text's signature has m small bands ("collections"), and every pair of bands is the key of one
hash table (Andoni and Indyk 2006). This gives m(m-1)/2 tables for the cost of computing m bands.

Buckets are never expanded into all pairs. Members are first verified against the bucket's centre,
which resolves nearly all buckets. Members of buckets that still span several groups then go through
an exact prefix filter (Xiao et al. 2008), which finds any remaining edges between those groups.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.arrays import splitmix64, segment_ids
from wardlake.llm.batches import Columns, map_chunks
from wardlake.llm.frames import (
    temp_column_name,
    store,
    materialize_and_count,
    text_bytes,
    text_digest,
)
from wardlake.llm.shingles import shingle_hashes, shingle_set
from wardlake.operators.components import connected_components
from wardlake.sources import scratch

_SHINGLES_PER_STEP = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters.

    Texts match if the Jaccard similarity of their shingle sets is at least `percent` / 100. A pair
    exactly at the threshold collides in no hash table with probability below `miss_rate`.
    """

    percent: int = 80
    shingle_words: int = 5
    hashes_per_collection: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "the threshold must be in (0, 100] and the miss rate in (0, 1)"
            )

    @property
    def collections(self) -> int:
        """Minimum number of bands for a matching pair to collide on two, within `miss_rate`."""
        collision_prob = (self.percent / 100) ** self.hashes_per_collection
        return next(
            m
            for m in count(2)
            if (1 - collision_prob) ** (m - 1) * (1 + (m - 1) * collision_prob)
            <= self.miss_rate
        )

    def is_met(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether two sets sharing `overlap` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the minimum `doc_id` in the connected component, and that document is kept.
    Every match is verified on the full shingle sets. Texts that are null or have no words never
    match. Rows with the same `doc_id` are treated separately; `component_id` is null only if every
    member's `doc_id` is null. Other columns are ignored.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _assign_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per group, even if several rows share the minimum `doc_id`."""
    key_col = temp_column_name()

    def build_row_key(digest: Column) -> Column:
        return F.struct(
            F.col("doc_id").cast("long").alias("id"), digest.alias("digest")
        )

    assigned_df = _assign_groups(docs, similarity)
    canonical_df = assigned_df.where("doc_id <=> component_id AND digest = kept_digest")
    canonical_df = canonical_df.select(build_row_key(F.col("digest")).alias(key_col))
    retained_df = docs.withColumn(key_col, build_row_key(text_digest())).join(
        canonical_df, key_col, "left_semi"
    )
    return retained_df.dropDuplicates([key_col]).drop(key_col)


@scratch.scope()
def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `digest` and `n_shingles`, with its canonical id and digest."""
    signatures_df = store(_compute_signatures(docs, similarity))
    distinct_texts = signatures_df.where("size > 0").groupBy(
        "digest", "size", "collections"
    )
    distinct_texts = distinct_texts.agg(F.min("doc_id").alias("doc_id"))
    nodes = store(distinct_texts.withColumn("node", F.monotonically_increasing_id()))

    star_pairs_df = _stars(nodes)
    candidate_nodes_df = star_pairs_df.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    candidate_digests_df = store(
        nodes.join(candidate_nodes_df, "node").select("digest", "node")
    )
    texts_df = docs.select(text_digest().alias("digest"), text_bytes().alias("text"))
    texts_df = store(
        texts_df.dropDuplicates(["digest"])
        .join(candidate_digests_df, "digest")
        .select("node", "text")
    )

    edges_df = store(_verify_candidate_pairs(star_pairs_df, texts_df, similarity))
    groups_df = connected_components(edges_df)
    cross_group_pairs_df = store(
        _find_cross_group_candidates(
            _find_cross_group_members(star_pairs_df, groups_df), texts_df, similarity
        )
    )
    new_edges_df, num_new_edges = materialize_and_count(
        _verify_candidate_pairs(cross_group_pairs_df, texts_df, similarity)
    )
    if num_new_edges:
        groups_df = connected_components(edges_df.union(new_edges_df))

    members_df = store(
        _with_group(
            nodes.select("node", "digest", "doc_id"), "node", groups_df, "group"
        )
    )
    canonical_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias(
        "least"
    )
    canonical_df = members_df.join(
        store(members_df.groupBy("group").agg(canonical_doc)), "group"
    )
    assigned_df = signatures_df.join(
        canonical_df.select("digest", "least"), "digest", "left"
    ).select(
        "doc_id",
        "digest",
        F.col("size").alias("n_shingles"),
        F.coalesce("least.doc_id", "doc_id").alias("component_id"),
        F.coalesce("least.digest", "digest").alias("kept_digest"),
    )
    return scratch.promote_to_parent_scope(store(assigned_df))


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `digest`, shingle set `size` and band hashes (`collections`)."""
    shape = (similarity.collections, similarity.hashes_per_collection)
    seeds = splitmix64(np.arange(np.prod(shape)))
    permutations = (seeds.astype(np.uint32) | np.uint32(1))[:, None]

    def minhash_chunk(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = shingle_hashes(
            chunk["text"].to_pylist(), similarity.shingle_words
        )
        minhashes = np.full((len(shingle_sets), len(seeds)), 2**32 - 1, np.uint32)
        for signature, shingles in zip(minhashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                shingle_batch = shingles[start : start + _SHINGLES_PER_STEP].astype(
                    np.uint32
                )
                np.minimum(
                    signature, (permutations * shingle_batch).min(axis=1), out=signature
                )
        band_hashes = (
            splitmix64(minhashes + seeds).reshape(-1, *shape).sum(axis=2).view(np.int64)
        )
        return {
            "doc_id": chunk["doc_id"],
            "digest": chunk["digest"],
            "size": [len(shingles) for shingles in shingle_sets],
            "collections": list(band_hashes),
        }

    input_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest().alias("digest"),
        text_bytes().alias("text"),
    )
    return map_chunks(
        input_df,
        minhash_chunk,
        "doc_id long, digest binary, size long, collections array<long>",
    )


@scratch.scope()
def _stars(nodes: DataFrame) -> DataFrame:
    """Return the distinct pairs of a bucket's centre `a` and another member `b`, across all tables.

    A band hash unique to one text cannot be half of a shared bucket key, so it is filtered out
    first. The centre is the member with the most band collisions with other texts.
    """
    bands_df = nodes.select("node", F.explode("collections").alias("half"))
    shared_bands_df = store(bands_df.groupBy("half").count().where("count > 1"))
    bands_by_node = bands_df.join(shared_bands_df, "half").groupBy("node")
    bands_by_node = bands_by_node.agg(
        F.sort_array(F.collect_list("half")).alias("halves"),
        F.sum("count").alias("agreement"),
    )
    first_bands_df = bands_by_node.select(
        "*", F.posexplode("halves").alias("place", "first")
    )
    remaining_bands = F.slice("halves", F.col("place") + 2, F.size("halves"))
    entries_df = first_bands_df.select(
        "node", "agreement", "first", F.explode(remaining_bands).alias("second")
    )
    entries_df = store(
        entries_df.select(
            F.xxhash64("first", "second").alias("key"), "node", "agreement"
        )
    )

    buckets_df = entries_df.groupBy("key").agg(
        F.count("*").alias("members"),
        F.max(F.struct("agreement", "node"))["node"].alias("a"),
    )
    centres_df = store(buckets_df.where("members > 1").select("key", "a"))
    pairs_df = (
        entries_df.join(centres_df, "key")
        .select("a", F.col("node").alias("b"))
        .where("a <> b")
    )
    return scratch.promote_to_parent_scope(store(pairs_df.distinct()))


def _verify_candidate_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs (`a`, `b`) that meet the threshold, comparing shingles rather than hashes."""

    def compute_overlap(chunk: pa.RecordBatch) -> Columns:
        get_shingles = lru_cache(maxsize=4)(
            lambda text: shingle_set(text, similarity.shingle_words)
        )
        shingle_sets = (
            map(get_shingles, chunk[column].to_pylist())
            for column in ("text_a", "text_b")
        )
        sizes = np.array(
            [(len(a & b), len(a), len(b)) for a, b in zip(*shingle_sets)]
        ).T
        return dict(
            zip(("shared", "size_a", "size_b"), sizes), a=chunk["a"], b=chunk["b"]
        )

    text_pairs_df = pairs_df.join(texts_df.toDF("a", "text_a"), "a").join(
        texts_df.toDF("b", "text_b"), "b"
    )
    overlaps_df = map_chunks(
        text_pairs_df,
        compute_overlap,
        "a long, b long, shared long, size_a long, size_b long",
    )
    is_match = similarity.is_met(F.col("shared"), F.col("size_a"), F.col("size_b"))
    return overlaps_df.where(is_match).select("a", "b")


def _with_group(
    rows: DataFrame, node: str, groups_df: DataFrame, name: str
) -> DataFrame:
    return rows.join(groups_df.toDF(node, name), node, "left").withColumn(
        name, F.coalesce(name, node)
    )


def _find_cross_group_members(
    star_pairs_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Return the `node` and `group` of all members of buckets that span several groups."""
    labelled_df = _with_group(
        _with_group(star_pairs_df, "a", groups_df, "group_a"), "b", groups_df, "group_b"
    )
    centres_df = store(labelled_df.where("group_a <> group_b").select("a").distinct())
    members_df = star_pairs_df.join(centres_df, "a").select(
        F.explode(F.array("a", "b")).alias("node")
    )
    return store(_with_group(members_df.distinct(), "node", groups_df, "group"))


def _find_cross_group_candidates(
    members_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs (`a`, `b`) covering every match between members of different groups.

    Uses prefix filtering: with shingles sorted rarest first, the overlap of two sets is bounded by
    the number of shingles each has from their first common one onward. For each shingle, pairs
    within its largest group are never generated.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = shingle_hashes(
            chunk["text"].to_pylist(), similarity.shingle_words
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        row_indices = segment_ids(sizes)
        id_columns = {name: chunk[name].take(row_indices) for name in ("node", "group")}
        return {
            **id_columns,
            "size": sizes[row_indices],
            "shingle": np.concatenate(shingle_sets).view(np.int64),
        }

    schema = "node long, group long, size long, shingle long"
    shingles_df = store(
        map_chunks(members_df.join(texts_df, "node"), explode_shingles, schema)
    )
    shared_shingles_df = store(
        shingles_df.groupBy("shingle").count().where("count > 1")
    )
    suffix_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    size, suffix_length = F.col("size"), F.col("rest")
    ranked_df = shingles_df.join(shared_shingles_df, "shingle")
    ranked_df = ranked_df.withColumn(
        "rest", F.row_number().over(suffix_window).cast("long")
    )
    prefixes_df = store(
        ranked_df.where(similarity.is_met(suffix_length, size, suffix_length)).drop(
            "count"
        )
    )

    group_stats_df = prefixes_df.groupBy("shingle", "group").agg(
        F.count("*").alias("members"), F.min(size).alias("size")
    )
    shingle_stats_df = group_stats_df.groupBy("shingle").agg(
        F.count("*").alias("groups"),
        F.min(size).alias("least_size"),
        F.max(F.struct("members", "group"))["group"].alias("largest"),
    )
    candidates_df = prefixes_df.join(
        store(shingle_stats_df.where("groups > 1")), "shingle"
    )
    candidates_df = store(
        candidates_df.where(similarity.is_met(suffix_length, size, F.col("least_size")))
    )

    def alias_join_side(rows: DataFrame, name: str) -> DataFrame:
        aliased_cols = [
            F.col(column).alias(f"{column}_{name}")
            for column in ("group", "size", "rest")
        ]
        return rows.select("shingle", F.col("node").alias(name), *aliased_cols)

    can_match = similarity.is_met(
        F.least("rest_a", "rest_b"), F.col("size_a"), F.col("size_b")
    )
    return (
        alias_join_side(candidates_df.where("group <> largest"), "a")
        .join(alias_join_side(candidates_df, "b"), "shingle")
        .where((F.col("group_a") != F.col("group_b")) & can_match)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
