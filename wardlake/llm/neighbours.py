"""Approximate nearest neighbour search by cosine, using query-aware LSH (Huang et al. 2015).

For each of many random lines, the index stores the unit vectors sorted by their projection onto it.
A search centres a window on the query's projection on every line and verifies the vectors that
collide in enough windows. The windows are widened until enough neighbours lie within the search
radius (virtual rehashing), which has the effect of wider buckets without rebuilding the index.

Vectors are hash-partitioned into shards of bounded size, each with its own sorted arrays. Every
block of queries is searched against every shard, and the per-shard top-k results are merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.batches import make_importable
from wardlake.llm.frames import store
from wardlake.llm.storage import repartition_for_io
from wardlake.operators.joins import as_lookup

_MIN_RADIUS = 0.25
_RADIUS_GROWTH = 1.4
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionIndex:
    """A sharded LSH index and its random projection parameters.

    `shards` has one row per shard and can be saved as a table.
    """

    shards: DataFrame
    lines: int
    seed: int


def build_index(
    vectors_df: DataFrame, *, lines: int = 128, shard_size: int = 4096, seed: int = 0
) -> CollisionIndex:
    """Index every row of `vec_id` and `embedding`, in shards of about `shard_size` vectors.

    A row is skipped if its id is null, or its vector is null, empty, zero or has a null or
    non-finite component. Duplicate rows are indexed once. Other columns are ignored.
    """
    make_importable(vectors_df.sparkSession)

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        ids, matrix = _unpack_vectors(table.sort_by("id"))
        projections = _project(matrix, lines, seed).T
        sort_order = np.argsort(projections, axis=1, kind="stable").astype(np.int32)
        arrays = (
            ids,
            matrix,
            np.take_along_axis(projections, sort_order, axis=1),
            sort_order,
        )
        columns = [
            *([scalar] for scalar in key),
            *([array.tobytes()] for array in arrays),
        ]
        return pa.table(
            columns, ["dims", "shard", "ids", "vectors", "projections", "order"]
        )

    schema = "dims int, shard long, ids binary, vectors binary, projections binary, order binary"
    vectors_by_shard = _hash_partition_vectors(vectors_df, shard_size, "shard").groupBy(
        "dims", "shard"
    )
    return CollisionIndex(
        store(vectors_by_shard.applyInArrow(build_shard, schema)), lines, seed
    )


def search(
    index: CollisionIndex,
    queries_df: DataFrame,
    k: int,
    *,
    recall: float = 0.98,
    block_size: int = 512,
) -> DataFrame:
    """Return each query's top `k` neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries_df` has the same schema and filtering rules as the input of `build_index`. Each true
    neighbour is found with probability at least `recall`. The score is the exact cosine similarity,
    and ties go to the smaller id. A query is searched against all vectors of the same dimension
    except those with its own id, and returns fewer than `k` rows only if fewer are eligible.
    Queries with the same id are ranked together.
    """
    lines = index.lines
    seed = index.seed
    threshold = collision_threshold(index.lines, recall)

    def search_shard(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
        shard, (ids, matrix) = _Shard(
            shard_table.to_pylist()[0], lines
        ), _unpack_vectors(query_block.sort_by("id"))
        neighbours = [
            {"query_id": query_id, "vec_id": vec_id, "score": score}
            for query_id, vector, query_projections in zip(
                ids, matrix, _project(matrix, lines, seed)
            )
            for vec_id, score in shard.nearest(
                query_id, vector, query_projections, k, threshold
            )
        ]
        return pa.Table.from_pylist(neighbours, _RESULT_SCHEMA)

    query_blocks_df = store(_hash_partition_vectors(queries_df, block_size, "block"))
    cogroup_cols = ["dims", "shard", "block"]
    index_side = index.shards.join(
        as_lookup(query_blocks_df.select("dims", "block").distinct()), "dims"
    )
    query_side = query_blocks_df.join(
        as_lookup(index.shards.select("dims", "shard")), "dims"
    )
    index_side, query_side = (
        repartition_for_io(df, *cogroup_cols).groupBy(*cogroup_cols)
        for df in (index_side, query_side)
    )
    neighbours_df = index_side.cogroup(query_side).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = neighbours_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def collision_threshold(lines: int, recall: float) -> int:
    """Return the highest collision count an in-radius vector reaches with probability `recall`.

    A window extends one radius to either side, and the difference of two projections is normally
    distributed with a standard deviation equal to the distance between the vectors.
    """
    p = math.erf(1 / math.sqrt(2))
    binomial_pmf = (
        math.comb(lines, n) * p**n * (1 - p) ** (lines - n) for n in range(lines + 1)
    )
    return next(n for n, cdf in enumerate(accumulate(binomial_pmf)) if cdf > 1 - recall)


class _Shard:
    def __init__(self, row: dict, lines: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)
        self.norms = _l2_norms(self.vectors)
        sort_order = np.frombuffer(row["order"], np.int32).reshape(lines, -1)
        self.places = np.argsort(sort_order, axis=1).astype(
            np.min_scalar_type(len(self.ids))
        )
        projections = np.frombuffer(row["projections"], np.float32).reshape(lines, -1)
        self.first_radius = _MIN_RADIUS
        self.depths = np.empty_like(self.places)
        self.inside = np.empty(sort_order.shape, np.uint8)

        # Offset each line into a disjoint range so that one binary search covers all lines.
        self.extent = float(np.abs(projections).max()) + 1
        self.shifts = 2 * self.extent * np.arange(lines)
        self.keys = (projections + self.shifts[:, None]).ravel()

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        query_projections: np.ndarray,
        k: int,
        threshold: int,
    ) -> Iterator[tuple[int, float]]:
        unverified = self.ids != query_id
        query_norm = _l2_norms(query)
        radius = self.first_radius
        ids, scores = np.empty(0, np.int64), np.empty(0)
        while unverified.any():
            (candidates,) = np.nonzero(
                unverified & (self._collisions(query_projections, radius) >= threshold)
            )
            unverified[candidates] = False
            cosines = np.einsum("ij,j", self.vectors[candidates], query) / (
                self.norms[candidates] * query_norm
            )
            ids, scores = _select_top_k(
                np.append(ids, self.ids[candidates]), np.append(scores, cosines), k
            )

            kth_distance = (
                math.sqrt(max(2 - 2 * scores[-1], 0)) if len(ids) == k else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * _RADIUS_GROWTH, kth_distance)
        # Warm-start the next query so it skips radii that are far too small for this shard.
        self.first_radius = max(radius / _RADIUS_GROWTH, _MIN_RADIUS)
        return zip(ids, scores)

    def _collisions(self, query_projections: np.ndarray, radius: float) -> np.ndarray:
        """For each vector, count the lines on which its sorted position is within the window."""
        bounds = (query_projections[:, None] + [-radius, radius]).clip(
            -self.extent, self.extent
        )
        positions = np.searchsorted(self.keys, bounds + self.shifts[:, None])
        positions -= len(self.ids) * np.arange(len(query_projections))[:, None]
        low, high = np.hsplit(positions.astype(self.places.dtype), 2)
        # Positions before the window wrap around to large unsigned values and fail the comparison.
        np.subtract(self.places, low, out=self.depths)
        np.less(self.depths, high - low, out=self.inside.view(bool))
        return self.inside.sum(axis=0, dtype=np.min_scalar_type(len(query_projections)))


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    top_indices = np.lexsort((ids, -scores))[:k]
    return ids[top_indices], scores[top_indices]


def _hash_partition_vectors(
    vectors_df: DataFrame, target_size: int, partition_col: str
) -> DataFrame:
    """Hash-partition valid rows (`id`, `vector`, `dims`) into groups of about `target_size`."""

    def is_finite(component: Column) -> Column:
        return F.nvl(F.abs(component) < math.inf, F.lit(False))

    df = vectors_df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = F.forall("vector", is_finite) & F.exists(
        "vector", lambda component: component != 0
    )
    df = df.where(F.col("id").isNotNull() & is_valid).withColumn(
        "dims", F.size("vector")
    )
    partition_counts_df = as_lookup(
        df.groupBy("dims").agg(F.ceil(F.count("*") / target_size).alias("groups"))
    )
    partition_id = F.pmod(F.xxhash64("id", "vector"), F.col("groups"))
    return (
        df.distinct()
        .join(partition_counts_df, "dims")
        .withColumn(partition_col, partition_id)
        .drop("groups")
    )


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors as NumPy arrays.

    Each vector is scaled by a power of two to avoid overflow and underflow when squaring. This does
    not affect cosine similarity.
    """
    matrix = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return table["id"].to_numpy(), np.ldexp(matrix, -exponents)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _project(vectors: np.ndarray, lines: int, seed: int) -> np.ndarray:
    directions = np.random.RandomState(seed).standard_normal((vectors.shape[1], lines))
    return (vectors / _l2_norms(vectors)[:, None] @ directions).astype(np.float32)
