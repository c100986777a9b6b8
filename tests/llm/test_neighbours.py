"""Test collision-counting nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from wardlake.llm import queries
from wardlake.llm.neighbours import build_index, search
from wardlake.sources.frames import create_local_dataframe


def vectors(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def compute_recall(rows, embeddings, query_ids):
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    for row in rows:
        assert row.score == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-12
        )
    assert sorted(row[:2] for row in rows) == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    ground_truth = {
        (q, int(v))
        for q in query_ids
        for v in np.argsort(-unit_vectors @ unit_vectors[q])[1:6]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


@pytest.mark.parametrize("clustering", [0, 3])
def test_recall_over_many_shards_and_blocks(spark, clustering):
    rng = np.random.default_rng(0)
    centres = clustering * rng.normal(size=(30, 32)).repeat(100, axis=0)
    embeddings = (centres + rng.normal(size=(3000, 32))) * rng.uniform(
        0.1, 10, (3000, 1)
    )
    vectors_df = vectors(spark, enumerate(embeddings.tolist()))
    index = build_index(vectors_df, shard_size=700)
    query_df = vectors_df.where("vec_id % 30 = 0")
    neighbours = search(index, query_df, 5, block_size=40).collect()
    assert compute_recall(neighbours, embeddings, range(0, 3000, 30)) > 0.95


def test_breaks_ties_by_id_and_skips_invalid_rows(spark):
    rows = [(0, [1.0, 0.0]), (9, [2.0, 0.0]), (3, [1e300, 0.0]), (3, [1e300, 0.0])]
    rows += [(4, [-1e-300, 0.0]), (5, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    rows += enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]], 10
    )
    vectors_df = vectors(spark, rows)
    neighbours = search(
        build_index(vectors_df), vectors_df.where("vec_id NOT IN (3, 4, 9)"), 5
    ).collect()
    assert sorted(map(tuple, neighbours)) == [
        (0, 1, 3, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 4, -1.0),
    ]


def test_duplicate_vectors_do_not_skew_shards(spark):
    vectors_df = vectors(spark, [(n, [0.3, 0.7, 0.1]) for n in range(600)])
    index = build_index(vectors_df, shard_size=100)
    assert index.shards.selectExpr("max(length(ids)) / 8").first()[0] < 150
    neighbours = (
        search(index, vectors_df.where("vec_id = 2"), 3).orderBy("rank").collect()
    )
    assert [row.vec_id for row in neighbours] == [0, 1, 3]


def test_empty_table(spark):
    assert (
        search(build_index(vectors(spark, [])), vectors(spark, []), 5).collect() == []
    )


def test_query_meets_recall_target(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    embedding_rows = (
        queries.read_table(spark, sf_dir, "embeddings").orderBy("vec_id").collect()
    )
    embeddings = np.array([row.embedding for row in embedding_rows])
    rows = queries.nearest_neighbours(spark, sf_dir).collect()
    assert compute_recall(rows, embeddings, range(0, len(embeddings), 50)) >= 0.95
