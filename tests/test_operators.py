"""Test the generic operators against brute-force results, including the hot-key code paths."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.harness import get_physical_plan
from wardlake.operators import edit_distance, heavy_keys
from wardlake.operators.components import connected_components
from wardlake.operators.joins import as_lookup, join_null_safe, pairs_sharing_a_key
from wardlake.operators.pagerank import pagerank
from wardlake.operators.rules import Rule
from wardlake.operators.sampling import stratified_sample
from wardlake.operators.similar_sets import find_similar_sets
from wardlake.operators.timeline import Timeline, join_nearest_event
from wardlake.session import overridden
from wardlake.sources.frames import create_local_dataframe

START = datetime(2024, 3, 9)


@pytest.fixture
def events():
    """Return (key, time, unique number) rows skewed towards one key and one timestamp."""
    rng = random.Random(1)
    keys = ["hot"] * 30 + ["warm"] * 6 + [None, *"abcdefghijklmnop"]
    hours = [17] * 100 + list(range(200))
    return [
        (rng.choice(keys), START + timedelta(hours=rng.choice(hours)), n)
        for n in range(600)
    ]


@pytest.mark.parametrize("min_hot_rows", [25, 10_000])
def test_timeline_aggregates_preceding_and_following_rows(
    spark, events, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(heavy_keys, "MIN_HOT_ROWS", min_hot_rows)
    df = create_local_dataframe(spark, events, "key string, time timestamp_ntz, n int")
    timeline = Timeline.fit(df, ["key"], "time", tiebreak=["n"])
    result_df = timeline.scan(
        df, {"sum": (F.sum, F.col("n"))}, {"min": (F.min, F.col("n"))}
    )

    def build_expected_row(key, *sort_key):
        before = [n for k, time, n in events if k == key and (time, n) < sort_key]
        after = [n for k, time, n in events if k == key and (time, n) > sort_key]
        return key, *sort_key, sum(before) if before else None, min(after, default=None)

    assert bool(timeline.hot) == (min_hot_rows == 25)
    assert_same_rows(result_df, [build_expected_row(*event) for event in events])


def test_timeline_splits_single_hot_timestamp(spark, events, small_tasks):
    df = create_local_dataframe(spark, events, "key string, time timestamp_ntz, n int")
    timeline = Timeline.fit(df, ["key"], "time")
    slice_sizes_df = timeline._with_slice(df).groupBy("key", "_slice").count()
    numbered_df = timeline.scan(df, before={"earlier": (F.sum, F.lit(1))}).where(
        "key = 'hot'"
    )
    positions = sorted(row.earlier or 0 for row in numbered_df.collect())

    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 2 * small_tasks
    assert positions == list(range(sum(key == "hot" for key, *_ in events)))


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("later", [True, False])
def test_nearest_event_is_strictly_later_or_earlier(spark, events, later):
    left_rows, right_rows = events[:300], events[300:]
    left_df = create_local_dataframe(
        spark, left_rows, "key string, time timestamp_ntz, n int"
    )
    right_df = create_local_dataframe(
        spark, right_rows, "key string, at timestamp_ntz, n int"
    )

    def find_nearest_time(key, time):
        candidates = [
            ts
            for k, ts, _ in right_rows
            if k == key and ts != time and (ts > time) == later
        ]
        return (min if later else max)(candidates, default=None)

    result_df = join_nearest_event(
        left_df, right_df, ["key"], "time", "at", "found", later=later
    )
    assert_same_rows(
        result_df, [(*row, find_nearest_time(*row[:2])) for row in left_rows]
    )


def test_average_sized_buckets_are_not_hot(spark, monkeypatch, small_tasks):
    monkeypatch.setattr(heavy_keys, "CELLS", 1_000)
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    hot_buckets, _, task_rows = heavy_keys.find_hot_buckets(df, ["key"])
    assert (
        len(hot_buckets) == 1 and task_rows == 30 * heavy_keys.HOT_FACTOR > small_tasks
    )

    monkeypatch.setattr(heavy_keys, "MAX_TASK_ROWS", 60)
    hot_buckets, num_buckets, task_rows = heavy_keys.find_hot_buckets(df, ["key"])
    assert (len(hot_buckets), num_buckets, task_rows) == (1, 4_000, 60)


def test_frequent_keys_are_exact_despite_hash_collisions(spark, events, monkeypatch):
    monkeypatch.setattr(heavy_keys, "CELLS", 4)
    df = create_local_dataframe(spark, events, "key string, time timestamp_ntz, n int")
    counts = Counter(key for key, *_ in events)
    expected = [entry for entry in counts.items() if entry[1] >= counts[None]]
    assert_same_rows(heavy_keys.find_frequent_keys(df, ["key"], counts[None]), expected)


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, skew_join_conf):
        broadcast_df = join_null_safe(df, as_lookup(counts_df), ["key"])
        shuffle_df = join_null_safe(df, as_lookup(counts_df, max_bytes=1_000), ["key"])
        assert_same_rows(broadcast_df, shuffle_df)
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(
        shuffle_df
    ) and "skew=true" in get_physical_plan(shuffle_df)


def levenshtein(a, b):
    previous = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        current = [i]
        for j, right in enumerate(b):
            current.append(
                min(previous[j + 1] + 1, current[j] + 1, previous[j] + (left != right))
            )
        previous = current
    return previous[-1]


def test_close_texts_misses_no_pair_at_any_length_or_block_size(spark):
    rng, alphabet = random.Random(2), "abé\U0001f3e5"

    def mutate(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    limit = edit_distance.SHORT_TEXT_LENGTH
    originals = [
        "".join(rng.choices(alphabet, k=n)) for n in (1, 6, limit - 1, limit + 1, 70)
    ]
    blocks = {
        "large": {mutate(text) for text in originals * 40},
        "small": {mutate(text) for text in originals * 3},
    }
    assert len(blocks["small"]) <= edit_distance.SMALL_BLOCK_SIZE < len(blocks["large"])
    rows = [(block, text) for block, texts in blocks.items() for text in texts] * 2
    expected = [
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in combinations(sorted(texts), 2)
        if abs(len(a) - len(b)) <= 2 and (distance := levenshtein(a, b)) <= 2
    ]
    df = create_local_dataframe(spark, rows, "block string, name string")
    assert_same_rows(
        edit_distance.find_similar_texts(df, ["block"], "name", 2), expected
    )


def test_signatures_find_all_pairs_when_block_exceeds_task_limit(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "TASK_BLOCK", edit_distance.SMALL_BLOCK_SIZE)
    test_close_texts_misses_no_pair_at_any_length_or_block_size(spark)


def test_medium_sized_block_does_not_shuffle_signatures(spark, monkeypatch):
    rng, shuffled_counts = random.Random(4), []
    texts = sorted(
        {"".join(rng.choices("abcdeé!😀", k=rng.randrange(8))) for _ in range(300)}
    )

    def count_and_pair(entries):
        shuffled_counts.append(entries.count())
        return pairs_sharing_a_key(entries)

    monkeypatch.setattr(edit_distance, "pairs_sharing_a_key", count_and_pair)
    df = create_local_dataframe(
        spark, [(1, text) for text in [*texts, None]], "block int, name string"
    )
    expected = [
        (1, a, b, n) for a, b in combinations(texts, 2) if (n := levenshtein(a, b)) <= 2
    ]
    assert_same_rows(
        edit_distance.find_similar_texts(df, ["block"], "name", 2), expected
    )
    assert sum(shuffled_counts) == 0


def test_find_similar_sets_matches_brute_force_jaccard(spark):
    rng = random.Random(3)
    sets = {f"one{n}": {7} for n in range(3)} | {
        "four": {1, 2, 3, 4},
        "five": {1, 2, 3, 4, 5},
    }
    for group in range(1, 6):
        pool = range(100 * group, 100 * group + 50)
        sets |= {
            f"{group}-{n}": set(rng.sample(pool, rng.choice([30, 45, 50])))
            for n in range(6)
        }
    rows = [
        (name, element) for name, elements in sets.items() for element in elements
    ] * 2
    expected = [
        (a, b, similarity)
        for a, b in combinations(sorted(sets), 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.8
    ]
    result_df = find_similar_sets(
        create_local_dataframe(spark, rows, "member string, element long"), 0.8
    )
    assert_same_rows(result_df.select("member_a", "member_b", "similarity"), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(299)]
    star = [(1_050, n) for n in range(1_000, 1_100)]
    cycle = [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_000, 2_001)]
    edges_df = create_local_dataframe(
        spark, [*chain, *star, *cycle, (9_000, 9_000)], "a int, b int"
    )
    labelled_df = connected_components(edges_df)
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    expected = [list(range(300)), list(range(1_000, 1_100)), [2_000, 2_001, 2_002]]
    assert sorted(nodes for _, nodes in components_df.collect()) == expected


def reference_pagerank(num_nodes, edges):
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in edges.items():
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / num_nodes
    )
    return np.linalg.matrix_power(transition_matrix, 500)[0]


def test_pagerank_converges_to_stationary_distribution(spark):
    rng = random.Random(4)
    graphs = {
        "dense": (
            14,
            Counter((rng.randrange(12), rng.randrange(13)) for _ in range(30)),
        ),
        "pair": (3, {(0, 1): 1, (1, 0): 5}),
        "single": (1, {}),
    }
    nodes = [
        (name, node)
        for name, (num_nodes, _) in graphs.items()
        for node in range(num_nodes)
    ]
    edges = [
        (name, *edge, n)
        for name, (_, weights) in graphs.items()
        for edge, n in weights.items()
    ]
    scores_df = pagerank(
        create_local_dataframe(spark, nodes, "graph string, node int"),
        create_local_dataframe(
            spark, edges, "graph string, source int, target int, weight long"
        ),
    )
    expected = {
        (name, node): reference_pagerank(*graphs[name])[node] for name, node in nodes
    }
    actual = {(name, node): score for name, node, score in scores_df.collect()}
    assert actual == pytest.approx(expected, rel=2e-4)


def test_tiled_self_join_finds_all_pairs_for_hot_key(spark, events):
    entries = [(key, n) for key, _, n in events[:150] if key]
    pairs_df = pairs_sharing_a_key(
        create_local_dataframe(spark, entries, "key string, n int"), tile_rows=10
    )
    assert_same_rows(
        pairs_df, [(a, b) for (x, a), (y, b) in combinations(entries, 2) if x == y]
    )


def test_stratified_sample_applies_cutoff_within_bucket(spark):
    hashes = [f"{bucket:03x}{n:x}" for bucket in range(5) for n in range(4)]
    df = create_local_dataframe(
        spark, [(None, h) for h in hashes] + [("b", "fff")], "s string, t string"
    )
    expected = [(None, h, 20, 20 / 7) for h in hashes[:7]] + [("b", "fff", 1, 1.0)]
    assert_same_rows(stratified_sample(df, ["s"], F.col("t"), one_in=3), expected)


def test_rule_rejects_message_containing_separator():
    with pytest.raises(ValueError):
        Rule("two_in_one", "first; second", "true")
