"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from wardlake.llm import near_duplicates, queries
from wardlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wardlake.llm.shingles import shingle_hashes, shingle_set


def shingles(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_duplicate_groups(texts, percent):
    shingle_sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            component_ids[i] != component_ids[j]
            and a
            and 100 * len(a & b) >= percent * len(a | b)
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(shingle_sets[i]), label, i == label)
        for i, label in enumerate(component_ids)
    ]


def make_edge_case_texts():
    base = generate_text("base", 200)
    footer = generate_text("footer", 60)
    words = generate_text("chain", 400).split()
    return [
        *EDGE_CASE_TEXTS * 2,
        *["Few Words", "few\twords", "few words more", "É x", "é x"],
        *[replace_random_words(base, seed, seed % 6 + 1) for seed in range(60)],
        *[" ".join(words[start : start + 100]) for start in range(0, 300, 7)],
        *[
            f"{generate_text(seed // 2, seed // 2 + 1)} {footer} {seed}"
            for seed in range(40)
        ],
        *[generate_text("exactly 85", 104), generate_text("exactly 85", 89)],
        *[generate_text("just below", 104), generate_text("just below", 88)],
        *[
            generate_text("long", 20_000),
            replace_random_words(generate_text("long", 20_000), 0, 100),
        ],
    ]


@pytest.mark.parametrize("percent", [85, 60])
def test_groups_match_brute_force(spark, percent):
    texts = make_edge_case_texts()
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, texts)),
        SimilarityConfig(percent),
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        texts, percent
    )


def test_finds_all_duplicates_when_bucket_centre_has_no_matches(spark, monkeypatch):
    def make_single_bucket_edges(nodes):
        centre = nodes.where("doc_id = 0").first().node
        return nodes.selectExpr(f"{centre}L AS a", "node AS b").where("a <> b")

    monkeypatch.setattr(near_duplicates, "_stars", make_single_bucket_edges)
    texts = [generate_text("stranger", 50), *make_edge_case_texts()]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(85)
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        texts, 85
    )


def test_keeps_one_row_per_duplicate_group(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (8, replace_random_words(first, 0, 1)),
    ]
    rows += [
        (None, second),
        (None, second),
        (9, third),
        (9, third.upper()),
        (1, None),
        (2, ""),
    ]
    ids, texts = zip(*rows)
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts, ids))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [7, None, 9, 1, 2]
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_paired_collections_need_fewer_minhashes_than_independent_lsh_tables():
    config = SimilarityConfig(85)
    key_length = 2 * config.hashes_per_collection
    num_tables = next(
        n for n in range(999) if (1 - 0.85**key_length) ** n <= config.miss_rate
    )
    assert (
        config.collections * config.hashes_per_collection < num_tables * key_length / 3
    )


@given(st.lists(st.text("abA \n\x1cé", max_size=40), min_size=1))
def test_hash_count_matches_shingle_count(texts):
    encoded = [text.encode() for text in texts]
    expected_counts = [len(shingles(text)) for text in texts]
    assert [len(hashes) for hashes in shingle_hashes(encoded, 5)] == expected_counts
    assert [len(shingle_set(text, 5)) for text in encoded] == expected_counts


def test_query_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    docs = queries.read_table(spark, sf_dir, "documents").orderBy("doc_id").collect()
    actual = sorted(map(tuple, queries.near_duplicates(spark, sf_dir).collect()))
    assert actual == brute_force_duplicate_groups([doc.text for doc in docs], 85)
