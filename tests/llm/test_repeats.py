"""Test repeated passage removal against brute-force substring counting."""

import hashlib
import random
from collections import Counter

import numpy as np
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
from wardlake.llm import queries
from wardlake.llm.anchors import Winnowing
from wardlake.llm.arrays import lengths_to_offsets, find_true_runs
from wardlake.llm.repeats import remove_repeats, find_repeats


def brute_force_repeats(texts, length):
    """Yield the repeated spans and remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    for data in encoded_texts:
        repeat_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        spans = [
            (start, start + size) for start, size in zip(*find_true_runs(repeat_mask))
        ]
        yield spans, np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()


def make_edge_case_texts(length):
    rng = random.Random(length)
    passage = generate_text("passage", length, "abcdeéü€")
    near_threshold_texts = [
        generate_text(("unit", n), length)[:n] for n in range(length - 2, length + 3)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *[
            f"{delimiter}{text}{delimiter}"
            for text in near_threshold_texts
            for delimiter in "<>"
        ],
        *[
            passage[rng.randrange(length) :][: rng.randrange(2 * length)]
            for _ in range(40)
        ],
        *[replace_random_words(passage, seed, 3) for seed in range(10)],
        *["".join(rng.choices("ab", [20, 1], k=5 * length)) for _ in range(3)],
        *["z" * length, "y" * (length + 1), "xw" * length, "short", "short"],
        *[generate_text("copy", length)] * 3,
        generate_text("long", 30_000)
        + passage
        + generate_text("tail", 500)
        + generate_text("long", length),
    ]


@pytest.mark.parametrize("length", [13, 100])
def test_spans_match_brute_force(spark, length):
    texts = make_edge_case_texts(length)
    rows = (
        find_repeats(with_conflicting_columns(make_documents_df(spark, texts)), length)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        ([tuple(span) for span in row.repeat_spans], bytes(row.kept)) for row in rows
    ]
    assert actual == list(brute_force_repeats(texts, length))
    assert_conflicting_columns_preserved(rows)


def test_removal_respects_utf8_boundaries_and_ignores_ids(spark):
    # In UTF-8, é and ĩ share their last byte, and ü and ö share their first byte.
    shared = generate_text("shared", 10)
    duplicate = generate_text("copied", 10)
    texts = [
        f"aé{shared}üb",
        f"cĩ{shared}öd",
        duplicate,
        duplicate,
        None,
        "",
        "untouched",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None, None, 1, 1, 2, 3, 3])
    )
    rows = remove_repeats(docs, 20).collect()
    expected = [(None, "ab"), (None, "cd"), (2, None), (3, ""), (3, "untouched")]
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []


@given(st.lists(st.text("ab", max_size=80), min_size=1, max_size=4), st.integers(2, 40))
def test_each_substring_has_one_anchor_regardless_of_batching(texts, length):
    def compute_anchors(batch):
        data = np.frombuffer("".join(batch).encode(), np.uint8)
        return Winnowing(length).anchors(
            data, lengths_to_offsets([len(text) for text in batch])
        )

    batch_anchors = compute_anchors(texts)
    for text_index, text in enumerate(texts):
        text_anchors = compute_anchors([text])
        ranges = zip(text_anchors.strings_start, text_anchors.strings_end - length + 1)
        assert [i for bounds in ranges for i in range(*bounds)] == list(
            range(len(text) - length + 1)
        )
        assert (
            batch_anchors.reach[batch_anchors.text == text_index].tolist()
            == text_anchors.reach.tolist()
        )


def test_query_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    docs = queries.read_table(spark, sf_dir, "documents").orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc, (spans, remaining_bytes) in zip(
            docs, brute_force_repeats([doc.text for doc in docs], 400)
        )
        for size in [len(doc.text.encode())]
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, sf_dir).collect()))
        == expected
    )
