"""Test document splitting, packing pattern planning and sequence assignment."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import encode_with_reference, load_reference_tokenizer
from wardlake.llm import queries
from wardlake.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from wardlake.llm.patterns import (
    enumerate_exact_patterns,
    fit_pattern_counts,
    pack_residuals,
    plan_packing,
)
from wardlake.llm.tokenizing import Vocabulary
from wardlake.sources.frames import create_local_dataframe


def count_gapless_sequences(rows, max_tokens):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= max_tokens
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def count_planned_sequences(histogram):
    plan = plan_packing(histogram)
    packed_histogram = np.zeros_like(histogram)
    for lengths, count in plan:
        assert count > 0 and 0 < sum(lengths) < len(histogram)
        np.add.at(packed_histogram, list(lengths), count)
    assert packed_histogram.tolist() == histogram.tolist()
    return sum(count for _, count in plan)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 17, 10**4, 10**11]), min_size=1, max_size=40)
)
def test_plan_has_a_slot_for_every_piece(counts):
    count_planned_sequences(np.array([0, *counts]))


def test_plan_packs_long_sequences_efficiently():
    lengths = np.random.default_rng(0).integers(1, 5001, 300).repeat(7)
    histogram = np.bincount(lengths, minlength=5001)
    assert count_planned_sequences(histogram) < 1.1 * lengths.sum() / 5000


def test_pattern_counts_satisfy_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(1).integers(1, 10**6, 48))
    patterns = enumerate_exact_patterns(histogram > 0)
    matrix = np.array([np.bincount(pattern, minlength=49)[1:] for pattern in patterns])
    pattern_counts = fit_pattern_counts(patterns, histogram)
    neg_gradient = matrix @ (histogram[1:] - pattern_counts @ matrix)
    assert (
        pattern_counts.min() >= 0
        and neg_gradient.max() < 1
        and np.abs(neg_gradient[pattern_counts > 0]).max() < 1e-3
    )


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([44, 44, 24, 24, 32, 32] * 1000, minlength=101)
    best_fit_count = sum(count for _, count in pack_residuals([], histogram.tolist()))
    assert count_planned_sequences(histogram) == 2000 < best_fit_count


def test_sequences_preserve_document_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 3000),
        " a" * 31,
        " a" * 32,
        "twice",
        "twice",
    ]
    ids = [None, *range(len(texts) - 3), 99, 99]
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    docs = with_conflicting_columns(make_documents_df(spark, texts, ids))
    pieces_df = split_into_pieces(
        docs, Vocabulary.load(spark, "byte_bpe_50k.json", 2), 32
    )
    packed_df = assign_pieces_to_sequences(pieces_df, 32)
    count_gapless_sequences(packed_df.collect(), 32)

    expected = Counter(
        (doc_id, tuple(tokens[max(end - 32, 0) : end]))
        for doc_id, tokens in zip(
            ids, (encode_with_reference(tokenizer, text) for text in texts)
        )
        for end in range(len(tokens), 0, -32)
    )
    assert expected == Counter(
        (doc_id, tuple(piece_tokens))
        for row in assemble_sequences(packed_df).collect()
        for pieces in [np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))]
        for doc_id, piece_tokens in zip(row.doc_ids, pieces)
    )


def test_assignment_preserves_extra_columns_and_validates_lengths(spark):
    def make_pieces_df(lengths):
        rows = [(0, 0, length, -1) for length in lengths]
        return create_local_dataframe(
            spark, rows, "doc_id long, piece int, length int, offset int"
        )

    rows = assign_pieces_to_sequences(
        with_conflicting_columns(make_pieces_df([8] * 50 + [3, 5] * 10)), 8
    ).collect()
    assert count_gapless_sequences(rows, 8) == 60
    assert_conflicting_columns_preserved(rows)
    assert assign_pieces_to_sequences(make_pieces_df([]), 8).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        assign_pieces_to_sequences(make_pieces_df([0, 9, None, 4]), 8)


def test_query_matches_reference_and_packs_efficiently(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    expected = []
    for doc in queries.read_table(spark, sf_dir, "documents").collect():
        token_ids = np.array(encode_with_reference(tokenizer, doc.text), "<u4")
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            piece_tokens = token_ids[max(end - 1024, 0) : end]
            expected.append(
                (
                    doc.doc_id,
                    piece_index,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    rows = queries.packed_pieces(spark, sf_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_gapless_sequences(rows, 1024)
        <= 1.01 * sum(row.length for row in rows) / 1024
    )
