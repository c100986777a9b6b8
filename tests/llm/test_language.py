"""Test Kneser-Ney models against the textbook formula, and language ID on held-out texts."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wardlake.llm import kneser_ney, queries
from wardlake.llm.language import fit_identifier, identify_languages
from wardlake.sources.frames import create_local_dataframe

ALPHABETS = {"aa": "aaabbcdeé", "bb": "abcccddeé", "cc": "абвгд"}
TRAINING_ROWS = [
    (lang, generate_text(n, 3 + n % 20, alphabet))
    for lang, alphabet in ALPHABETS.items()
    for n in range(600)
]


def make_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(None, "words"), ("dd", None), ("dd", "12 34")]
    docs = with_conflicting_columns(
        make_labelled_df(spark, TRAINING_ROWS + invalid_rows)
    )
    return fit_identifier(docs, order=3, rejection_rate=0.05)


def extract_trigrams(text):
    padded = f"  {text} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_kneser_ney_probability(counts, ngram):
    if not ngram:
        return 2**-17
    lower_order_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_cross_entropy_matches_formula_across_chunk_boundaries(identifier, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_STRETCH", 5)
    entropies, _ = identifier.cross_entropies(["", "-- Abé, 12 dcxz  БВ!", "?"])
    for lang, entropy in zip(ALPHABETS, entropies[1], strict=True):
        counts = Counter(
            ngram
            for label, text in TRAINING_ROWS
            if label == lang
            for ngram in extract_trigrams(text)
        )
        bits = [
            -math.log2(reference_kneser_ney_probability(counts, ngram))
            for ngram in extract_trigrams("abé dcxz бв")
        ]
        assert entropy == pytest.approx(np.mean(bits), rel=1e-5)


def test_pruned_model_probabilities_sum_to_one(spark):
    counts = Counter(
        ngram for _, text in TRAINING_ROWS[:200] for ngram in extract_trigrams(text)
    )
    counts_df = create_local_dataframe(spark, counts.items(), "gram string, count long")
    model = kneser_ney.fit_character_models(
        counts_df.selectExpr("'aa' AS lang", "*"), 3, max_grams=120
    )["aa"]
    assert 60 < len(model.shares.keys) <= 120 < len(counts)
    ngrams = np.full((2**17, 3), ord("a"), np.uint32)
    ngrams[:, 2] = np.arange(1, 2**17 + 1)
    assert np.exp2(-model.bits(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_scores_and_rejections_are_calibrated(spark, identifier):
    seeds = range(1000, 1300)
    known_samples = [
        (lang, generate_text(n, 3 + n % 20, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in seeds
    ]
    unknown_samples = [(None, generate_text(n, 20, "abxyz")) for n in range(50)]
    rows = identify_languages(
        make_labelled_df(spark, known_samples + unknown_samples), identifier
    ).collect()
    known_rows = rows[: len(known_samples)]
    accuracy = np.mean([row.lang_pred == row.lang for row in known_rows])
    assert (
        accuracy > 0.97
        and abs(np.mean([row.score for row in known_rows]) - accuracy) < 0.03
    )
    assert np.mean([row.rejected for row in known_rows]) < 0.1
    assert all(row.rejected for row in rows[len(known_samples) :])


def test_edge_case_rows(spark, identifier):
    mixed_language_text = f"{generate_text(0, 1000, ALPHABETS['aa'])} {generate_text(0, 400_000, ALPHABETS['cc'])}"
    texts = [*EDGE_CASE_TEXTS, "́", mixed_language_text]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts))
    )
    rows = identify_languages(
        docs.selectExpr("*", "'old' AS score"), identifier
    ).collect()
    undetermined = [
        row.text for row in rows if (row.lang_pred, row.score) == ("und", 0)
    ]
    assert undetermined == [*EDGE_CASE_TEXTS[:4], "́"]
    assert rows[-1].lang_pred == "cc" and all(0 <= row.score <= 1 for row in rows)
    assert_conflicting_columns_preserved(rows)


def test_tie_breaking_and_empty_training_set(spark):
    tied_df = make_labelled_df(spark, [("yy", "same"), ("xx", "same")] * 2)
    row = identify_languages(tied_df, fit_identifier(tied_df)).first()
    assert (row.lang_pred, row.score) == ("xx", 0.5)
    untrained = fit_identifier(make_labelled_df(spark, []))
    assert identify_languages(tied_df, untrained).first().lang_pred == "und"
    assert identify_languages(make_labelled_df(spark, []), untrained).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    docs = queries.read_table(spark, sf_dir, "documents")
    rows = queries.predicted_languages(spark, sf_dir).join(docs, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == docs.count()
        and len(is_correct) > len(rows) / 4
        and np.mean(is_correct) >= 0.98
    )
