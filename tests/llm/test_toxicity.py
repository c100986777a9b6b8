"""Tests for the classifier chain on held-out rows. The "insults" and "threats" are synthetic words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from wardlake.llm import queries, toxicity
from wardlake.llm.logistic import fit_logistic
from wardlake.llm.toxicity import drop_flagged, fit_chain, score_documents
from wardlake.sources.frames import create_local_dataframe

CATEGORIES = ["insult", "threat", "severe"]
SCHEMA = "doc_id long, text string, insult int, threat int, severe int"


def make_labelled_df(spark, doc_ids):
    """Build labelled documents, marking those with both an insult and a threat as severe."""
    rows = []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        insult = int(rng.random() < 0.3)
        threat = int(rng.random() < 0.3)
        toxic_words = [f"Q{rng.randrange(15)}X!"] * insult + [
            f"z{rng.randrange(15)}y"
        ] * threat
        text = " ".join(
            [generate_text(doc_id, 20), *toxic_words, generate_text(-doc_id, 5)]
        )
        rows.append((doc_id, text, insult, threat, insult * threat))
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def fitted(spark):
    """Return a fitted chain and a list of the full feature matrix followed by each fit's arguments."""
    captured = []
    train_df = make_labelled_df(spark, range(1500))
    build_inputs = toxicity._inputs
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            toxicity,
            "_inputs",
            lambda *args: captured.append(build_inputs(*args)) or captured[0],
        )
        patch.setattr(
            toxicity,
            "fit_logistic",
            lambda *args: captured.append(args) or fit_logistic(*args),
        )
        return (
            fit_chain(
                with_conflicting_columns(train_df),
                with_conflicting_columns(train_df),
                CATEGORIES,
            ),
            captured,
        )


def test_held_out_accuracy_in_every_category(spark, fitted):
    chain, _ = fitted
    rows = score_documents(make_labelled_df(spark, range(2000, 2500)), chain).collect()
    for category in CATEGORIES:
        assert (
            np.mean([(row[f"p_{category}"] > 0.5) == row[category] for row in rows])
            >= 0.99
        )
    assert (chain.weights[-1, -2:] > 2).all()


def test_later_models_train_on_out_of_fold_probabilities(fitted):
    chain, (all_inputs, *fit_calls) = fitted
    next_inputs = fit_calls[7][0]
    oof_probs = next_inputs.values[next_inputs.columns == len(chain.features) + 1]
    for inputs, *fit_args in fit_calls[:3]:
        held_out = np.setdiff1d(all_inputs.rows, inputs.rows)
        logits = all_inputs.times(fit_logistic(inputs, *fit_args), 1500)[held_out]
        assert len(held_out) > 400 and oof_probs[held_out] == pytest.approx(
            1 / (1 + np.exp(-logits))
        )


def test_filter_scores_full_text_once_and_keeps_edge_case_rows(spark, fitted):
    long_text = generate_text("long", 100_000)
    texts = [*EDGE_CASE_TEXTS, long_text, "fine", "fine", f"{long_text} q3x", "(Z1Y)"]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts))
    )
    filtered_df = drop_flagged(docs_df, fitted[0], ["insult", "threat"])
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    rows = filtered_df.collect()
    assert [row.text for row in rows] == texts[:-2]
    assert_conflicting_columns_preserved(rows)
    assert score_documents(make_documents_df(spark, []), fitted[0]).collect() == []


def test_missing_and_conflicting_labels(spark):
    rows = [
        (n, generate_text(n, 5), label, 0, None) for n in range(20) for label in (0, 1)
    ]
    df = create_local_dataframe(
        spark, [*rows, (None, "no id", 0, 1, 1), (99, None, 1, None, None)], SCHEMA
    )
    row = score_documents(df, fit_chain(df, df, CATEGORIES)).first()
    assert row.p_insult > 0.9 and row.p_threat < 0.1 and row.p_severe == 0.5


def test_training_sample_is_bounded_and_may_be_empty(spark):
    df = make_labelled_df(spark, range(100))
    assert toxicity._sample_examples(df, df, CATEGORIES, 30, 10**6).count() == 30
    assert 0 < toxicity._sample_examples(df, df, CATEGORIES, 30, 1000).count() < 10
    untrained_chain = fit_chain(df.limit(0), df, ["insult"])
    assert score_documents(df, untrained_chain).first().p_insult == 0.5


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    chain = fit_chain(docs_df, labels_df.where("doc_id % 4 > 0"), ["toxic"])
    scored_df = score_documents(
        docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), chain
    )
    flag_rates = dict(
        scored_df.groupBy("toxic").agg(F.expr("avg(int(p_toxic > 0.5))")).collect()
    )
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.01
