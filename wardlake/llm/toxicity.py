"""Predict toxicity categories with a classifier chain (Read et al. 2009).

Each category has a logistic regression model over the text features and the probabilities of the
preceding categories. Training uses out-of-fold probabilities, from models that saw neither the
example nor its duplicates, so later models weight them by their reliability on unseen text.

Features are binary indicators for words, word stems and symbol sequences anywhere in the text.
A few abusive words therefore contribute as much in a long document as in a short one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wardlake.llm import arrays
from wardlake.llm.batches import Columns, map_chunks, make_text_udf
from wardlake.llm.frames import (
    temp_column_name,
    store,
    to_valid_text,
    with_struct_fields,
)
from wardlake.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from wardlake.sources import scratch

_STEM_LENGTH = 5

# Weaker features would accumulate and flag any sufficiently long text.
_MIN_ODDS_RATIO = 10


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain with sorted feature hashes in `features` and a `weights` row per category.

    Each row holds one weight per feature, the intercept, and one weight per preceding category.
    """

    categories: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return one array per category with the predicted probability for each text."""
        inputs = _inputs(
            *_extract_known_features(texts, self.features),
            len(texts),
            len(self.features),
        )
        probabilities = []
        for weights in self.weights:
            probabilities.append(sigmoid(inputs.times(weights, len(texts))))
            inputs = inputs.with_column(
                len(self.features) + len(probabilities), probabilities[-1]
            )
        return probabilities


@scratch.scope()
def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 3,
    max_examples: int = 30_000,
    max_sample_bytes: int = 128 * 2**20,
) -> ClassifierChain:
    """Fit a chain in the order of `categories`, which are 0/1 columns of `labels` keyed by `doc_id`.

    Trains on a deterministic sample of whole labelled documents, capped at `max_examples` and
    `max_sample_bytes`. Texts are deduplicated and conflicting labels resolve to positive. A null
    label excludes the example for that category only. Null IDs never match in the join. A category
    with no labels predicts 0.5 for every text.
    """
    sample_df = _sample_examples(
        docs, labels, categories, max_examples, max_sample_bytes
    )
    sample_df = store(sample_df.withColumn("fold", F.pmod("example", F.lit(folds))))
    examples = sample_df.drop("text").toArrow().sort_by("example")
    label_matrix = _to_matrix(examples["labels"], len(categories))
    fold_ids = examples["fold"].to_numpy()

    # The last mask holds out no fold and is used to fit the final model.
    train_masks = [fold_ids != held_out for held_out in range(folds + 1)]
    features, feature_masks = _select_features(sample_df, label_matrix, train_masks)
    example_ids, columns = _collect_feature_occurrences(sample_df, features)
    rows = np.searchsorted(examples["example"].to_numpy(), example_ids)
    inputs = _inputs(rows, columns, len(fold_ids), len(features))

    width = len(features) + len(categories)
    chain_weights = []
    for category_index, target in enumerate(label_matrix.T):
        out_of_fold = np.zeros(len(fold_ids))
        is_last = category_index == len(categories) - 1
        for held_out in range(folds if is_last else 0, folds + 1):
            row_mask = train_masks[held_out] & ~np.isnan(target)
            column_mask = np.append(
                feature_masks[:, category_index, held_out], [True] * len(categories)
            )
            train_inputs = inputs.where(
                row_mask[inputs.rows] & column_mask[inputs.columns]
            )
            weights = fit_logistic(
                train_inputs, np.nan_to_num(target), width, len(features)
            )
            out_of_fold += (fold_ids == held_out) * sigmoid(
                inputs.times(weights, len(fold_ids))
            )
        chain_weights.append(weights)
        inputs = inputs.with_column(len(features) + len(chain_weights), out_of_fold)
    return ClassifierChain(tuple(categories), features, np.array(chain_weights))


def score_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add the probability of each category as `p_<category>`, without a shuffle.

    A null or empty text has no features and gets the chain's base rates.
    """
    return with_struct_fields(docs, _predict_probabilities(docs, chain))


def drop_flagged(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop documents scoring above `threshold` in any of `categories`; keep the rest unchanged."""
    scores_col = temp_column_name()
    max_score = F.array_max(
        F.array(*[F.col(scores_col)[f"p_{category}"] for category in categories])
    )
    return (
        docs.withColumn(scores_col, _predict_probabilities(docs, chain))
        .where(max_score <= threshold)
        .drop(scores_col)
    )


def _predict_probabilities(docs: DataFrame, chain: ClassifierChain) -> Column:
    score_cols = [f"p_{category}" for category in chain.categories]
    schema = StructType([StructField(name, DoubleType()) for name in score_cols])
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(chain)

    def predict(texts: list[str]) -> Columns:
        return dict(zip(score_cols, broadcast_chain.value.predict(texts)))

    return make_text_udf(docs.sparkSession, predict, schema)(to_valid_text())


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Sample distinct labelled texts as `example` (the text hash), `text` and a `labels` array."""
    label_cols = [
        f"label_{category_index}" for category_index in range(len(categories))
    ]
    flags = [labels[category].cast("boolean") for category in categories]
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    labels_by_id = (
        labels.select("doc_id", *flags).toDF("doc_id", *label_cols).groupBy("doc_id")
    )
    matched_df = labels_by_id.agg(*label_aggs).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels_df = matched_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)

    texts_df = docs.select("doc_id", to_valid_text().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples = texts_df.groupBy(F.xxhash64("text").alias("example"))
    examples = examples.agg(F.min("text").alias("text"), *label_aggs)
    examples = store(
        examples.withColumn("labels", F.array(*label_cols).cast("array<double>")).drop(
            *label_cols
        )
    )

    sizes = examples.select("example", F.octet_length("text").alias("size"))
    sizes = sizes.orderBy("example").limit(max_examples).toArrow()
    selected_ids = sizes["example"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    return examples.where(
        F.col("example") <= int(selected_ids[-1]) if len(selected_ids) else F.lit(False)
    )


def _select_features(
    sample_df: DataFrame, label_matrix: np.ndarray, train_masks: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted predictive features and a (feature, category, training set) selection mask."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        text_indices, hashes = _extract_features(batch["text"].to_pylist())
        unique_hashes, columns = np.unique(hashes, return_inverse=True)
        text_indices, columns = _deduplicate_occurrences(
            text_indices, columns, len(unique_hashes)
        )
        offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        feature_lists = pa.ListArray.from_arrays(offsets, unique_hashes[columns])
        return {
            "features": feature_lists,
            "fold": batch["fold"],
            "labels": batch["labels"],
        }

    predicates = []
    for category_index, target in enumerate(label_matrix.T):
        for held_out, train_mask in enumerate(train_masks):
            label = F.when(F.col("fold") != held_out, F.col("labels")[category_index])
            class_counts = [
                int((target[train_mask] == value).sum()) for value in (1, 0)
            ]
            predicates.append(
                _is_predictive(
                    F.count_if(label == 1), F.count_if(label == 0), *class_counts
                )
            )

    features_df = map_chunks(
        sample_df,
        featurize_batch,
        "features array<long>, fold long, labels array<double>",
    )
    by_feature = features_df.withColumn("feature", F.explode("features")).groupBy(
        "feature"
    )
    by_feature = by_feature.agg(F.array(*predicates).alias("usable")).where(
        F.array_contains("usable", True)
    )
    selected = by_feature.toArrow().sort_by("feature")
    feature_masks = _to_matrix(selected["usable"], len(predicates)).reshape(
        -1, label_matrix.shape[1], len(train_masks)
    )
    return selected["feature"].to_numpy(), feature_masks


def _is_predictive(
    pos_count: Column, neg_count: Column, total_pos: int, total_neg: int
) -> Column:
    """Test whether a feature is strongly and significantly associated with the positive class.

    The G-test threshold grows with the sample size, since larger samples test more features.
    """
    if not (total_pos and total_neg):
        return F.lit(False)
    support = pos_count + neg_count
    base_rate = total_pos / (total_pos + total_neg)

    def g_test_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(count / (support * expected_rate))
        ).otherwise(0)

    g_statistic = g_test_term(pos_count, base_rate) + g_test_term(
        neg_count, 1 - base_rate
    )
    is_strong = pos_count * total_neg >= _MIN_ODDS_RATIO * neg_count * total_pos
    return is_strong & (g_statistic >= 2 * math.log(total_pos + total_neg))


def _collect_feature_occurrences(
    sample_df: DataFrame, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted (example ID, feature index) pairs as two parallel arrays."""

    def match_features(batch: pa.RecordBatch) -> Columns:
        text_indices, columns = _extract_known_features(
            batch["text"].to_pylist(), features
        )
        return {"example": batch["example"].take(text_indices), "column": columns}

    occurrences = map_chunks(
        sample_df.select("example", "text"), match_features, "example long, column int"
    ).toArrow()
    occurrences = occurrences.sort_by(
        [("example", "ascending"), ("column", "ascending")]
    )
    return occurrences["example"].to_numpy(), occurrences["column"].to_numpy()


def _extract_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, stem and symbol sequence."""
    lowercased = [text.lower() for text in texts]
    code_points = arrays.to_code_points(" ".join(lowercased))
    text_ends = arrays.lengths_to_offsets([len(text) + 1 for text in lowercased])[1:]
    positions, hashes = [], []
    for char_classes in ("LMN", "PS"):
        in_class = arrays.class_table(char_classes)[code_points]
        starts, lengths = arrays.find_true_runs(in_class)
        char_hashes = arrays.positional_hashes(code_points[in_class], lengths)
        offsets = arrays.lengths_to_offsets(lengths)
        has_stem = lengths > _STEM_LENGTH
        positions += [starts, starts[has_stem]]
        hashes += [
            arrays.sum_ranges(char_hashes, offsets[:-1], lengths),
            arrays.sum_ranges(char_hashes, offsets[:-1][has_stem], _STEM_LENGTH),
        ]
    text_indices = np.searchsorted(text_ends, np.concatenate(positions), "right")
    return text_indices, np.concatenate(hashes).view(np.int64)


def _extract_known_features(
    texts: Sequence[str], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_indices, hashes = _extract_features(texts)
    matches, columns = arrays.lookup_sorted(features, hashes)
    return _deduplicate_occurrences(text_indices[matches], columns, len(features))


def _deduplicate_occurrences(
    text_indices: np.ndarray, columns: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    return np.divmod(arrays.distinct(text_indices * width + columns), max(width, 1))


def _inputs(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> SparseMatrix:
    return SparseMatrix(rows, columns, np.ones(len(rows))).with_column(
        width, np.ones(height)
    )


def _to_matrix(list_array: pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        list_array.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, width)
    )
