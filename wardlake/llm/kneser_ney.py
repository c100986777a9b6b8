"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman 1998).

    P(c | context) = share(context c) + backoff(context) * P(c | context[1:])

Here `share` is the discounted probability. Counting and smoothing run in Spark. A fitted model
consists of two sorted arrays of hashes and their values.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm import arrays
from wardlake.llm.frames import store

_DISCOUNT = 0.75

# The lowest order backs off to a uniform distribution over roughly all Unicode letters.
_ALPHABET_SIZE = 2**17

# Maximum number of n-grams processed per chunk, regardless of text length.
_STRETCH = 2**21


class NgramChunk(NamedTuple):
    """Distinct n-grams (`grams`, one per row), with each occurrence's `gram` and `text` index."""

    grams: np.ndarray
    gram: np.ndarray
    text: np.ndarray


def iter_ngram_chunks(texts: Sequence[str], order: int) -> Iterator[NgramChunk]:
    """Yield chunks of the n-grams ending at each character of the normalised `texts`.

    Normalisation lowercases the text and collapses the separators after each word into one space.
    Each text is also left-padded with spaces to provide its initial context.
    """
    padded_texts = [f"{' ' * order}{text.lower()} " for text in texts]
    code_points = arrays.to_code_points("".join(padded_texts))
    offsets = arrays.lengths_to_offsets([len(text) for text in padded_texts])[:-1]
    is_word_char = arrays.class_table("LM")[code_points]
    is_target = is_word_char | np.roll(is_word_char, 1)
    keep_mask = is_target.copy()
    keep_mask[offsets[:, None] + np.arange(order)] = True

    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.add.reduceat(keep_mask, offsets)
    )
    windows = sliding_window_view(
        np.where(is_word_char, code_points, ord(" "))[keep_mask], order
    )
    is_target = is_target[keep_mask][order - 1 :]
    text_ids = text_ids[order - 1 :]
    for start in range(0, len(windows), _STRETCH):
        chunk = slice(start, start + _STRETCH)
        (positions,) = np.nonzero(is_target[chunk])
        encoded = pa.array(hash_ngrams(windows[chunk])[positions]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        unique_positions = np.empty(len(encoded.dictionary), np.intp)
        unique_positions[ngram_ids] = positions
        yield NgramChunk(
            windows[chunk][unique_positions], ngram_ids, text_ids[chunk][positions]
        )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Trailing zero padding does not affect the hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column, multiplier in zip(
        ngrams.T, arrays.splitmix64(np.arange(ngrams.shape[1])) | np.uint64(1)
    ):
        hashes += column * multiplier
    return hashes


class HashArray(NamedTuple):
    """Lookup table from n-gram hash to value, with keys sorted for binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: Sequence[str], values: np.ndarray, order: int) -> "HashArray":
        """Build from `ngrams` of at most `order` characters. Duplicates must have equal values."""
        padded = np.array(ngrams, f"<U{order}").view("<u4").reshape(-1, order)
        keys, first_indices = np.unique(hash_ngrams(padded), return_index=True)
        return cls(keys, values[first_indices].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up the value for each hash, returning `default` for missing keys."""
        found, indices = arrays.lookup_sorted(self.keys, hashes)
        values = np.full(len(hashes), default)
        values[found] = self.values[indices]
        return values


@dataclass(frozen=True)
class CharacterModel:
    """The discounted probability of each n-gram and the backoff weight of each context."""

    shares: HashArray
    backoffs: HashArray

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for start in reversed(range(ngrams.shape[1])):
            probability *= self.backoffs.get(hash_ngrams(ngrams[:, start:-1]), 1.0)
            probability += self.shares.get(hash_ngrams(ngrams[:, start:]), 0.0)
        return -np.log2(probability)


def fit_character_models(
    counts_df: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Fit one model per `lang` from the `count` of each `gram` of `order` characters.

    The models hold at most `max_grams` n-grams in total. Beyond that, a language's rarest n-grams
    are pruned and their mass moves to the context's backoff weight, so probabilities sum to one.
    """
    counts_by_order = [
        counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ]
    for _ in range(order - 1):
        # Lower orders use continuation counts: the number of distinct preceding characters.
        counts_by_order.append(
            counts_by_order[-1]
            .groupBy("lang", F.substr("gram", F.lit(2)).alias("gram"))
            .count()
        )
    ngrams_df = store(reduce(DataFrame.union, counts_by_order))

    # Window partitions are bounded: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy("lang", "context")
    discounted_count = F.when(
        F.col("count") >= F.col("least_count"), F.col("count") - _DISCOUNT
    )
    total = F.sum("count").over(context_window)
    smoothed_df = (
        ngrams_df.join(store(_compute_pruning_thresholds(ngrams_df, max_grams)), "lang")
        .withColumn("context", F.left("gram", F.length("gram") - 1))
        .withColumns(
            {
                "share": discounted_count / total,
                "backoff": 1 - F.sum(discounted_count).over(context_window) / total,
            }
        )
    )
    table = (
        smoothed_df.where("share IS NOT NULL").drop("count", "least_count").toArrow()
    )

    def build_model(lang_table: pa.Table) -> CharacterModel:
        return CharacterModel(
            HashArray.of(
                lang_table["gram"].to_pylist(), lang_table["share"].to_numpy(), order
            ),
            HashArray.of(
                lang_table["context"].to_pylist(),
                lang_table["backoff"].to_numpy(),
                order,
            ),
        )

    languages = sorted(table["lang"].unique().to_pylist())
    return {
        lang: build_model(table.filter(pc.equal(table["lang"], lang)))
        for lang in languages
    }


def _compute_pruning_thresholds(ngrams_df: DataFrame, max_grams: int) -> DataFrame:
    """Compute the count cutoff (`least_count`) per `lang`, splitting `max_grams` evenly."""
    budget = max_grams // max(ngrams_df.select("lang").distinct().count(), 1)
    bands = ngrams_df.groupBy("lang", F.floor(4 * F.log2("count")).alias("band"))
    bands = bands.agg(F.count("*").alias("grams"), F.min("count").alias("count"))
    running_total = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    )
    within_budget_df = bands.withColumn("so_far", running_total).where(
        F.col("so_far") <= budget
    )
    return within_budget_df.groupBy("lang").agg(F.min("count").alias("least_count"))
