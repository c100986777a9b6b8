"""Language identification using character n-gram models.

Each text is assigned the language whose `kneser_ney` model has the lowest cross-entropy, in bits
per character. For calibration, a 10% holdout set is scored by models trained on the other 90%. This
gives the softmax temperature that converts cross-entropies to probabilities, and a threshold per
language that its own texts rarely exceed. Texts above it are rejected as an unknown language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.llm.batches import (
    Batches,
    Columns,
    map_chunks,
    map_arrow_partitions,
    make_text_udf,
    iter_chunks,
)
from wardlake.llm.frames import store, to_valid_text, with_struct_fields
from wardlake.llm.kneser_ney import (
    CharacterModel,
    fit_character_models,
    iter_ngram_chunks,
)
from wardlake.sources import scratch

UNDETERMINED = "und"

_CHUNK_BYTES = 2**21
_TEMPERATURES = [2 ** (step / 2) for step in range(-6, 13)]
_BINS_PER_BIT = 100
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character n-gram models and their calibration parameters."""

    order: int
    models: dict[str, CharacterModel]
    temperature: float = 1.0
    ceilings: dict[str, float] = field(default_factory=dict)

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each model, and its character count."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts))
        for chunk in iter_ngram_chunks(texts, self.order):
            offsets = np.flatnonzero(np.diff(chunk.text, prepend=-1))
            text_ids = chunk.text[offsets]
            ngram_ids = chunk.gram.astype(np.intp)
            lengths[text_ids] += np.diff(offsets, append=len(ngram_ids))
            for lang_index, model in enumerate(self.models.values()):
                bits[text_ids, lang_index] += np.add.reduceat(
                    model.bits(chunk.grams)[ngram_ids], offsets
                )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def predict(self, texts: Sequence[str]) -> Columns:
        """Predict each text's language, returning the columns described in `identify_languages`."""
        predictions = [(UNDETERMINED, 0.0, None, True)] * len(texts)
        if languages := list(self.models):
            entropies, lengths = self.cross_entropies(texts)
            scores = _compute_posteriors(entropies, lengths, self.temperature).max(
                axis=1
            )
            for text_index, lang_index in enumerate(entropies.argmin(axis=1)):
                if any(map(str.isalpha, texts[text_index])):
                    lang = languages[lang_index]
                    entropy = entropies[text_index, lang_index]
                    rejected = bool(entropy > self.ceilings.get(lang, np.inf))
                    predictions[text_index] = (
                        lang,
                        scores[text_index],
                        entropy,
                        rejected,
                    )
        column_names = ("lang_pred", "score", "cross_entropy", "rejected")
        return dict(zip(column_names, map(list, zip(*predictions))))


@scratch.scope()
def fit_identifier(
    docs: DataFrame,
    *,
    order: int = 4,
    rejection_rate: float = 0.005,
    max_grams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train on the full `text` of every document with a non-null `lang` and at least one letter.

    About `rejection_rate` of a known language's texts will be rejected; a language with too few
    texts to calibrate rejects none. `max_grams` limits the size of the models, which are broadcast.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string").alias("lang"), to_valid_text().alias("text")
    )
    labelled_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled_df = labelled_df.withColumn(
        "held_back", F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    )

    counts_df = store(_count_ngrams(labelled_df, order))
    uncalibrated = LanguageIdentifier(
        order, fit_character_models(counts_df.where("NOT held_back"), order, max_grams)
    )
    calibrated = _calibrate(
        uncalibrated, labelled_df.where("held_back"), rejection_rate
    )
    return replace(calibrated, models=fit_character_models(counts_df, order, max_grams))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, its probability as `score`, its `cross_entropy`, and `rejected`.

    Uses only the text and requires no shuffle. Ties are broken alphabetically by language. Rejected
    texts still report their closest language. Texts that are null or have no letters are labelled
    `und` with a score of 0 and rejected, as is every text if the identifier has no models.
    """
    spark = docs.sparkSession
    broadcast_identifier = spark.sparkContext.broadcast(identifier)
    schema = StructType.fromDDL(_PREDICTION_SCHEMA)
    predict_udf = make_text_udf(
        spark,
        lambda texts: broadcast_identifier.value.predict(texts),
        schema,
        _CHUNK_BYTES,
    )
    return with_struct_fields(docs, predict_udf(to_valid_text()))


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    group_cols = ["lang", "held_back", "gram"]

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[pa.Table]:
        languages = chunk["lang"].dictionary_encode()
        is_holdout = chunk["held_back"].to_numpy(False)
        text_group_ids = 2 * languages.indices.to_numpy().astype(np.int64) + is_holdout
        for ngram_chunk in iter_ngram_chunks(chunk["text"].to_pylist(), order):
            composite_keys = (
                text_group_ids[ngram_chunk.text] * len(ngram_chunk.grams)
                + ngram_chunk.gram
            )
            composite_keys, counts = np.unique(composite_keys, return_counts=True)
            group_ids, ngram_ids = np.divmod(
                composite_keys, max(len(ngram_chunk.grams), 1)
            )
            ngram_strings = pa.array(
                ngram_chunk.grams.view(f"<U{order}").ravel(), pa.string()
            )
            columns = [
                languages.dictionary.take(group_ids // 2),
                group_ids % 2 == 1,
                ngram_strings.take(ngram_ids),
            ]
            yield pa.table([*columns, counts], [*group_cols, "count"])

    def count_per_batch(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            if tables := [
                table
                for chunk in iter_chunks(batch, _CHUNK_BYTES)
                for table in count_chunk(chunk)
            ]:
                grouped = pa.concat_tables(tables).group_by(
                    group_cols, use_threads=False
                )
                totals = grouped.aggregate([("count", "sum")])
                yield {
                    name: totals[name].combine_chunks() for name in totals.column_names
                }

    schema = "lang string, held_back boolean, gram string, count_sum long"
    partial_counts_df = map_arrow_partitions(labelled_df, count_per_batch, schema)
    return partial_counts_df.groupBy(*group_cols).agg(F.sum("count_sum").alias("count"))


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, rejection_rate: float
) -> LanguageIdentifier:
    """Fit the temperature (by lowest Brier score) and the rejection thresholds on `holdout_df`."""
    languages = list(identifier.models)
    broadcast_identifier = holdout_df.sparkSession.sparkContext.broadcast(identifier)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        entropies, lengths = broadcast_identifier.value.cross_entropies(
            chunk["text"].to_pylist()
        )
        one_hot_labels = chunk["lang"].to_numpy(False)[:, None] == np.array(
            languages, object
        )
        errors = [
            ((_compute_posteriors(entropies, lengths, t) - one_hot_labels) ** 2).sum(1)
            for t in _TEMPERATURES
        ]
        bins = np.ceil(entropies[one_hot_labels] * _BINS_PER_BIT)
        return {
            "lang": chunk["lang"],
            "bin": bins,
            "errors": list(np.stack(errors, axis=1)),
        }

    known_lang_df = holdout_df.where(F.col("lang").isin(languages))
    schema = "lang string, bin double, errors array<double>"
    scored_df = store(map_chunks(known_lang_df, score_chunk, schema, _CHUNK_BYTES))
    total_errors = scored_df.agg(
        *[F.sum(F.col("errors")[i]) for i in range(len(_TEMPERATURES))]
    ).first()
    if total_errors[0] is None:
        return identifier

    # Conformal quantile: a new text exceeds the k-th of n scores with probability 1 - k / (n + 1).
    lang_window = Window.partitionBy("lang")
    coverage = F.sum("count").over(lang_window.orderBy("bin")) / (
        F.sum("count").over(lang_window) + 1
    )
    histogram_df = (
        scored_df.groupBy("lang", "bin").count().withColumn("share", coverage)
    )
    thresholds_df = (
        histogram_df.where(F.col("share") >= 1 - rejection_rate)
        .groupBy("lang")
        .agg(F.min("bin") / _BINS_PER_BIT)
    )
    temperature = _TEMPERATURES[np.argmin(total_errors)]
    return replace(
        identifier, temperature=temperature, ceilings=dict(thresholds_df.collect())
    )


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Return softmax probabilities per language.

    Logits are scaled by sqrt(n), as the standard error of a mean over n characters is proportional
    to 1 / sqrt(n).
    """
    excess_entropy = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp2(-excess_entropy * np.sqrt(lengths)[:, None] / temperature)
    return odds / odds.sum(axis=1, keepdims=True)
