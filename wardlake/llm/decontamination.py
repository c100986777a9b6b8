"""Detect and remove benchmark contamination in training documents using only Spark SQL.

The set of normalized benchmark n-gram hashes is measured and broadcast, falling back to a shuffle
only if it is too large. Every document n-gram is looked up in this set map-side. The few candidates
are then verified by exact match, so hash collisions cannot cause false positives. Matches are
joined back to the documents the same way, so the corpus is shuffled only if there are very many.

Normalization lowercases A-Z and extracts runs of ASCII letters, digits and non-ASCII characters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm import spans
from wardlake.llm.frames import (
    attach,
    temp_column_name,
    store,
    text_digest,
    to_valid_text,
)
from wardlake.operators.joins import as_lookup
from wardlake.sources import scratch

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD_CHAR_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark` items (`item_id`, `text`).

    Each item is split into n-grams of `window_words` words; a shorter item yields one n-gram, and
    an item without words yields none. Adds `n_words`, `hit_spans` (maximal word spans covered by
    matching n-grams), `n_hit` (the number of words in those spans), `items` (the distinct IDs of
    the matching items, as sorted strings) and `contaminated`.

    Null text has no words. An item with a null ID still matches but is omitted from `items`. Each
    row is evaluated on its own text, even if its `doc_id` is null or duplicated.
    """
    with_counts_df = docs.withColumn(
        "n_words", F.regexp_count(to_valid_text(), _word()).cast("long")
    )
    joined_df = attach(
        with_counts_df,
        _row_key(),
        as_lookup(_find_benchmark_matches(docs, benchmark, window_words)),
    )
    hit_spans = spans.coalesce_spans(F.col("hit_spans"))
    return joined_df.withColumns(
        {
            "hit_spans": hit_spans,
            "items": F.coalesce("items", F.array().cast("array<string>")),
            "n_hit": spans.covered_length(hit_spans),
            "contaminated": F.size(hit_spans) > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the documents with no benchmark matches, unchanged."""
    match_col = temp_column_name()
    matches_df = _find_benchmark_matches(docs, benchmark, window_words).select(
        "key", F.lit(True).alias(match_col)
    )
    return (
        attach(docs, _row_key(), as_lookup(matches_df))
        .where(F.col(match_col).isNull())
        .drop(match_col)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return all documents with matched words and their trailing separators removed."""
    spans_col = temp_column_name()
    tokens_col = temp_column_name()
    matches_df = _find_benchmark_matches(docs, benchmark, window_words).select(
        "key", F.col("hit_spans").alias(spans_col)
    )
    token_pattern = F.lit(f"{_WORD_CHAR_PATTERN}++{_SEPARATOR_PATTERN}*+")
    tokens = F.when(
        F.col(spans_col).isNotNull(),
        F.regexp_extract_all(to_valid_text(), token_pattern, 0),
    )

    def slice_tokens(span: Column) -> Column:
        return F.slice(tokens_col, span["start"] + 1, span["end"] - span["start"])

    clean_tokens = F.flatten(
        F.transform(
            spans.complement_spans(F.col(spans_col), F.size(tokens_col)), slice_tokens
        )
    )
    clean_text = F.concat(
        F.regexp_extract("text", f"^{_SEPARATOR_PATTERN}*+", 0),
        F.array_join(clean_tokens, ""),
    )
    return (
        attach(docs, _row_key(), as_lookup(matches_df))
        .withColumn(tokens_col, tokens)
        .withColumn(
            "text",
            F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(clean_text),
        )
        .drop(spans_col, tokens_col)
    )


@scratch.scope()
def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Materialize and return the `key`, `hit_spans` and `items` of each contaminated document."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    benchmark_ngrams_df = store(_build_benchmark_ngrams(benchmark, window_words))
    widths = sorted(
        width for (width,) in benchmark_ngrams_df.select("width").distinct().collect()
    )
    hashes_df = as_lookup(benchmark_ngrams_df.select("hash").distinct())
    items_by_ngram_df = as_lookup(
        benchmark_ngrams_df.groupBy("gram").agg(F.collect_set("item").alias("items"))
    )

    doc_ngrams_df = _build_document_ngrams(
        docs.select(_row_key().alias("key"), _extract_words()), widths or [window_words]
    )
    verified_df = doc_ngrams_df.join(hashes_df, "hash", "left_semi").join(
        items_by_ngram_df, "gram"
    )
    per_document_df = verified_df.groupBy("key").agg(
        F.collect_set(
            spans.span(F.col("start"), F.col("start") + F.col("width"))
        ).alias("spans"),
        F.collect_set("items").alias("items"),
    )
    matches_df = per_document_df.select(
        "key",
        spans.merge_spans(F.col("spans")).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
    )
    return scratch.promote_to_parent_scope(store(matches_df))


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item"), _extract_words()
    )
    with_width_df = items_df.withColumn(
        "width", F.least(F.size("words"), F.lit(window_words))
    )
    return _explode_ngrams(with_width_df.where("width > 0"), window_words)


def _build_document_ngrams(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    with_width_df = docs.withColumn("width", F.explode(F.lit(list(widths))))
    return _explode_ngrams(
        with_width_df.where(F.col("width") <= F.size("words")), max(widths)
    )


def _explode_ngrams(rows: DataFrame, max_width: int) -> DataFrame:
    """Explode `words` into one row per n-gram of `width` words, with `start`, `hash` and `gram`.

    Codegen evaluates `gram` only for rows that pass a broadcast join on `hash`. This requires
    `gram` to be non-nullable; otherwise Spark would insert a null check before the join.
    """
    start, width = F.col("start"), F.col("width")
    ngram_words = [
        F.when(width > i, F.get("words", start + i)) for i in range(max_width)
    ]
    return (
        rows.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - width))
        )
        .withColumn("hash", F.xxhash64(*ngram_words))
        .withColumn("gram", F.concat_ws(" ", F.slice("words", start + 1, width)))
        .drop("words")
    )


def _word() -> Column:
    return F.lit(f"{_WORD_CHAR_PATTERN}++")


def _extract_words() -> Column:
    lowercased = F.translate(to_valid_text(), _UPPER, _UPPER.lower())
    return F.regexp_extract_all(lowercased, _word(), 0).alias("words")


def _row_key() -> Column:
    """Build the join key for a document.

    The ID hash avoids skew from duplicate texts, and the digest distinguishes rows sharing an ID.
    """
    return F.struct(
        F.xxhash64("doc_id").alias("id_hash"), text_digest().alias("digest")
    )
