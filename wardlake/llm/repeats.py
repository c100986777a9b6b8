"""Find every long repeated substring in a corpus using distributed prefix doubling.

Suffixes that start at anchors (see `anchors`) get a 64-bit hash of their first phrase as their
initial rank. Each iteration pairs a suffix's rank with the rank at a doubled offset, then sorts and
reranks the pairs (Manber and Myers 1993). A suffix is discarded as soon as its rank is unique
(Dementiev et al. 2008), and is finished when another doubling would exceed the threshold. The
prefix ranked by then is its core. Finally, the context bytes on both sides of matching cores are
compared, so the result is byte-exact.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardlake.llm import spans
from wardlake.llm.anchors import Winnowing
from wardlake.llm.arrays import segment_ids
from wardlake.llm.batches import Columns, unpack_binary_array, map_chunks
from wardlake.llm.frames import (
    attach,
    temp_column_name,
    store,
    materialize_and_count,
    text_bytes,
    text_digest,
)
from wardlake.sources import scratch

# Each iteration of the final comparison splits a row's substrings into this many blocks.
_BRANCHING_FACTOR = 5


def find_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Add a `repeat_spans` column, and a `kept` column with the text bytes outside those spans.

    The spans are the maximal runs of UTF-8 bytes covered by a substring of `min_bytes` that also
    occurs at another position, in any row. Occurrences may overlap but never cross documents. Null
    text is treated as empty, and text shorter than `min_bytes` has no spans. Each row counts
    separately regardless of `doc_id`, so the text of a duplicate row counts as repeated.
    """
    joined = attach(
        docs,
        text_digest(),
        _find_repeated_spans(docs, min_bytes).toDF("_", "repeat_spans"),
    )
    runs = spans.coalesce_spans(F.col("repeat_spans"))
    remaining_bytes = _text_outside_spans(runs, whole_characters=False).cast("binary")
    return joined.withColumns({"repeat_spans": runs, "kept": remaining_bytes})


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove repeated substrings from documents, dropping those that are entirely repeated.

    Partially covered characters are removed too, so the text stays valid Unicode. Documents
    without repeats, including null and empty ones, are unchanged.
    """
    spans_col = temp_column_name()
    joined = attach(
        docs, text_digest(), _find_repeated_spans(docs, min_bytes).toDF("_", spans_col)
    )
    no_repeats = F.col(spans_col).isNull()
    text = F.when(no_repeats, F.col("text")).otherwise(
        _text_outside_spans(F.col(spans_col), whole_characters=True)
    )
    should_keep = no_repeats | (
        spans.covered_length(F.col(spans_col)) < F.octet_length("text")
    )
    return joined.where(should_keep).withColumn("text", text).drop(spans_col)


@scratch.scope()
def _find_repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the materialized `digest` and `runs` of each distinct text that has repeats."""
    if min_bytes < 2:
        raise ValueError("a repeat has at least two bytes")
    winnowing = Winnowing(min_bytes)
    distinct = docs.groupBy(text_bytes().alias("text")).agg(
        F.count("*").alias("copies")
    )
    texts = store(
        distinct.withColumns(
            {
                "text_id": F.monotonically_increasing_id(),
                "digest": text_digest(),
                "size": F.length("text"),
            }
        )
    )
    cores = _find_repeated_cores(texts.select("text_id", "text"), winnowing)
    contexts = _with_core_context(
        texts.select("text_id", "text").join(cores, "text_id"), winnowing
    )
    contexts = store(contexts)

    # Repeated substrings start at all candidate positions except those of the unique substrings.
    size = F.col("size")
    duplicate_texts = texts.where((F.col("copies") > 1) & (size >= min_bytes))
    starts = contexts.select("text_id", _substring_start_span(min_bytes))
    exclusions = _find_unique_substrings(contexts, winnowing).select(
        "text_id", spans.exclusion_span(F.col("span"))
    )
    per_text = (
        starts.union(exclusions)
        .groupBy("text_id")
        .agg(F.collect_list("span").alias("spans"))
    )
    covered_spans = F.transform(
        spans.subtract_exclusions(F.col("spans")),
        lambda run: spans.span(run["start"], run["end"] + (min_bytes - 1)),
    )
    single_copy = per_text.join(
        texts.where("copies = 1").select("text_id", "digest"), "text_id"
    )
    runs = single_copy.select("digest", spans.merge_spans(covered_spans).alias("runs"))
    full_text_runs = duplicate_texts.select(
        "digest", F.array(spans.span(F.lit(0), size))
    )
    return scratch.promote_to_parent_scope(store(runs.union(full_text_runs))).where(
        F.size("runs") > 0
    )


@scratch.scope()
def _find_repeated_cores(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return the repeated `cores` per `text_id`, each with its anchor `index`, `depth`, `rank`."""

    def hash_phrases(batch: pa.RecordBatch) -> Columns:
        data, offsets = unpack_binary_array(batch["text"])
        anchors = winnowing.anchors(data, offsets)
        hashes = map(
            xxh3_64_intdigest, _slice_bytes(data, anchors.position, anchors.phrase_end)
        )
        ranks = np.fromiter(hashes, np.uint64).view(np.int64)
        text_ids = batch["text_id"].take(anchors.text)
        return {
            "text_id": text_ids,
            "index": anchors.index,
            "reach": anchors.reach,
            "rank": ranks,
        }

    hashed = store(
        map_chunks(texts, hash_phrases, "text_id long, index int, reach int, rank long")
    )
    duplicate_ranks = store(
        hashed.groupBy("rank").count().where("count > 1").select("rank")
    )
    ranked = hashed.join(duplicate_ranks, "rank", "left_semi")
    depth = 1
    finished = []
    text_window = Window.partitionBy("text_id").orderBy("index")
    while True:
        # Discarded suffixes leave gaps, so rows `depth` apart may not be `depth` anchors apart.
        is_contiguous = (
            F.lead("index", depth).over(text_window) == F.col("index") + depth
        )
        next_rank = F.when(is_contiguous, F.lead("rank", depth).over(text_window))
        is_finished = F.col("reach") < 2 * depth
        is_active = ~is_finished & F.col("next_rank").isNotNull()
        pairs, active_count = materialize_and_count(
            ranked.withColumn("next_rank", next_rank), is_active
        )

        core = F.struct("index", F.lit(depth).alias("depth"), "rank").alias("core")
        finished.append(pairs.where(is_finished).select("text_id", core))
        if not active_count:
            break
        ranked = _rerank(pairs.where(is_active))
        depth = 2 * depth

    per_text = reduce(DataFrame.union, finished).groupBy("text_id")
    return scratch.promote_to_parent_scope(
        store(per_text.agg(F.collect_list("core").alias("cores")))
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Replace each rank pair with its `rank` in sorted order, dropping the unique pairs.

    Pairs are deduplicated before the sort, and skewed keys are split in the join. Ranks are not
    consecutive, but are stable across task retries, since a retry sorts the same distinct pairs.
    """
    pair_cols = ["rank", "next_rank"]
    repeated = pairs.groupBy(*pair_cols).count().where("count > 1").drop("count")
    ordered = repeated.repartitionByRange(*pair_cols).sortWithinPartitions(*pair_cols)
    ranks = ordered.withColumn("new_rank", F.monotonically_increasing_id())
    return (
        pairs.join(ranks, pair_cols)
        .drop(*pair_cols)
        .withColumnRenamed("new_rank", "rank")
    )


def _with_core_context(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return the context of each of the `cores`: the bytes covering all its anchor's substrings.

    A context begins at `start` and consists of `left`, the core of `width` bytes, and `right`.
    """

    def extract_contexts(batch: pa.RecordBatch) -> Columns:
        data, offsets = unpack_binary_array(batch["text"])
        anchors = winnowing.anchors(data, offsets)
        cores = batch["cores"]
        text_index = segment_ids(cores.value_lengths().to_numpy())
        index, depth, rank = (field.to_numpy() for field in cores.flatten().flatten())
        anchor_index = np.searchsorted(anchors.text, text_index) + index
        has_substrings = (anchors.strings_end - anchors.strings_start)[
            anchor_index
        ] >= winnowing.length
        text_index, anchor_index, depth, rank = (
            field[has_substrings] for field in (text_index, anchor_index, depth, rank)
        )

        start = anchors.strings_start[anchor_index]
        core_start = anchors.position[anchor_index]
        core_end = anchors.phrase_end[anchor_index + depth - 1]
        return {
            "text_id": batch["text_id"].take(text_index),
            "depth": depth,
            "rank": rank,
            "start": start - offsets[text_index],
            "left": _slice_bytes(data, start, core_start),
            "width": core_end - core_start,
            "right": _slice_bytes(data, core_end, anchors.strings_end[anchor_index]),
        }

    schema = "text_id long, depth int, rank long, start int, left binary, width int, right binary"
    return map_chunks(texts, extract_contexts, schema)


def _find_unique_substrings(contexts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return the `text_id` and `span` of start positions for the unique substrings in `contexts`.

    Identical contexts are deduplicated, so a position is only valid if there is a single copy. A
    rank with one distinct context is resolved: its substrings are all unique or all repeated. The
    rest are split into blocks and reranked by the bytes their substrings share, repeating down to
    individual substrings.
    """
    pending = contexts.withColumn("copies", F.lit(1))
    keys = ["depth", "rank"]
    block_size, unique_dfs = winnowing.spacing, []
    aggs = [
        F.sum("copies").alias("copies"),
        *[F.min(c).alias(c) for c in ("text_id", "start")],
    ]
    end = F.min(_substring_start_span(winnowing.length)["end"]).alias("end")
    while True:
        distinct = store(pending.groupBy(*keys, "left", "width", "right").agg(*aggs))
        ranks = distinct.groupBy(*keys).agg(
            (F.count("*") > 1).alias("mixed"), *aggs, end
        )
        ranks = ranks.withColumn("new", F.monotonically_increasing_id())
        ranks, unresolved_count = materialize_and_count(
            ranks.where("mixed OR copies = 1"), F.col("mixed")
        )
        span = spans.span(F.col("start"), F.col("end")).alias("span")
        unique_dfs.append(ranks.where("copies = 1").select("text_id", span))
        if not unresolved_count:
            return reduce(DataFrame.union, unique_dfs)

        pending = distinct.join(ranks.where("mixed").select(*keys, "new"), keys).drop(
            *keys
        )
        block_size = -(-block_size // _BRANCHING_FACTOR)
        keys = ["rank", "before", "after"]
        pending = _split_into_blocks(
            pending.withColumnRenamed("new", "rank"), block_size, winnowing.length
        )


def _split_into_blocks(contexts: DataFrame, block_size: int, length: int) -> DataFrame:
    """Split each row's substrings into blocks of `block_size` by their left context length.

    Bytes common to a block's substrings move from `left` and `right` to `before` and `after`.
    """
    max_left = F.length("left")
    unranked_len = length - F.col("width")
    min_left = unranked_len - F.length("right")
    low = F.col("low")
    high = F.least(max_left, low + block_size - 1)
    after_len = F.greatest(unranked_len - (low + block_size - 1), F.lit(0))
    lower_bounds = F.sequence(
        min_left - min_left % block_size, max_left, F.lit(block_size)
    )
    return contexts.withColumn("low", F.explode(lower_bounds)).select(
        "text_id",
        "rank",
        "copies",
        (F.col("start") + max_left - high).alias("start"),
        F.substring("left", max_left - high + 1, high - low).alias("left"),
        F.substring("left", max_left - low + 1, low).alias("before"),
        (F.col("width") + low + after_len).alias("width"),
        F.substring("right", 1, after_len).alias("after"),
        F.substring(
            "right", after_len + 1, unranked_len - F.greatest(min_left, low) - after_len
        ).alias("right"),
    )


def _substring_start_span(length: int) -> Column:
    """Return the span of start positions of a context's substrings."""
    num_substrings = (
        F.length("left") + F.col("width") + F.length("right") - (length - 1)
    )
    return spans.span(F.col("start"), F.col("start") + num_substrings).alias("span")


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _text_outside_spans(runs: Column, *, whole_characters: bool) -> Column:
    """Return the bytes of `text` outside `runs` as a string."""

    def snap_to_char_boundary(data: Column, position: Column, direction: int) -> Column:
        def boundary_or_null(offset: Column) -> Column:
            return F.when(
                ~F.substring(data, offset + 1, 1).between(b"\x80", b"\xbf"), offset
            )

        return F.coalesce(
            *[boundary_or_null(position + direction * step) for step in range(4)],
            position
        )

    def extract_gap(data: Column, gap: Column) -> Column:
        start, end = gap["start"], gap["end"]
        if whole_characters:
            start = snap_to_char_boundary(data, start, 1)
            end = snap_to_char_boundary(data, end, -1)
        return F.substring(data, start + 1, end - start).cast("string")

    def concat_gaps(data: Column) -> Column:
        segments = F.transform(
            spans.complement_spans(runs, F.length(data)),
            lambda gap: extract_gap(data, gap),
        )
        return F.array_join(segments, "")

    # Pass the bytes as a lambda argument so they are copied once rather than once per segment.
    return F.transform(F.array(text_bytes()), concat_gaps)[0]
