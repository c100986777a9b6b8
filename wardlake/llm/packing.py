"""Pack documents into as few fixed-length training sequences as possible.

Spark splits the documents into pieces and computes a length histogram, `patterns` builds a packing
plan from it, and Spark assigns the k-th piece of each length to the k-th slot of that length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.arrays import lengths_to_offsets, segment_ids, places
from wardlake.llm.batches import Columns, build_binary_array, map_chunks
from wardlake.llm.frames import store
from wardlake.llm.patterns import PackingPattern, plan_packing
from wardlake.llm.tokenizing import TEXT_BATCH_BYTES, Vocabulary, select_texts
from wardlake.sources.frames import create_local_dataframe

_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_tokens: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `max_tokens` tokens.

    Returns one row per piece: `doc_id`, `piece`, `start`, `length`, and `ids` as little-endian
    32-bit integers. A document is split only if it exceeds `max_tokens` including its end id, and
    every piece but the first is full. A null or empty text yields one piece holding the end id.
    Rows are processed independently, even with a null or duplicate `doc_id`. Other columns are
    ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, doc_offsets = vocabulary.encode(batch["text"])
        full_pieces, remainder = np.divmod(np.diff(doc_offsets) - 1, max_tokens)
        doc_index = segment_ids(full_pieces + 1)
        piece_index = places(full_pieces + 1)
        length = np.where(piece_index == 0, remainder[doc_index] + 1, max_tokens)
        piece_offsets = lengths_to_offsets(length)
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": piece_offsets[:-1] - doc_offsets[doc_index],
            "length": length,
            "ids": build_binary_array(ids, piece_offsets),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(select_texts(docs), split_batch, schema, TEXT_BATCH_BYTES)


def assign_pieces_to_sequences(
    pieces: DataFrame, max_tokens: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` within that sequence.

    Every `length` must be between 1 and `max_tokens`. Sequence ids are consecutive from 0. The
    result is always a valid packing, and is deterministic if the `order_by` columns uniquely
    identify the rows. Empty input produces empty output.
    """
    materialized = store(pieces.drop("sequence_id", "offset"))
    histogram = _compute_length_histogram(materialized, max_tokens)
    slots = create_local_dataframe(
        pieces.sparkSession, _iter_slots(plan_packing(histogram)), _SLOTS_SCHEMA
    )

    # Broadcast the plan: it has only a few rows per length, regardless of the number of pieces.
    joined = _rank_within_length(materialized, histogram, order_by).join(
        F.broadcast(slots), "length"
    )
    return joined.where("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `doc_ids`, `lengths` and concatenated `ids`."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    pieces = F.sort_array(F.collect_list(piece)).alias("pieces")
    grouped = assigned_pieces.groupBy("sequence_id").agg(pieces)
    return grouped.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _compute_length_histogram(pieces: DataFrame, max_tokens: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    counts = dict(pieces.groupBy(length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces do not have 1 to {max_tokens} tokens")
    return np.array([counts.get(n, 0) for n in range(max_tokens + 1)])


def _iter_slots(plan: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a row per pattern and length that maps a rank range to sequence ids and offsets."""
    first_sequence, next_rank = 0, Counter()
    for lengths, repeats in plan:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            end_rank = next_rank[length] + per_sequence * repeats
            yield length, next_rank[
                length
            ], end_rank, per_sequence, first_sequence, offset
            next_rank[length], offset = end_rank, offset + per_sequence * length
        first_sequence += repeats


def _rank_within_length(
    pieces: DataFrame, histogram: np.ndarray, order_by: Sequence[str]
) -> DataFrame:
    """Return each piece as a `row` struct with its `length` and zero-based `rank` in that length.

    To avoid skew, the n pieces of each length are hashed into about sqrt(n) buckets. This spreads
    even the full-length pieces, which are the majority, across many tasks.
    """
    num_buckets = F.get(
        F.lit(np.sqrt(histogram).astype(np.int64) + 1), F.col("length").cast("int")
    )
    bucketed = pieces.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long").alias("length"),
        F.pmod(F.xxhash64(*order_by), num_buckets).alias("bucket"),
    )
    sizes = bucketed.groupBy("length", "bucket").count()
    length_window = Window.partitionBy("length").orderBy("bucket")
    base_ranks = sizes.withColumn(
        "base", F.sum("count").over(length_window) - F.col("count")
    ).drop("count")
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        *[F.col("row")[c] for c in order_by]
    )
    rank = F.col("base") + F.row_number().over(bucket_window) - 1
    return bucketed.join(base_ranks, ["length", "bucket"]).withColumn("rank", rank)
