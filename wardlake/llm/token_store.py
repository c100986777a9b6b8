"""Store a tokenized corpus in entropy-coded files whose blocks can be decoded in parallel.

All blocks share one frequency table computed over the whole corpus; see `rans`. Folder layout:

    frequencies.bin   the frequency table
    shard-*.rans      blocks, one checkpoint per block, and a trailer

Documents are sorted by ascending `doc_id` across shards in file name order. A block contains whole
documents: their IDs and lengths, the rANS lane states, and the encoded words. Its checkpoint
records its offset, size and counts, plus checksums of its bytes and its decoded token IDs. The
trailer stores the block count and checksums of the checkpoints and the frequency table.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import storage
from wardlake.llm.arrays import lengths_to_offsets
from wardlake.llm.batches import (
    Batches,
    Columns,
    build_binary_array,
    unpack_binary_array,
    map_arrow_partitions,
    iter_rows,
)
from wardlake.llm.frames import store, with_exclusive_prefix_sum
from wardlake.llm.rans import CorruptDataError, FrequencyTable
from wardlake.llm.tokenizing import Vocabulary, tokenize
from wardlake.sources import files, scratch

FREQUENCY_TABLE_FILE = "frequencies.bin"

_SUFFIX = ".rans"
_MAGIC = b"WLRANS01"
_TRAILER = struct.Struct("<III8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")])
_CHECKPOINT_DTYPE = np.dtype(
    [
        (field, "<i8")
        for field in (
            "offset",
            "size",
            "documents",
            "tokens",
            "lanes",
            "bytes_crc",
            "ids_crc",
        )
    ]
)


@scratch.scope()
def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    *,
    block_tokens: int = 2**21,
    shard_tokens: int = 2**28,
) -> int:
    """Tokenize `docs`, write them to an empty or new `folder`, and return the token count.

    Null or empty text is stored as just the end-of-document token. Rows with a duplicate `doc_id`
    are all written, ordered by a checksum of their token IDs, and null document IDs sort first.
    Documents are never split, so a block can exceed `block_tokens`. Empty input writes only the
    frequency table. Extra columns are ignored.
    """
    uri = storage.create_folder(docs.sparkSession, folder)
    id_type = vocabulary.id_type
    tokens_df = store(tokenize(docs, vocabulary).withColumn("tie", F.crc32("ids")))
    table_bytes = FrequencyTable.from_counts(
        _count_token_ids(tokens_df, vocabulary)
    ).to_bytes()
    with storage.create_file(f"{uri}/{FREQUENCY_TABLE_FILE}") as file:
        file.write(table_bytes)

    def count_tokens(row: dict) -> int:
        return len(row["ids"]) // id_type.itemsize

    def write_partition(batches: Batches) -> Iterator[Columns]:
        table = FrequencyTable.from_bytes(table_bytes)
        for shard_index, rows in enumerate(
            storage.chunk_by_size(iter_rows(batches), count_tokens, shard_tokens)
        ):
            blocks = map(list, storage.chunk_by_size(rows, count_tokens, block_tokens))
            with storage.create_file(
                storage.get_task_file_uri(uri, shard_index, _SUFFIX)
            ) as shard:
                tokens_written = _write_shard(shard, blocks, table, id_type)
            yield {"tokens": [tokens_written]}

    sort_keys = ["doc_id", "tie"]
    sorted_df = tokens_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "ids"
    )
    return (
        map_arrow_partitions(sorted_df, write_partition, "tokens long")
        .agg(F.sum("tokens"))
        .first()[0]
        or 0
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by `write_tokens`, decoding its blocks in parallel.

    Returns one row per document with `doc_id`, `start` (its token offset in the corpus),
    `n_tokens`, and `ids` as little-endian uint32 values. Corrupt data raises `CorruptDataError`.
    """
    with storage.open_file(
        f"{files.to_uri(spark, folder)}/{FREQUENCY_TABLE_FILE}"
    ) as file:
        table_bytes = file.read()

    def list_blocks(batches: Batches) -> Iterator[Columns]:
        for shard in iter_rows(batches):
            checkpoints = _read_checkpoints(shard["file"], zlib.crc32(table_bytes))
            fields = {field: checkpoints[field] for field in _CHECKPOINT_DTYPE.names}
            yield {"file": [shard["file"]] * len(checkpoints), **fields}

    def decode_blocks(batches: Batches) -> Iterator[Columns]:
        table = FrequencyTable.from_bytes(table_bytes)
        return (_read_block(block, table) for block in iter_rows(batches))

    schema = ", ".join(
        ["file string", *(f"{field} long" for field in _CHECKPOINT_DTYPE.names)]
    )
    blocks_df = map_arrow_partitions(
        storage.list_files(spark, folder, f"*{_SUFFIX}"), list_blocks, schema
    )
    with_offsets_df = with_exclusive_prefix_sum(
        blocks_df, ["file", "offset"], "tokens", into="start"
    )
    repartitioned_df = storage.repartition_for_io(with_offsets_df, "file", "offset")
    return map_arrow_partitions(
        repartitioned_df,
        decode_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _count_token_ids(tokens_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    vocab_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_partition(batches: Batches) -> Iterator[Columns]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = unpack_binary_array(batch["ids"])[0].view(id_type)
            for chunk in np.array_split(ids, len(ids) // 2**20 + 1):
                partial_counts += np.bincount(chunk, minlength=vocab_size)
        yield {
            "id": np.flatnonzero(partial_counts),
            "count": partial_counts[partial_counts > 0],
        }

    partial_counts_df = map_arrow_partitions(
        tokens_df.select("ids"), count_partition, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _write_shard(
    shard: pa.NativeFile,
    blocks: Iterable[list[dict]],
    table: FrequencyTable,
    id_type: np.dtype,
) -> int:
    entries = []
    for rows in blocks:
        ids = np.frombuffer(b"".join(row["ids"] for row in rows), id_type).astype("<u4")
        documents = [
            (
                row["doc_id"] or 0,
                row["doc_id"] is None,
                len(row["ids"]) // id_type.itemsize,
            )
            for row in rows
        ]
        states, words = table.encode(ids)
        block = (
            np.array(documents, _DOCUMENT_DTYPE).tobytes()
            + states.tobytes()
            + words.tobytes()
        )
        checksums = zlib.crc32(block), zlib.crc32(ids)
        entries.append(
            (shard.tell(), len(block), len(rows), len(ids), len(states), *checksums)
        )
        shard.write(block)

    checkpoints = np.array(entries, _CHECKPOINT_DTYPE)
    shard.write(index_bytes := checkpoints.tobytes())
    table_crc = zlib.crc32(table.to_bytes())
    shard.write(_TRAILER.pack(len(entries), zlib.crc32(index_bytes), table_crc, _MAGIC))
    return int(checkpoints["tokens"].sum())


def _read_checkpoints(uri: str, table_crc: int) -> np.ndarray:
    with storage.open_file(uri) as shard:
        index_end = max(shard.size() - _TRAILER.size, 0)
        trailer = shard.read_at(_TRAILER.size, index_end).ljust(_TRAILER.size)
        num_blocks, index_crc, stored_table_crc, magic = _TRAILER.unpack(trailer)
        index_size = num_blocks * _CHECKPOINT_DTYPE.itemsize
        if magic != _MAGIC or index_size > index_end:
            raise CorruptDataError(f"{uri} does not end with a valid trailer")
        index_bytes = shard.read_at(index_size, index_end - index_size)
    if zlib.crc32(index_bytes) != index_crc:
        raise CorruptDataError(f"the checkpoints of {uri} fail their checksum")
    if stored_table_crc != table_crc:
        raise CorruptDataError(f"{uri} was coded with another frequency table")
    return np.frombuffer(index_bytes, _CHECKPOINT_DTYPE)


def _read_block(block: dict, table: FrequencyTable) -> Columns:
    location = f"the block at byte {block['offset']} of {block['file']}"
    with storage.open_file(block["file"]) as shard:
        data = shard.read_at(block["size"], block["offset"])
    if zlib.crc32(data) != block["bytes_crc"]:
        raise CorruptDataError(f"{location} fails its checksum")

    documents = np.frombuffer(data, _DOCUMENT_DTYPE, block["documents"])
    states = np.frombuffer(data, "<u8", block["lanes"], documents.nbytes)
    words = np.frombuffer(data[documents.nbytes + states.nbytes :], "<u4")
    ids = table.decode(states, words, block["tokens"])
    if zlib.crc32(ids) != block["ids_crc"]:
        raise CorruptDataError(f"the ids of {location} fail their checksum")

    offsets = lengths_to_offsets(documents["n_tokens"])
    return {
        "doc_id": pa.array(
            documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
        ),
        "start": block["start"] + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": build_binary_array(ids, offsets),
    }
