"""Recover document boundaries and token counts from flat token files that have no index.

These files contain only fixed-width ids, with an end id after each document. Tasks scan blocks for
that id independently. A prefix scan over small per-block summaries then gives each block the number
of preceding documents and the start position of its first document.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm import storage
from wardlake.llm.batches import Batches, Columns, map_arrow_partitions, iter_rows
from wardlake.llm.frames import store


def count_tokens(
    spark: SparkSession,
    folder: str,
    end_id: int,
    *,
    id_type: str | np.dtype = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return one row per document in the files under `folder` whose names match `pattern`.

    The columns are `file`, `ordinal` and `start` (the document index and token offset in the file),
    `n_tokens` (including the end id) and `terminated`. An end id directly after another is an empty
    document of one token. Ids after a file's last end id form an unterminated document. A document
    may span any number of blocks, but never two files. An empty file or folder yields no rows, and
    a file truncated in the middle of an id raises an error.
    """
    id_type = np.dtype(id_type)
    if not 0 <= end_id <= np.iinfo(id_type).max:
        raise ValueError(f"the end id {end_id} is no value of type {id_type}")

    def scan_blocks(batches: Batches) -> Iterator[Columns]:
        return (
            _find_document_ends(block, end_id, id_type, block_tokens)
            for block in iter_rows(batches)
        )

    offsets = F.sequence(
        F.lit(0), F.col("size") - 1, F.lit(block_tokens * id_type.itemsize)
    )
    blocks = storage.list_files(spark, folder, pattern).withColumn(
        "offset", F.explode(offsets)
    )
    schema = "file string, offset long, ends array<long>, found long, last_end long, open_end long"
    scanned_blocks = store(
        map_arrow_partitions(
            storage.repartition_for_io(blocks, "file", "offset"), scan_blocks, schema
        )
    )
    return _extract_document_spans(
        scanned_blocks.join(_compute_block_prefixes(scanned_blocks), ["file", "offset"])
    )


def _find_document_ends(
    block: dict, end_id: int, id_type: np.dtype, block_tokens: int
) -> Columns:
    """Return a block's document end positions, as token offsets in the file, and their summary."""
    id_bytes = id_type.itemsize
    offset = block["offset"]
    if block["size"] % id_bytes:
        raise ValueError(f"{block['file']} ends within an id of {id_bytes} bytes")
    with storage.open_file(block["file"]) as file:
        data = file.read_at(
            min(block_tokens * id_bytes, block["size"] - offset), offset
        )
    ids = np.frombuffer(data, id_type)

    ends = np.flatnonzero(ids == end_id) + offset // id_bytes + 1
    unterminated_end = None
    if offset + len(data) == block["size"] and ids[-1] != end_id:
        unterminated_end = block["size"] // id_bytes
        ends = np.append(ends, unterminated_end)
    return {
        "file": [block["file"]],
        "offset": [offset],
        "ends": [ends],
        "found": [len(ends)],
        "last_end": [ends.max(initial=0)],
        "open_end": [unterminated_end],
    }


def _compute_block_prefixes(scanned_blocks: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return scanned_blocks.select(
        "file",
        "offset",
        F.zeroifnull(F.sum("found").over(preceding_window)).alias("first_ordinal"),
        F.zeroifnull(F.max("last_end").over(preceding_window)).alias("first_start"),
    )


def _extract_document_spans(blocks: DataFrame) -> DataFrame:
    starts = F.slice(F.array_prepend("ends", F.col("first_start")), 1, F.size("ends"))
    spans = F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    return blocks.select("*", F.posexplode(spans).alias("index", "span")).select(
        "file",
        (F.col("first_ordinal") + F.col("index")).alias("ordinal"),
        "span.start",
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
        (~F.col("span.end").eqNullSafe(F.col("open_end"))).alias("terminated"),
    )
