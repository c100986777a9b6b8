"""Helpers for running NumPy and Arrow code on partitions in size-limited chunks."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, pa.Array | np.ndarray | list]
Sliceable = TypeVar("Sliceable", pa.RecordBatch, pa.Array)


def iter_chunks(rows: Sliceable, max_bytes: int = CHUNK_BYTES) -> Iterator[Sliceable]:
    """Split `rows` into non-empty chunks of at most `max_bytes`; a single row may exceed this."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_chunks(rows[: len(rows) // 2], max_bytes)
        yield from iter_chunks(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return its output as a DataFrame."""
    make_importable(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df` and return its output as a DataFrame."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, max_bytes))

    return map_arrow_partitions(df, process_partition, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[list], Columns],
    schema: StructType,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to chunks of texts and returns a struct per text."""
    make_importable(spark)
    arrow_schema = to_arrow_schema(schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunk_results = [
            pa.RecordBatch.from_pydict(
                func(chunk.to_pylist()), arrow_schema
            ).to_struct_array()
            for chunk in iter_chunks(texts, max_bytes)
        ]
        return pa.chunked_array(chunk_results, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return F.arrow_udf(process_texts, schema).asNondeterministic()


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row of a partition's batches as a dict."""
    for batch in batches:
        for chunk in iter_chunks(batch):
            yield from chunk.to_pylist()


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `values` between consecutive `offsets`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def make_importable(spark: SparkSession) -> None:
    """Add this checkout to the workers' PYTHONPATH so the library need not be installed.

    The workers must have access to the checkout.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = list(filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)))
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
