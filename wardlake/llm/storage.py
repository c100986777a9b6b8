"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports.

A task names its files by partition id, writes them from sorted rows, and publishes each only when
it is complete. Writes are therefore idempotent under retries and duplicate task attempts.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.sources import files

T = TypeVar("T")


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` and return its URI. Raise `FileExistsError` if it is not empty."""
    if files.find_child(spark, folder, containing="") is not None:
        raise FileExistsError(f"{folder} is not empty")
    uri = files.to_uri(spark, folder)
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path)
    return uri


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the `file` URI and `size` of the non-empty files that match `pattern`."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    files_df = reader.load(files.escape_glob(folder), "binaryFile")
    return files_df.select(
        F.col("_metadata.file_path").alias("file"), F.col("length").alias("size")
    )


def repartition_for_io(df: DataFrame, *key: str) -> DataFrame:
    """Repartition rows that each trigger heavy reads. Spark would coalesce such small rows."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *key
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `uri` if the block succeeds."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def get_task_file_uri(folder_uri: str, file_index: int, suffix: str) -> str:
    """Return the URI of the current task's file at `file_index`. Names sort in partition order."""
    return f"{folder_uri}/shard-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[Iterator[T]]:
    """Split `items` into consecutive chunks, each with a total size of about `target_size`."""
    total = 0

    def assign_chunk(item: T) -> int:
        nonlocal total
        chunk_index, total = total // target_size, total + size_fn(item)
        return chunk_index

    return (group for _, group in groupby(items, assign_chunk))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
