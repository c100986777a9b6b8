"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage the session can access.
"""

import re
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@lru_cache(maxsize=4096)
def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    return _resolve_path(spark, path)[1].toString()


@lru_cache(maxsize=4096)
def to_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a percent-encoded URI in the format of Spark's `_metadata.file_path`."""
    return _hadoop_path(spark, qualify(spark, path)).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, target = _resolve_path(spark, path)
    return file_system.exists(target)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `directory` that match `pattern`."""
    base = qualify(spark, directory)
    file_system, target = _resolve_path(spark, f"{escape_glob(base)}/{pattern}")
    matches = (
        status.getPath().toString() for status in file_system.globStatus(target) or []
    )
    return sorted(match.removeprefix(f"{base}/") for match in matches)


def find_child(spark: SparkSession, directory: str, containing: str) -> str | None:
    """Return the first child name with the given substring, or None, without a full listing."""
    file_system, target = _resolve_path(spark, directory)
    if file_system.exists(target):
        entries = file_system.listStatusIterator(target)
        while entries.hasNext():
            if containing in (name := entries.next().getPath().getName()):
                return name
    return None


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if `path` already exists."""
    file_system, target = _resolve_path(spark, path)
    temp_path = _hadoop_path(
        spark, f"{target.getParent().toString()}/.{target.getName()}.draft"
    )
    stream = file_system.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, target = _resolve_path(spark, path)
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that does not exist yet, to be removed when the application exits."""
    file_system, target = _resolve_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    file_system.mkdirs(target)
    file_system.deleteOnExit(target)


def remove_scratch_folder_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch directory created by this application for deletion on exit."""
    file_system, target = _resolve_path(spark, path)
    file_system.deleteOnExit(target)


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch directory created by this application without waiting for exit."""
    file_system, target = _resolve_path(spark, path)
    file_system.delete(target, True)
    file_system.cancelDeleteOnExit(target)


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    target = _hadoop_path(spark, path)
    file_system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(target)
