"""Restore a landing area from its archive, a table with one row per line of each file.

This allows historical files to be re-ingested for a backfill or to test a change.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.times import timestamp_literal
from wardlake.operators.joins import join_lookup
from wardlake.sources import files
from wardlake.sources.landing import LandingArea, percent_decode

# Replacements that sanitize archived paths. Hadoop cannot open names containing a colon, and
# prefixing empty, `.` or `..` segments with `~` prevents path traversal outside the root.
_ESCAPES = (
    ("%", "%25"),
    ("~", "%7E"),
    (":", "%3A"),
    (r"(?<![^/])(?=\.{0,2}(?![^/]))", "~"),
)


@dataclass(frozen=True)
class RestoredLandingArea(LandingArea):
    """A landing area populated from an archive.

    Files longer than `piece_lines` lines are split into part files (`a.txt`, `a.txt~1.txt`, ...)
    so tasks can write them in parallel. Reads report the original archived path for every part.
    """

    piece_lines: int = 100_000

    def restore(self, lines_df: DataFrame) -> None:
        """Write archived lines as files. Each file is written atomically, so retries are safe."""
        path = F.col("file_path")
        for pattern, replacement in _ESCAPES:
            path = F.regexp_replace(path, pattern, replacement)
        part_index = F.floor((F.col("line_no") - 1) / self.piece_lines)
        extension = F.regexp_extract("file_path", r"\.\w+\z", 0)
        suffix = F.when(F.col("piece") != 0, F.concat(F.lit("~"), "piece", extension))
        (
            lines_df.withColumn("piece", part_index)
            .repartition("file_path", "piece")
            .sortWithinPartitions(F.xxhash64("file_path"), "file_path", "line_no")
            .select(F.concat_ws("", path, suffix).alias("path"), "line_text")
            .mapInArrow(
                _make_file_writer(files.to_uri(self.spark, self.root)), "path string"
            )
            .write.save(format="noop", mode="append")
        )

    def locate(self, folder: str) -> str:
        for pattern, replacement in _ESCAPES:
            folder = re.sub(pattern, replacement, folder)
        return f"{self.root}/{folder}"

    def delivered_name(self, stored_name: Column) -> Column:
        return percent_decode(F.substring_index(stored_name, "~", 1))


def split_into_batches(lines_df: DataFrame, cutoffs: list[datetime]) -> list[DataFrame]:
    """Split the archive into batches of whole files, based on each file's latest `landed_ts`.

    `cutoffs` must be ascending. The last batch holds files completed at or after the last cutoff.
    """
    completed_ts = F.max("landed_ts")
    batch_index = sum(
        (completed_ts >= timestamp_literal(cutoff)).cast("int") for cutoff in cutoffs
    )
    file_batches_df = lines_df.groupBy("file_path").agg(batch_index.alias("delivery"))
    batched_lines_df = join_lookup(lines_df, file_batches_df, ["file_path"])
    return [
        batched_lines_df.where(F.col("delivery") == index).drop("delivery")
        for index in range(len(cutoffs) + 1)
    ]


def _make_file_writer(
    root_uri: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a `mapInArrow` function that streams path-sorted lines to files under `root_uri`.

    Spark serializes the closure by value, so executors do not need this package installed.
    """
    root_uri = re.sub("^s3[an]:", "s3:", root_uri)

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, list[str]]]:
        for batch in batches:
            runs, start = pc.run_end_encode(batch["path"]), 0
            for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield path, batch["line_text"][start:end].to_pylist()
                start = end

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(root_uri)
        for path, chunks in groupby(iter_file_chunks(batches), key=itemgetter(0)):
            parent_dir = f"{root}/{path}".rpartition("/")[0]
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            file_system.create_dir(parent_dir)
            with file_system.open_output_stream(temp_path) as stream:
                for _, lines in chunks:
                    stream.write(("\n".join(lines) + "\n").encode())
            file_system.move(temp_path, f"{root}/{path}")
            yield pa.record_batch({"path": [path]})

    return write_files
