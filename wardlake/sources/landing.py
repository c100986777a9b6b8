"""Readers for the files that hospitals deliver to the landing area.

All feeds are read in a single scan, so the query plan does not grow with the number of tenants. A
row's tenant is derived from its file's directory, never from the file contents.
"""

import posixpath
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.schemas import FILE_FIELDS, FILE_SCHEMA
from wardlake.session import overridden, clone_session
from wardlake.sources import files, scratch
from wardlake.sources.frames import collect_bounded, create_local_dataframe

ADMISSION_SOURCE_TYPE = "csv_admission"
MAX_FEEDS = 100_000

# Match `.txt` files, excluding hidden files that start with `_` or `.`.
FILE_GLOB = "[^_.]*.txt"
FILE_REGEX = r"(?s)\A[^_.].*\.txt\z"

# Recursive lookup disables partition discovery for subdirectories named like `a=b`. Files in
# subdirectories are then pruned from the listing by path.
_LISTING_OPTIONS = {"pathGlobFilter": FILE_GLOB, "recursiveFileLookup": "true"}

# A stream tracks and ingests only files up to this age, relative to the newest file it has seen.
STREAM_MAX_FILE_AGE = timedelta(days=7)


class Feed(NamedTuple):
    """A source directory ingested for a tenant."""

    tenant_id: str
    tenant_name: str | None
    folder: str | None


class FeedError(ValueError):
    """Raised when the expected feeds are missing or misconfigured."""


def is_active_feed() -> Column:
    """Return a predicate that matches active admission feeds in the tenant configuration."""
    return F.col("active_flag") & (F.col("source_type") == ADMISSION_SOURCE_TYPE)


def feed_folder() -> Column:
    """Return the tenant configuration's `source_path` without its optional trailing slash."""
    return F.regexp_replace("source_path", r"/\z", "")


def select_feeds(config_df: DataFrame) -> DataFrame:
    """Select the active admission feeds with the columns of `Feed`, preserving duplicates."""
    return config_df.where(is_active_feed()).select(
        "tenant_id",
        F.col("display_name").alias("tenant_name"),
        feed_folder().alias("folder"),
    )


def load_feeds(config_df: DataFrame) -> list[Feed]:
    """Collect the active admission feeds, treating an empty result as a configuration error."""
    feeds = [
        Feed(*row)
        for row in collect_bounded(select_feeds(config_df), MAX_FEEDS, "feeds")
    ]
    if not feeds:
        raise FeedError(
            f"the tenant configuration has no active {ADMISSION_SOURCE_TYPE} feed"
        )
    return feeds


@dataclass(frozen=True)
class LandingArea:
    """The directories where tenants deliver files. Relative feed paths resolve against `root`."""

    spark: SparkSession
    root: str

    def read(
        self, feeds: Sequence[Feed], uris: Sequence[str] | None = None
    ) -> DataFrame:
        """Read one row per feed and non-blank line, with tenant, string fields and `source_path`.

        Missing fields are padded with nulls and extra fields are dropped. If `uris` from
        `list_arrivals` are given, only those files are read.
        """
        reader = self.spark.read.schema(FILE_SCHEMA).options(**_LISTING_OPTIONS)
        if uris is None:
            paths = self._existing_folders(feeds)
        else:
            paths = [files.escape_glob(unquote(uri)) for uri in uris] or [
                self._empty_folder()
            ]
        return self._stamp(reader.csv(paths), feeds, FILE_FIELDS)

    def read_stream(
        self, feeds: Sequence[Feed], files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the same rows as `read`, limited to files within `STREAM_MAX_FILE_AGE`."""
        # Clone the session, since a stream keeps listing files in its reader's session long after
        # `packed_reads` has exited.
        session = clone_session(self.spark, self._packed_settings())
        reader = session.readStream.schema(FILE_SCHEMA)
        reader = reader.options(
            maxFileAge=f"{STREAM_MAX_FILE_AGE.days}d", **_LISTING_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._stamp(reader.csv(self._one_glob(feeds)), feeds, FILE_FIELDS)

    def list_files(self, feeds: Sequence[Feed]) -> DataFrame:
        """Return one row per feed and non-empty file `read` would scan, without opening any."""
        return self._list(self._existing_folders(feeds), feeds).drop("uri")

    def list_arrivals(self, feeds: Sequence[Feed]) -> DataFrame:
        """List files like `list_files`, adding `uri` and allowing a missing landing area."""
        return self._list(self._existing_folders(feeds, needs_root=False), feeds)

    def packed_reads(self) -> AbstractContextManager[None]:
        """Apply small-file settings while running an action or starting a stream on landed files.

        Most files are only a few kilobytes. By default, Spark adds a 4 MB open cost per file and
        lists each in a separate task, which would produce many tiny tasks and output files.
        Fetching block locations to the driver is also not worthwhile for files this small.
        """
        return overridden(self.spark, self._packed_settings())

    def locate(self, directory: str) -> str:
        """Resolve a feed directory against `root` unless it is already absolute."""
        is_absolute = directory.startswith("/") or ":/" in directory
        return directory if is_absolute else f"{self.root}/{directory}"

    def delivered_name(self, stored_name: Column) -> Column:
        """Return the original name under which a stored file was delivered."""
        return stored_name

    def _packed_settings(self) -> dict[str, str]:
        listing_parallelism = 2 * self.spark.sparkContext.defaultParallelism
        return {
            "spark.sql.files.openCostInBytes": "32k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_parallelism
            ),
            "spark.sql.sources.ignoreDataLocality": "true",
        }

    def _locations(self, feeds: Sequence[Feed]) -> list[str]:
        return sorted(
            {self.locate(feed.folder) for feed in feeds if feed.folder is not None}
        )

    def _list(self, directories: list[str], feeds: Sequence[Feed]) -> DataFrame:
        listing_df = self.spark.read.options(**_LISTING_OPTIONS).load(
            directories, "binaryFile"
        )
        modified = F.unix_micros("modificationTime").alias("modified_micros")
        return self._stamp(
            listing_df, feeds, [F.col("length").alias("file_size"), modified, "uri"]
        )

    def _existing_folders(
        self, feeds: Sequence[Feed], needs_root: bool = True
    ) -> list[str]:
        existing_paths = [
            path for path in self._locations(feeds) if files.exists(self.spark, path)
        ]
        if (
            needs_root
            and not existing_paths
            and not files.exists(self.spark, self.root)
        ):
            # A mistyped or unmounted root must not be mistaken for a day with no files.
            raise FeedError(f"the landing area {self.root} does not exist")
        return [
            files.escape_glob(path) for path in existing_paths or [self._empty_folder()]
        ]

    def _empty_folder(self) -> str:
        return scratch.create_scratch_folder(self.spark, "no-deliveries")

    def _one_glob(self, feeds: Sequence[Feed]) -> str:
        """Build the single glob a stream requires, covering existing and future feed paths."""
        # Hadoop drops escapes during brace expansion, so replace special characters with wildcards.
        # Any extra matches are filtered out when rows are joined to their feeds.
        paths = [files.qualify(self.spark, path) for path in self._locations(feeds)]
        patterns = sorted({re.sub(r"[\\*\[\]{},]", "?", path) for path in paths})
        if not patterns:
            return self._empty_folder()
        parent = posixpath.commonprefix(patterns).rpartition("/")[0]
        if not parent or parent.endswith(":/"):
            raise FeedError("one stream cannot read feeds on different file systems")
        alternatives = ",".join(
            pattern.removeprefix(f"{parent}/") for pattern in patterns
        )
        return f"{parent}/{{{alternatives}}}"

    def _stamp(
        self, df: DataFrame, feeds: Sequence[Feed], data_columns: Sequence[str | Column]
    ) -> DataFrame:
        uris = {path: files.to_uri(self.spark, path) for path in self._locations(feeds)}
        feeds_df = create_local_dataframe(
            self.spark,
            [
                (*feed, uris[self.locate(feed.folder)])
                for feed in feeds
                if feed.folder is not None
            ],
            "tenant_id string, tenant_name string, folder string, folder_uri string",
        )
        uri = F.col("_metadata.file_path")
        encoded_name = F.col("_metadata.file_name")
        folder_uri = F.substring(uri, 1, F.length(uri) - F.length(encoded_name) - 1)
        name = self.delivered_name(percent_decode(encoded_name))
        filtered_df = df.where(folder_uri.isin(list(uris.values())))
        enriched_df = filtered_df.withColumns(
            {"uri": uri, "folder_uri": folder_uri, "file_name": name}
        )
        # A join runs in the session of its left side, regardless of which session created the scan.
        return (
            F.broadcast(feeds_df)
            .join(enriched_df, "folder_uri")
            .withColumn("source_path", F.concat_ws("/", "folder", "file_name"))
            .select("tenant_id", "tenant_name", *data_columns, "source_path")
        )


def percent_decode(encoded_path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
