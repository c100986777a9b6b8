"""Read and write web archives as `.warc.zst` files; see `warc_format`.

Each task streams one archive at a time, so memory usage is bounded by the largest record.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import storage
from wardlake.llm.batches import (
    CHUNK_BYTES,
    Batches,
    Columns,
    map_arrow_partitions,
    iter_rows,
)
from wardlake.llm.frames import store, text_bytes
from wardlake.llm.warc_format import (
    Record,
    WarcError,
    build_dictionary_frame,
    format_record,
    read_archive,
)
from wardlake.sources import scratch

PAGE_ID_FIELD = "WARC-Page-ID"

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_COLUMNS = {
    "file": "string",
    "offset": "long",
    "record_type": "string",
    "record_id": "string",
    "url": "string",
    "headers": "map<string, string>",
    "payload": "binary",
    "error": "string",
}

# Sample count, payload bytes per sample and size of the dictionary. These only affect file sizes.
_DICTIONARY_SAMPLES = 1000
_SAMPLE_BYTES = 16_384
_DICTIONARY_BYTES = 32_768


def read_warc(
    spark: SparkSession,
    folder: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Read the archives under `folder` into a DataFrame with one row per record.

    The columns are `file`, the `offset` of the record's frame, `record_type`, `record_id`, `url`,
    `headers` (keyed by lowercase name), `payload` and `error`. An invalid record fails the job or,
    if `strict` is false, yields a row with only `file`, `offset` and `error` set. Empty files and
    folders produce no rows.
    """

    def iter_records(batches: Batches) -> Iterator[dict]:
        for archive in iter_rows(batches):
            with io.BufferedReader(
                storage.open_file(archive["file"]), CHUNK_BYTES
            ) as stream:
                for offset, result in read_archive(stream, max_record_bytes):
                    if strict and isinstance(result, WarcError):
                        raise WarcError(f"{archive['file']} at byte {offset}: {result}")
                    yield {
                        "file": archive["file"],
                        "offset": offset,
                        **_record_to_row(result),
                    }

    def estimate_row_bytes(row: dict) -> int:
        return len(row.get("payload", b"")) + 512

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for rows in map(
            list,
            storage.chunk_by_size(
                iter_records(batches), estimate_row_bytes, CHUNK_BYTES
            ),
        ):
            yield {name: [row.get(name) for row in rows] for name in _RECORD_COLUMNS}

    schema = ", ".join(map(" ".join, _RECORD_COLUMNS.items()))
    return map_arrow_partitions(
        storage.list_files(spark, folder, f"*{_SUFFIX}"), read_partition, schema
    )


def index_pages(records_df: DataFrame) -> DataFrame:
    """Build an index of response and revisit records with metadata about their full payloads.

    The columns are `page_id`, `payload_bytes`, `payload_digest` (hex SHA-256), `record_type`,
    `refers_to` (for a revisit, the page ID of its response) and `url`. Size and digest are computed
    from the response payload, and are null for a revisit whose response is missing from the input.
    """
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    response_id = F.when(is_response, F.col("record_id")).otherwise(
        headers["warc-refers-to"]
    )
    entries_df = records_df.where("record_type IN ('response', 'revisit')").select(
        headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        "record_type",
        "url",
        response_id.alias("source"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    entries_df = store(entries_df)
    first_response = F.min(
        F.struct("page_id", "payload_bytes", "payload_digest")
    ).alias("response")
    responses_df = store(
        entries_df.where(is_response).groupBy("source").agg(first_response)
    )
    return entries_df.join(responses_df, "source", "left").select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        F.when(~is_response, F.col("response.page_id")).alias("refers_to"),
        "url",
    )


@scratch.scope()
def write_warc(
    pages: DataFrame,
    folder: str,
    captured: datetime,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**28,
) -> int:
    """Write `pages` (`page_id`, `url`, `html`) to an empty or new `folder` and return their count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: pages with the lowest
    `page_id` (nulls last) become responses and the rest become revisits. A null `html` is written
    as an empty payload and a null `url` as `about:blank`. Duplicate rows produce duplicate records.
    All records use the `captured` timestamp, assumed to be UTC. Extra columns are ignored.
    """
    uri = storage.create_folder(pages.sparkSession, folder)
    date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
    prepared_df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.nvl("url", F.lit("about:blank"))).alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload")})
    dictionary = _train_dictionary(prepared_df, date)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
        frames = (
            compressor.compress(_format_page(page, date)) for page in iter_rows(batches)
        )
        for archive_index, chunk in enumerate(
            storage.chunk_by_size(frames, len, archive_bytes)
        ):
            with storage.create_file(
                storage.get_task_file_uri(uri, archive_index, _SUFFIX)
            ) as archive:
                if dictionary:
                    archive.write(build_dictionary_frame(dictionary))
                frame_sizes = [archive.write(frame) for frame in chunk]
            yield {"records": [len(frame_sizes)]}

    marked_df = _mark_revisits(prepared_df, min_revisit_bytes)
    sorted_df = marked_df.sortWithinPartitions("digest", "page_id", "url")
    return (
        map_arrow_partitions(sorted_df, write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _record_to_row(result: Record | WarcError) -> dict:
    if isinstance(result, WarcError):
        return {"error": str(result)}
    return {
        "record_type": result.fields["warc-type"],
        "record_id": result.fields["warc-record-id"],
        "url": result.fields.get("warc-target-uri"),
        "headers": list(result.fields.items()),
        "payload": result.payload,
    }


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an `original` column with the canonical page's ID and URL for each duplicate payload."""
    page_key = F.struct(F.col("page_id").isNull().alias("lacks_id"), "page_id", "url")
    by_digest = pages.where(F.col("size") >= min_bytes).groupBy("digest")
    by_digest = by_digest.agg(
        F.min(page_key).alias("original"), F.count("*").alias("copies")
    )
    joined_df = pages.join(
        store(by_digest.where("copies > 1").drop("copies")), "digest", "left"
    )
    has_different_id = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return joined_df.withColumn("original", F.when(has_different_id, F.col("original")))


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    """Train a Zstandard dictionary on sampled records; return empty bytes if there are too few."""
    sampled_ids_df = (
        pages.select("page_id")
        .orderBy(F.xxhash64("page_id"))
        .limit(_DICTIONARY_SAMPLES)
    )
    sample_df = pages.join(F.broadcast(sampled_ids_df), "page_id", "left_semi")
    sample_df = sample_df.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_BYTES)
    )
    rows = sample_df.orderBy("digest", "page_id").limit(_DICTIONARY_SAMPLES).collect()
    try:
        records = [_format_page(row.asDict(), date) for row in rows]
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _format_page(page: dict, date: str) -> bytes:
    original = page.get("original")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original, page["digest"], date)
        fields["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        fields["WARC-Refers-To-Date"] = date
    http_headers = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['size']}\r\n\r\n"
    )
    return format_record(
        fields, http_headers.encode() + (b"" if original else page["payload"])
    )


def _make_record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['url']} {date} {page['page_id']} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _escape_url(url: str) -> str:
    """Percent-encode the spaces and control characters that would break a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
