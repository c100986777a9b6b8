"""Tests for WARC round trips, third-party archives and corruption. All pages are synthetic."""

import base64
import hashlib
import io
import struct
from collections import Counter
from datetime import datetime

import pytest
import zstandard
from pyspark.errors import PySparkException

from tests.compare import assert_matches_sql
from tests.llm.corpus import generate_text, with_conflicting_columns
from wardlake.llm import queries
from wardlake.llm.expected import ARCHIVED_PAGES_SQL
from wardlake.llm.warc import index_pages, read_warc, write_warc
from wardlake.llm.warc_format import (
    WarcError,
    build_dictionary_frame,
    parse_record,
    read_archive,
)
from wardlake.sources.frames import create_local_dataframe

CAPTURE_TIME = datetime(2024, 1, 1)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )


def record(body=b"hello"):
    digest = base64.b32encode(hashlib.sha1(body).digest())
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\n"
        b"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:%b\r\n"
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (digest, len(body), body)
    )


def read_payloads_or_errors(archive, max_record_bytes=2**20):
    results = read_archive(io.BytesIO(archive), max_record_bytes)
    return [
        str(item) if isinstance(item, WarcError) else item.payload
        for _, item in results
    ]


def test_round_trip_with_revisits(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    edge_case_html = "a\r\n\r\nWARC/1.1\r\n\x00" + generate_text("long", 200_000)
    rows = [
        (5, "u", large_html),
        (3, "http://a/\r\nContent-Length: 0", large_html),
        (5, "u", large_html),
    ]
    rows += [
        (None, None, large_html),
        (6, "u", small_html),
        (7, "u", small_html),
        (8, "", None),
        (9, "u", ""),
    ]
    rows += [
        (10, "u", edge_case_html),
        *[(n, f"http://a/{n}", generate_text(n, 40)) for n in range(20, 300)],
    ]
    assert write_warc(
        make_pages_df(spark, rows), str(tmp_path), CAPTURE_TIME, archive_bytes=9000
    ) == len(rows)

    archives = list(tmp_path.glob("*.warc.zst"))
    assert len(archives) > 5 and all(
        path.read_bytes()[:4] == b"\x5d\x2a\x4d\x18" for path in archives
    )
    records_df = read_warc(spark, str(tmp_path))
    assert (
        records_df.where("length(payload) > 9999").first().payload
        == edge_case_html.encode()
    )

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 3
        type_and_reference = ("revisit", 3) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        )

    actual = Counter(row[:5] for row in index_pages(records_df).collect())
    assert actual == Counter(build_expected_row(*row) for row in rows)


@pytest.mark.parametrize("rows", [[], [(1, "u", "too few for a dictionary")]])
def test_empty_and_single_row_tables_round_trip(spark, tmp_path, rows):
    write_warc(make_pages_df(spark, rows), str(tmp_path), CAPTURE_TIME)
    assert index_pages(read_warc(spark, str(tmp_path))).count() == len(rows)


def test_reads_compressed_dictionary_extension_frames_and_unsized_frames():
    bodies = [generate_text(n, 30).encode() for n in range(200)] + [b"", b"z" * 400_000]
    dictionary = zstandard.train_dictionary(2000, list(map(record, bodies[:200])))
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    extension = struct.pack("<II", 0x184D2A50, 3) + b"ext"
    frames = extension.join(compressor.compress(record(body)) for body in bodies)
    assert (
        read_payloads_or_errors(
            build_dictionary_frame(zstandard.compress(dictionary.as_bytes())) + frames
        )
        == bodies
    )
    assert "ictionary" in read_payloads_or_errors(frames)[0]


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        (b"WARC/1.0", b"WARC/9", "version"),
        (b"warc-type: resource\r\n", b"", "missing warc-type"),
        (b"warc-type:", b"warc-type", "not a named field"),
        (b"2024-01-01T", b"yesterday ", "date"),
        (b"Length: 5", b"Length: 4", "declared length"),
        (b"Length: 5", b"Length: +5", "declared length"),
        (b"hello\r\n\r\n", b"hello", "declared length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + record(), "declared length"),
        (b"hello", b"jello", "digest"),
    ],
)
def test_rejects_invalid_records(old, new, message):
    with pytest.raises(WarcError, match=message):
        parse_record(record().replace(old, new))


def test_corruption_is_isolated_to_affected_records(spark, tmp_path):
    # The frames are corrupted on purpose.
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(record())
    corrupt_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    assert read_payloads_or_errors(valid_frame + b"junk") == [
        b"hello",
        "not a Zstandard frame",
    ]
    assert (
        "more than 999"
        in read_payloads_or_errors(zstandard.compress(record(bytes(10**6))), 999)[0]
    )
    assert all(
        isinstance(read_payloads_or_errors(valid_frame[:length])[0], str)
        for length in range(1, len(valid_frame))
    )

    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame + corrupt_frame + valid_frame + valid_frame[:20]
    )
    rows = read_warc(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    assert [row.offset for row in rows] == [n * len(valid_frame) for n in range(4)]
    assert [row.error is None for row in rows] == [True, False, True, False]
    with pytest.raises(PySparkException, match=f"at byte {len(valid_frame)}"):
        read_warc(spark, str(tmp_path)).collect()


def test_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir
    )
