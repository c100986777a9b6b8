"""Parse and serialize WARC 1.1 records in Zstandard archives, per the IIPC `.warc.zst` spec.

An archive may begin with a skippable frame containing a raw or compressed dictionary. Each record
is stored in its own frame. Other skippable frames are extensions and are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for Zstandard frames and dictionaries.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_DICTIONARY_MAGIC = 0xEC30A437

_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DATE_REGEX = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the headers stripped if it is an HTTP message."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores `dictionary` at the start of an archive."""
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(dictionary)) + dictionary


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None `fields` and adding the digest and length of `block`."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(data: bytes) -> Record:
    """Parse a single record from `data` and validate its headers, length and digests."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError(f"unknown version {version[:20]!r}")
    split_lines = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in split_lines):
        raise WarcError("a header line is not a named field")
    fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"missing {', '.join(missing)}")
    if not _DATE_REGEX.fullmatch(fields["warc-date"]):
        raise WarcError(f"malformed date {fields['warc-date']!r}")

    record = Record(fields, body.removesuffix(_BLANK_LINE))
    content_length = fields["content-length"]
    if not body.endswith(_BLANK_LINE) or not re.fullmatch(
        f"0*{len(record.block)}", content_length
    ):
        raise WarcError(
            f"the block does not end after its declared length of {content_length}"
        )
    _check_digest(fields.get("warc-block-digest"), record.block, "block")
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if fields["warc-type"] != "revisit" and not is_partial:
        _check_digest(fields.get("warc-payload-digest"), record.payload, "payload")
    return record


def read_archive(
    stream: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield a (frame offset, record or error) pair for each record in an archive.

    Frame boundaries are found without decompressing, so a corrupt record does not affect the
    others. Reading only stops early, with a final error, on a corrupt frame structure or dictionary.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _FRAME_MAGIC:
                frame = _read_frame(stream, magic_bytes, max_record_bytes)
                try:
                    yield offset, parse_record(
                        _decompress(frame, decompressor, max_record_bytes)
                    )
                except WarcError as error:
                    yield offset, error
            elif magic in _SKIPPABLE_MAGICS:
                if (
                    size := int.from_bytes(_read(stream, 4), "little")
                ) > max_record_bytes:
                    raise WarcError(f"a skippable frame claims {size} bytes")
                content = _read(stream, size)
                if magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = _create_dictionary_decompressor(
                        content, max_record_bytes
                    )
            else:
                raise WarcError("not a Zstandard frame")
            offset = stream.tell()
    except WarcError as error:
        yield offset, error


def _read(stream: BinaryIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise WarcError("the archive is cut short")
    return data


def _read_frame(stream: BinaryIO, magic_bytes: bytes, max_bytes: int) -> bytes:
    frame = bytearray(magic_bytes + _read(stream, 1))
    has_checksum = frame[-1] & 0b100
    frame += _read(stream, zstandard.frame_header_size(frame) - len(frame))
    is_last = False
    while not is_last:
        frame += _read(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        block_type = header >> 1 & 0b11
        block_size = header >> 3
        frame += _read(stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        if len(frame) > max_bytes:
            raise WarcError(f"a frame has more than {max_bytes} bytes")
    return bytes(frame + _read(stream, 4 if has_checksum else 0))


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    data = bytearray()
    try:
        for chunk in decompressor.read_to_iter(frame):
            data += chunk
            if len(data) > max_bytes:
                raise WarcError(f"a record has more than {max_bytes} bytes")
    except zstandard.ZstdError as error:
        raise WarcError(str(error)) from error
    return bytes(data)


def _create_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if int.from_bytes(content[:4], "little") == _FRAME_MAGIC:
        content = _decompress(content, zstandard.ZstdDecompressor(), max_bytes)
    if int.from_bytes(content[:4], "little") != _DICTIONARY_MAGIC:
        raise WarcError("the dictionary frame holds no dictionary")
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))
    except zstandard.ZstdError as error:
        raise WarcError(f"the dictionary is damaged: {error}") from error


def _check_digest(expected_digest: str | None, data: bytes, part_name: str) -> None:
    """Verify `data` against a hex or Base32 digest, skipping unknown algorithms."""
    label, _, value = (expected_digest or "").lower().partition(":")
    if (algorithm := label.replace("-", "")) in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if value.rstrip("=") not in encoded_digests:
            raise WarcError(f"the {part_name} does not match its digest")
