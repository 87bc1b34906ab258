"""Encode and decode WARC records and Zstandard-compressed WARC archives.

An archive may start with a skippable frame containing an optionally compressed dictionary.
Each record is then stored in its own frame. See ISO 28500, RFC 8878, and the IIPC's "Zstandard
Compression for WARC Files".
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Four-byte magic numbers for data frames, dictionary frames and skippable frames in general.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
RESYNC_MAGIC = re.compile(b"|".join(map(re.escape, (FRAME_MAGIC, DICTIONARY_MAGIC))))

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
FIELD_NAME = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 64 * 1024
MAX_DICTIONARY_BYTES = 8 * 1024 * 1024
TRAINING_BYTES = 2 * 1024 * 1024
SEARCH_BYTES = 64 * 1024
MAX_FRAME_HEADER_BYTES = 18
SKIPPABLE_HEADER_BYTES = 8
RUN_LENGTH_BLOCK = 1


class WarcFormatError(ValueError):
    """Raised when a frame or record is malformed."""


class Frame(NamedTuple):
    """A byte range of an archive, with either its decompressed record or an error message."""

    offset: int
    length: int
    content: bytes | None
    error: str | None = None


class Split(NamedTuple):
    """A frame-aligned byte range, with the offset of the dictionary active at its start."""

    start: int
    end: int
    dictionary_at: int | None = None


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC's ``sha1:<base32>`` format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting None-valued fields and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record and return its header fields, keyed by lowercase name, and its payload.

    The payload is the block without HTTP headers. Values of a repeated field are joined by commas.
    """
    header, _, body = record.partition(BLANK_LINE)
    fields = _parse_head(header)
    block = body.removesuffix(BLANK_LINE)
    length = fields["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length) or int(length) != len(block):
        raise WarcFormatError(
            f"Content-Length is {length}, but the block has {len(block)} bytes"
        )
    if not body.endswith(BLANK_LINE):
        raise WarcFormatError("the record does not end in a blank line")

    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if fields["warc-type"] != "revisit" and not is_partial:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def write_frames(stream: BinaryIO, records: Iterable[bytes], level: int) -> None:
    """Write a dictionary trained on the first records, followed by one frame per record."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=1024, d=8, level=level
        )
    except zstandard.ZstdError:
        # Too few samples to train on. The dictionary is optional, so omit it.
        dictionary = None
    else:
        compressed = zstandard.compress(dictionary.as_bytes())
        stream.write(DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for record in chain(samples, records):
        stream.write(compressor.compress(record))


def find_splits(
    stream: BinaryIO, split_bytes: int, max_record_bytes: int
) -> Iterator[Split]:
    """Split an archive at frame boundaries about every ``split_bytes``, without decompressing it.

    Frames are traversed from the start of the file. Searching for a magic number could match inside
    a record, because an archive stored as a payload is incompressible and is embedded verbatim.
    """
    file_size = stream.seek(0, 2)
    offset = 0
    dictionary_offset = None
    remaining = Split(0, file_size)
    while offset < file_size and file_size - remaining.start > split_bytes:
        try:
            magic, length = _measure_frame(stream, offset, file_size, max_record_bytes)
        except (WarcFormatError, zstandard.ZstdError):
            offset = _find_next_frame(stream, offset + 1, file_size)
            continue
        if offset - remaining.start >= split_bytes:
            yield remaining._replace(end=offset)
            remaining = Split(offset, file_size, dictionary_offset)
        if magic == DICTIONARY_MAGIC:
            dictionary_offset = offset
        offset += length
    yield remaining


def read_frames(
    stream: BinaryIO, split: Split, max_record_bytes: int
) -> Iterator[Frame]:
    """Decode a split frame by frame, resuming at the next magic number after corrupt data."""
    decompressor = zstandard.ZstdDecompressor()
    file_size = stream.seek(0, 2)
    offset = split.start
    if split.dictionary_at is not None:
        # A corrupt dictionary is reported by the split that contains it.
        with suppress(WarcFormatError, zstandard.ZstdError):
            decompressor = _load_dictionary(stream, split.dictionary_at)
    while offset < split.end:
        try:
            magic, length = _measure_frame(stream, offset, file_size, max_record_bytes)
            if magic == DICTIONARY_MAGIC:
                decompressor = _load_dictionary(stream, offset)
            elif magic == FRAME_MAGIC:
                frame = _read_at(stream, offset, length)
                yield Frame(
                    offset,
                    length,
                    _decompress_frame(frame, decompressor, max_record_bytes),
                )
            offset += length
        except (WarcFormatError, zstandard.ZstdError) as error:
            start, offset = offset, _find_next_frame(stream, offset + 1, split.end)
            yield Frame(start, offset - start, None, str(error))


def _parse_head(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise WarcFormatError(f"unknown version line {version[:20]!r}")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not FIELD_NAME.fullmatch(name):
            raise WarcFormatError(f"malformed header line {line[:40]!r}")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcFormatError(f"missing {', '.join(missing)}")
    if not DATE.fullmatch(fields["warc-date"]):
        raise WarcFormatError(f"malformed date {fields['warc-date'][:40]!r}")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise WarcFormatError(f"{name} does not match the content")


def _load_dictionary(stream: BinaryIO, offset: int) -> zstandard.ZstdDecompressor:
    if (length := _skippable_payload_size(stream, offset)) > MAX_DICTIONARY_BYTES:
        raise WarcFormatError(f"the dictionary has {length} bytes")
    content = _read_at(stream, offset + SKIPPABLE_HEADER_BYTES, length)
    if content.startswith(FRAME_MAGIC):
        content = _decompress_frame(
            content, zstandard.ZstdDecompressor(), MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _measure_frame(
    stream: BinaryIO, offset: int, file_size: int, max_bytes: int
) -> tuple[bytes, int]:
    """Return a frame's magic number and length, raising if it extends past ``file_size``."""
    magic = _read_at(stream, offset, 4)
    if SKIPPABLE_MAGIC.match(magic):
        length = SKIPPABLE_HEADER_BYTES + _skippable_payload_size(stream, offset)
    else:
        length = _data_frame_size(stream, offset, max_bytes)
    if offset + length > file_size:
        raise WarcFormatError("the archive ends inside a frame")
    return magic, length


def _skippable_payload_size(stream: BinaryIO, offset: int) -> int:
    return int.from_bytes(_read_at(stream, offset + 4, 4), "little")


def _data_frame_size(stream: BinaryIO, offset: int, max_bytes: int) -> int:
    """Compute a frame's length from its block headers, without decompressing the blocks."""
    stream.seek(offset)
    frame_header = stream.read(MAX_FRAME_HEADER_BYTES)
    has_checksum = zstandard.get_frame_parameters(frame_header).has_checksum
    length = zstandard.frame_header_size(frame_header)
    is_last = False
    while not is_last:
        block_header = int.from_bytes(_read_at(stream, offset + length, 3), "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_bytes = block_header >> 3
        length += 3 + (1 if block_type == RUN_LENGTH_BLOCK else block_bytes)
        if length > 2 * max_bytes:
            raise WarcFormatError(f"the frame holds more than {max_bytes} bytes")
    return length + 4 * has_checksum


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcFormatError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _read_at(stream: BinaryIO, offset: int, length: int) -> bytes:
    stream.seek(offset)
    content = stream.read(length)
    if len(content) < length:
        raise WarcFormatError("the archive ends inside a frame")
    return content


def _find_next_frame(stream: BinaryIO, start: int, end: int) -> int:
    """Return the offset of the next candidate data or dictionary frame, or ``end`` if none."""
    for offset in range(start, end, SEARCH_BYTES):
        stream.seek(offset)
        if match := RESYNC_MAGIC.search(
            stream.read(SEARCH_BYTES + len(FRAME_MAGIC) - 1)
        ):
            return min(offset + match.start(), end)
    return end
