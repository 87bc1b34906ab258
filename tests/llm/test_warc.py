"""Tests for lossless WARC round trips and for reading deliberately corrupted archives."""

import base64
import hashlib
import io
import random
import struct
from collections import Counter
from datetime import datetime

import pytest
import zstandard
from pyspark.sql import functions as F

from tallyhouse.llm import plans, warc, warc_format
from tests.llm.support import frame, random_text, with_conflicting_columns
from tests.support.checks import collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5)
SAMPLE_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:made-up:1>\r\n"
    b"WARC-Date: 2025-01-02T03:04:05Z\r\nNote: folded\r\n\tline\r\nContent-Length: 5\r\n"
    b"WARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n\r\nhello\r\n\r\n"
)


def pages() -> list[tuple]:
    rng = random.Random(14)
    rows = [
        (n, f"http://example.com/{n}", f"<p>{random_text(rng, 200)}</p>")
        for n in range(10, 300)
    ]
    return rows + [
        (1, None, None),
        (2, "http://example.com/é x\r\nWARC-Type: forged", ""),
        (3, "", "\r\n\r\nWARC/1.1\r\n\r\n\x00😀"),
        (4, "http://example.com/long", "x" * 3_000_000 + random_text(rng, 100_000)),
        (5, "http://example.com/earlier", rows[0][2]),
        (500, "http://example.com/later", rows[0][2]),
        (None, "http://example.com/nameless", rows[1][2]),
        (None, "http://example.com/alone", "alone"),
        rows[2],
    ]


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def build_archive(payloads: list[bytes]) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:made-up:2>",
        "WARC-Date": "2025",
    }
    stream = io.BytesIO()
    warc_format.write_frames(
        stream, (warc_format.format_record(fields, p) for p in payloads), 3
    )
    return stream.getvalue()


def generate_text_payloads(seed: int) -> list[bytes]:
    rng = random.Random(seed)
    return [random_text(rng, 100).encode() for _ in range(200)]


def test_archived_pages_returns_record_metadata_for_every_page(spark, tmp_path):
    rows = pages()
    with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same_payload_ids = {
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        }
        canonical_id = min(same_payload_ids - {None}, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    assert Counter(
        collect_tuples(plans.archived_pages(spark, str(tmp_path)))
    ) == Counter(expected)


def test_payloads_round_trip_and_frames_decode_with_only_the_dictionary(
    spark, tmp_path
):
    rows = pages()
    archive_dir = str(tmp_path / "my archives")
    pages_df = frame(spark, rows, PAGES_SCHEMA).coalesce(1)
    warc.write_archives(
        pages_df,
        archive_dir,
        CAPTURED_AT,
        min_revisit_bytes=10**9,
        archive_bytes=300_000,
    )
    records = warc.read_archives(spark, archive_dir).collect()
    payloads = [(html or "").encode() for *_, html in rows]
    assert Counter(r.payload for r in records) == Counter(payloads)
    assert {r.fields["warc-type"] for r in records} == {"response"}
    assert len({r.archive for r in records}) > 1

    record = next(r for r in records if r.fields.get("warc-page-id") == "50")
    with open(record.archive.removeprefix("file:"), "rb") as archive:
        magic, length = struct.unpack("<II", archive.read(8))
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive.read(length))
        )
        archive.seek(record.offset)
        compressed = archive.read(record.frame_bytes)
    content = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
    assert magic == 0x184D2A5D
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
        record.payload + b"\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir, CAPTURED_AT)


def test_split_reads_treat_nested_archive_as_payload(spark, tmp_path):
    rng = random.Random(17)
    nested_archive = b"".join(build_archive([rng.randbytes(5000)]) for _ in range(60))
    first = generate_text_payloads(1)
    second = [*generate_text_payloads(2), nested_archive, *generate_text_payloads(3)]
    concatenated = build_archive(first) + build_archive(second)
    assert concatenated.count(warc_format.FRAME_MAGIC) > len(first + second) + 10
    (tmp_path / "joined.warc.zst").write_bytes(concatenated)

    records_df = warc.read_archives(spark, str(tmp_path), split_bytes=40_000)
    rows = sorted(
        records_df.select("offset", "payload", F.spark_partition_id()).collect()
    )
    assert [payload for _, payload, _ in rows] == first + second
    assert len({partition_id for *_, partition_id in rows}) >= 5


def test_archive_after_truncated_archive_uses_its_own_dictionary(spark, tmp_path):
    first = generate_text_payloads(1)
    second = generate_text_payloads(2)
    (tmp_path / "joined.warc.zst").write_bytes(
        build_archive(first)[:-50] + build_archive(second)
    )
    rows = sorted(
        warc.read_archives(spark, str(tmp_path)).select("offset", "payload").collect()
    )
    assert [row.payload for row in rows] == [*first[:-1], None, *second]


@pytest.mark.parametrize("split_bytes", [10**9, 2000])
def test_reports_corrupt_records_and_continues_reading(spark, tmp_path, split_bytes):
    samples = [
        SAMPLE_RECORD + random_text(random.Random(seed), 40).encode()
        for seed in range(200)
    ]
    dictionary = zstandard.train_dictionary(2048, samples)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    valid_frame = compress(SAMPLE_RECORD)
    corrupt_frames = {
        "Content-Length is 6": compress(
            SAMPLE_RECORD.replace(b"Length: 5", b"Length: 6")
        ),
        "Content-Length is 5": compress(SAMPLE_RECORD + SAMPLE_RECORD),
        "does not end in a blank line": compress(SAMPLE_RECORD[:-4]),
        "missing warc-date": compress(SAMPLE_RECORD.replace(b"WARC-Date", b"Date")),
        "malformed date": compress(SAMPLE_RECORD.replace(b"2025-01", b"January")),
        "malformed header": compress(SAMPLE_RECORD.replace(b"Note:", b"Note")),
        "unknown version": compress(SAMPLE_RECORD.replace(b"1.0", b"9.9")),
        "digest does not match": compress(SAMPLE_RECORD.replace(b"hello", b"jello")),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "more than 10000 bytes": compress(b"x" * 20_000),
        "frame parameters": b"not a frame at all",
    }
    prefix = (
        build_skippable_frame(0x184D2A5D, dictionary.as_bytes())
        + valid_frame
        + build_skippable_frame(0x184D2A50, b"other")
    )
    for index, corrupt_frame in enumerate(corrupt_frames.values()):
        (tmp_path / f"{index:02}.warc.zst").write_bytes(
            prefix + corrupt_frame + valid_frame + valid_frame[:-9]
        )
    (tmp_path / ".unfinished.warc.zst").write_bytes(prefix)

    records_df = warc.read_archives(spark, str(tmp_path), 10_000, split_bytes)
    rows = sorted(records_df.collect(), key=lambda row: row[:2])
    assert [row.payload for row in rows] == [b"hello", None, b"hello", None] * len(
        corrupt_frames
    )
    assert rows[0].fields["note"] == "folded line"
    for expected_error, row in zip(corrupt_frames, rows[1::4], strict=True):
        assert expected_error in row.error
    assert {row.error for row in rows[3::4]} == {"the archive ends inside a frame"}
