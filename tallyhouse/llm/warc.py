"""Write web pages to Zstandard-compressed WARC archives and read archives into a DataFrame.

Executors stream archives one record at a time, so archives can be any size. File I/O goes through
PyArrow, which must be able to access the file system from the executors.
"""

import io
import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import warc_format
from tallyhouse.operators.joins import skew_join
from tallyhouse.storage import files
from tallyhouse.storage.scratch import TemporaryFolder, materialize, materialize_in
from tallyhouse.storage.task_files import resolve_arrow_path

MEBIBYTE = 1024 * 1024
BATCH_BYTES = 4 * MEBIBYTE
TASK_BYTES = 128 * MEBIBYTE
EXTENSION = ".warc.zst"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

SPLIT_SCHEMA = pa.schema(
    {"archive": pa.string(), **dict.fromkeys(warc_format.Split._fields, pa.int64())}
)
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1024 * MEBIBYTE,
    level: int = 3,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is
    written as a response record, and the rest as revisit records that reference it. A new archive
    is started after ``archive_bytes`` of uncompressed records. ``captured_at`` is in UTC.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded. A page with a null ID is a response only if no page with the
    same payload has an ID. Duplicates of a response row are also written as responses. Other
    columns are ignored.

    Tasks write to hidden files, and only files from attempts that Spark accepted are renamed to
    their final names, so task retries do not produce duplicate records.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    folder, date = (
        files.qualify_path(spark, folder),
        f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (_format_page_record(date=date, **row) for row in rows)
        for first_record in records:
            name = f"pages-{uuid.uuid4().hex}{EXTENSION}"
            file_system, path = resolve_arrow_path(f"{folder}/.{name}")
            with file_system.open_output_stream(path, None, MEBIBYTE) as stream:
                archive_records = _take_bytes(
                    archive_bytes, chain([first_record], records)
                )
                warc_format.write_frames(stream, archive_records, level)
            yield pa.record_batch({"name": [name]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_arrow_path(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if (
                    file_system.get_file_info(f"{path}/{name}").type
                    == pyarrow.fs.FileType.NotFound
                ):
                    file_system.move(f"{path}/.{name}", f"{path}/{name}")
            yield batch

    staged_files = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name string"
    )
    with TemporaryFolder(spark, "archive_names") as manifest_folder:
        manifest = materialize_in(staged_files, manifest_folder)
        manifest.mapInArrow(commit_files, "name string").write.format("noop").mode(
            "append"
        ).save()


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 256 * MEBIBYTE,
    split_bytes: int = 1024 * MEBIBYTE,
) -> DataFrame:
    """Read ``.warc.zst`` archives from a file, folder or glob pattern, one row per record.

    The columns are ``archive``; the frame's ``offset`` and ``frame_bytes``; the header ``fields``
    keyed by lowercase name; ``payload``; and ``error``. The version, header syntax, mandatory
    fields, lengths, digests and frame checksums are validated. A record that is invalid or larger
    than ``max_record_bytes`` produces a row with ``error`` set and null fields and payload, and
    reading continues.

    Archives are decoded in splits of about ``split_bytes``, distributed across tasks. Finding the
    split boundaries takes an extra pass over the frame headers, up to the start of the last split.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")

    def plan_splits(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            name for listing in listings for name in listing["path"].to_pylist()
        ):
            with _open_archive(archive) as stream:
                archive_splits = warc_format.find_splits(
                    stream, split_bytes, max_record_bytes
                )
                rows = [
                    {"archive": archive, **split._asdict()} for split in archive_splits
                ]
            yield pa.RecordBatch.from_pylist(rows, SPLIT_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            archive = row.pop("archive")
            yield from _read_split(archive, warc_format.Split(**row), max_record_bytes)

    listing = spark.read.format("binaryFile").load(path, pathGlobFilter=f"*{EXTENSION}")
    total_bytes = listing.agg(F.sum("length")).first()[0] or 0
    num_tasks = math.ceil(total_bytes / min(split_bytes, TASK_BYTES))
    splits = listing.select("path").mapInArrow(
        plan_splits, from_arrow_schema(SPLIT_SCHEMA)
    )
    # The rows are tiny, so without an explicit partition count AQE would coalesce them to one task.
    repartitioned = splits.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism)
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the ID of the page a revisit refers to, or null for a response."""
    html = "coalesce(html, '')"
    hashed_pages = pages.selectExpr(
        "page_id",
        "url",
        f"binary({html}) AS payload",
        f"unhex(sha2({html}, 256)) AS content",
    )
    duplicates = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    joined = skew_join(
        hashed_pages, materialize(duplicates, "repeated_payloads"), "content", "left"
    )
    return joined.selectExpr(
        "page_id",
        "make_valid_utf8(url) url",
        "payload",
        "nullif(first_id, page_id) AS original",
    )


def _format_page_record(
    page_id, url: str | None, payload: bytes, original, date: str
) -> bytes:
    payload_digest = warc_format.digest(payload)

    def make_record_id(target_page_id) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id}/{payload_digest}')}>"

    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", URI_PUNCTUATION),
        "WARC-Page-ID": None if page_id is None else quote(str(page_id)),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None:
        return warc_format.format_record(fields, http_headers + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
    }
    return warc_format.format_record(fields, http_headers)


def _take_bytes(limit: int, records: Iterable[bytes]) -> Iterator[bytes]:
    for record in records:
        yield record
        if (limit := limit - len(record)) <= 0:
            return


def _open_archive(archive: str) -> io.BufferedReader:
    file_system, path = resolve_arrow_path(archive)
    return io.BufferedReader(file_system.open_input_file(path), BATCH_BYTES)


def _read_split(
    archive: str, split: warc_format.Split, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with _open_archive(archive) as stream:
        for offset, length, content, error in warc_format.read_frames(
            stream, split, max_bytes
        ):
            row = {
                "archive": archive,
                "offset": offset,
                "frame_bytes": length,
                "error": error,
            }
            if content is not None:
                try:
                    row["fields"], row["payload"] = warc_format.parse_record(content)
                except warc_format.WarcFormatError as parse_error:
                    row["error"] = str(parse_error)
            rows.append(row)
            if (
                buffered_bytes := buffered_bytes
                + len(content or error or "")
                + len(archive)
            ) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
