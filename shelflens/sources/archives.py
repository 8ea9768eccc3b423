"""Read zip archives into DataFrames with one row per member."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelflens.functions.paths import is_unsafe_path
from shelflens.sources.staging import repartition_small_scan

MEMBER_SCHEMA = pa.schema(
    [
        ("archive_path", pa.string()),
        ("delivered_at", pa.timestamp("us")),
        ("sound", pa.bool_()),
        ("member_no", pa.int32()),
        ("name", pa.string()),
        ("content", pa.binary()),
    ]
)
_BATCH_BYTES = 8 * 2**20
# Exceptions that zipfile and its decompressors raise on corrupt, encrypted or unsupported data.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def archive_members(archives: DataFrame) -> DataFrame:
    """Unpack rows of archive_path, delivered_at and content into one row per member.

    `member_no` is the 1-based position in the archive, and `kind` is 'file', 'directory' or 'unsafe'. An archive
    with any corruption yields a single row of kind 'broken', and an empty archive a single row of kind 'empty'.
    """
    members = repartition_small_scan(
        archives.select("archive_path", "delivered_at", "content")
    ).mapInArrow(
        _unpack_archives, from_arrow_schema(MEMBER_SCHEMA, prefer_timestamp_ntz=True)
    )
    return with_kind(members)


def with_kind(members: DataFrame) -> DataFrame:
    """Add a `kind` column classifying each row, and drop the `sound` integrity flag."""
    kind = (
        F.when(~F.col("sound"), "broken")
        .when(F.col("name").isNull(), "empty")
        .when(F.col("name").endswith("/"), "directory")
        .when(is_unsafe_path("name"), "unsafe")
        .otherwise("file")
    )
    return members.withColumn("kind", kind).drop("sound")


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield `rows` as Arrow record batches of bounded size, regardless of the archive's size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("content", b"")) + 256
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archives = (archive for batch in batches for archive in batch.to_pylist())
    members = (
        archive | member
        for archive in archives
        for member in _iter_members(archive.pop("content"))
    )
    return iter_record_batches(members, MEMBER_SCHEMA)


def _iter_members(content: bytes) -> Iterator[dict]:
    """Yield an archive's members only after verifying every checksum, which means reading large archives twice."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = archive.infolist()
        contents = map(archive.read, entries)
        if sum(entry.file_size for entry in entries) <= _BATCH_BYTES:
            contents = list(contents)
        else:
            for entry in entries:
                archive.read(entry)
    except CORRUPT_ARCHIVE_ERRORS:
        yield {"sound": False, "member_no": 0}
        return
    if not entries:
        yield {"sound": True, "member_no": 0}
    for member_no, (entry, member_content) in enumerate(
        zip(entries, contents), start=1
    ):
        yield {
            "sound": True,
            "member_no": member_no,
            "name": entry.orig_filename,
            "content": member_content,
        }
