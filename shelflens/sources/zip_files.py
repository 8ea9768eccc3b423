"""Parallel extraction of zip files on shared storage, so a single archive can hold an entire image store.

One task reads an archive's central directory. Its members are then range-partitioned by offset, and each task
seeks to its own byte range.
"""

import io
import posixpath
import struct
import zipfile
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelflens.sources.archives import (
    CORRUPT_ARCHIVE_ERRORS,
    MEMBER_SCHEMA,
    iter_record_batches,
    with_kind,
)
from shelflens.sources.folders import resolve_file_system
from shelflens.sources.staging import stage
from shelflens.sources.storage import qualify_path

# ZipInfo fields needed to locate, decompress and verify a member.
_LOCATION_FIELDS = [
    "header_offset",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
]
_ENTRY_SCHEMA = pa.schema(
    [
        MEMBER_SCHEMA.field(name)
        for name in ("archive_path", "sound", "member_no", "name")
    ]
    + [(name, pa.int64()) for name in _LOCATION_FIELDS]
)
# Local file header: the signature, 22 skipped bytes, then the lengths of the file name and extra field.
_HEADER = "<4s22xHH"
_HEADER_BYTES = 30
_SIGNATURE = b"PK\x03\x04"
_BYTES_PER_TASK = 128 * 2**20
_READ_AHEAD = 2**20
_TINY_BYTES = 2**10


def read_zip_members(paths_df: DataFrame, root: str) -> DataFrame:
    """Extract the zip file at each `path` relative to `root`, with the same output schema as `archive_members`."""
    spark = paths_df.sparkSession
    root_uri = qualify_path(spark, root)
    parallelism = spark.sparkContext.defaultParallelism

    def open_archives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[io.BufferedReader, dict]]:
        fs, base_path = resolve_file_system(root_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, archive_rows in groupby(rows, lambda row: row["archive_path"]):
            with io.BufferedReader(
                fs.open_input_file(posixpath.join(base_path, path)), _READ_AHEAD
            ) as file:
                yield from ((file, row) for row in archive_rows)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_record_batches(
            (
                row | entry
                for file, row in open_archives(batches)
                for entry in _entries(file)
            ),
            _ENTRY_SCHEMA,
        )

    def extract_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_record_batches(
            (
                _read_member(file, row) if row["member_no"] else row
                for file, row in open_archives(batches)
            ),
            MEMBER_SCHEMA,
        )

    archives_df = paths_df.selectExpr("path AS archive_path").repartition(
        parallelism, "archive_path"
    )
    entries_df = stage(
        archives_df.mapInArrow(list_entries, from_arrow_schema(_ENTRY_SCHEMA))
    ).rows
    num_partitions = max(
        parallelism,
        (entries_df.agg(F.sum("compress_size")).first()[0] or 0) // _BYTES_PER_TASK,
    )
    sort_keys = ["archive_path", "header_offset"]
    partitioned_df = entries_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    members_df = stage(
        partitioned_df.mapInArrow(
            extract_members, from_arrow_schema(MEMBER_SCHEMA, prefer_timestamp_ntz=True)
        )
    ).rows

    # A corrupt member in any partition invalidates its entire archive.
    corrupt_archives = stage(
        members_df.where("NOT sound")
        .selectExpr("archive_path", "sound", "0 AS member_no")
        .distinct()
    )
    valid_df = members_df.join(corrupt_archives.for_join, "archive_path", "left_anti")
    return with_kind(
        valid_df.unionByName(corrupt_archives.rows, allowMissingColumns=True)
    )


def _entries(file: io.BufferedReader) -> Iterator[dict]:
    # zipfile seeks before the start of very small archives, which only works on an in-memory buffer.
    head = file.read(_TINY_BYTES)
    archive_size = file.seek(0, io.SEEK_END)
    try:
        entries = zipfile.ZipFile(
            file if archive_size > _TINY_BYTES else io.BytesIO(head)
        ).infolist()
        is_valid = all(
            0 <= entry.header_offset <= archive_size - entry.compress_size
            for entry in entries
        )
    except (zipfile.BadZipFile, NotImplementedError, ValueError):
        entries, is_valid = [], False
    if not (entries and is_valid):
        yield {"sound": is_valid, "member_no": 0}
        return
    for member_no, entry in enumerate(entries, start=1):
        location = {name: getattr(entry, name) for name in _LOCATION_FIELDS}
        yield {
            "sound": True,
            "member_no": member_no,
            "name": entry.orig_filename,
        } | location


def _read_member(file: io.BufferedReader, entry: dict) -> dict:
    """Return the entry with its content, or with ``sound=False`` if corrupt. File I/O errors fail the task."""
    file.seek(entry["header_offset"])
    signature, name_length, extra_length = struct.unpack(
        _HEADER, file.read(_HEADER_BYTES).ljust(_HEADER_BYTES)
    )
    if signature != _SIGNATURE:
        return entry | {"sound": False}
    file.read(name_length + extra_length)
    compressed = io.BytesIO(file.read(entry["compress_size"]))
    zip_info = zipfile.ZipInfo(entry["name"])
    for name in _LOCATION_FIELDS:
        setattr(zip_info, name, entry[name])
    try:
        return entry | {"content": zipfile.ZipExtFile(compressed, "r", zip_info).read()}
    except CORRUPT_ARCHIVE_ERRORS:
        return entry | {"sound": False}
