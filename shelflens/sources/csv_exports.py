"""Parse CSV files stored in a binary column into records.

Spark's CSV reader requires actual files, reads a multiline file in a single task, and does not report a record's
field count. Here, one task per file only finds the unquoted line endings; field parsing then runs across many tasks.
"""

import codecs
import csv
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.matrices import chunk_slices
from shelflens.schemas import SchemaError
from shelflens.sources.staging import stage

# Matches a quoted field (with embedded quotes doubled) or an unquoted field, plus its trailing comma.
_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'
_LINE_SCHEMA = (
    "file_no long, record_no long, line binary, places array<int>, n_columns int"
)
_LINES_PER_BATCH = 10_000


def parse_csv_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse (`file_no`, `content`) rows into records of `file_no`, 1-based `record_no`, `line`, `columns` and `error`.

    Every header must contain all `columns`, in any order. Empty lines are skipped. An unquoted empty field becomes
    null, a quoted one becomes an empty string, and other values are unchanged. `error` is set when a record's field
    count differs from its header's.
    """

    def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_no, content in zip(batch["file_no"], batch["content"]):
                yield from _iter_line_batches(file_no, content.as_py(), columns)

    lines = files.select("file_no", "content").mapInArrow(split_lines, _LINE_SCHEMA)
    lines = stage(
        lines.withColumn("line", F.col("line").cast("string")).repartition(
            "file_no", "record_no"
        )
    ).rows
    if invalid_header := lines.filter(
        "record_no = 0 AND array_contains(places, -1)"
    ).first():
        missing = [
            name
            for name, position in zip(columns, invalid_header.places)
            if position < 0
        ]
        raise SchemaError(
            f"the header of file {invalid_header.file_no} lacks the columns {', '.join(missing)}"
        )

    fields = F.regexp_extract_all(F.concat("line", F.lit(",")), F.lit(_FIELD_PATTERN))
    records = lines.filter("record_no > 0").withColumn("fields", fields)
    values = (
        _unquote_field(F.get("fields", F.col("places")[i])).alias(name)
        for i, name in enumerate(columns)
    )
    error = F.when(F.size("fields") != F.col("n_columns"), "wrong_number_of_fields")
    return records.select("file_no", "record_no", "line", *values, error.alias("error"))


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _iter_line_batches(
    file_no: pa.Scalar, content: bytes, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the header (record 0) and non-empty lines in batches. `places` holds the header positions of `columns`."""
    content = content.removeprefix(codecs.BOM_UTF8) + b"\n"
    data = np.frombuffer(content, np.uint8)
    ends = np.flatnonzero(data == ord("\n"))
    ends = ends[
        (np.searchsorted(np.flatnonzero(data == ord('"')), ends) % 2 == 0)
        | (ends == len(data) - 1)
    ]
    starts = np.append(0, ends[:-1] + 1)
    ends = ends - (data[ends - 1] == ord("\r"))
    spans = np.column_stack([starts, ends])[(starts < ends) | (starts == 0)]

    header = next(csv.reader([content[: ends[0]].decode()]))
    positions = pa.scalar(
        [header.index(name) if name in header else -1 for name in columns],
        pa.list_(pa.int32()),
    )
    for chunk in chunk_slices(len(spans), _LINES_PER_BATCH):
        lines = [content[start:end] for start, end in spans[chunk].tolist()]
        yield pa.record_batch(
            {
                "file_no": pa.repeat(file_no, len(lines)),
                "record_no": np.arange(chunk.start, chunk.stop),
                "line": lines,
                "places": pa.repeat(positions, len(lines)),
                "n_columns": np.full(len(lines), len(header), np.int32),
            }
        )
