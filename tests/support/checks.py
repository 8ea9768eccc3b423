"""Test helpers for comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tests.support.plain import PlainShop

# Low thresholds force the large-scale query plans on a few dozen rows: no broadcast, many tiles, salted keys.
LARGE_SCALE_CONF = {
    "spark.shelflens.broadcastBytes": "0",
    "spark.shelflens.tileRows": "48",
    "spark.shelflens.rowsPerKey": "10",
    "spark.shelflens.edgesPerTask": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_rows(
    df: DataFrame, schema: str | None = None, parse: Iterable[str] = ()
) -> list[tuple]:
    """Collect rows as tuples, checking `schema` if given and parsing the columns in `parse` as JSON."""
    if schema:
        assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    return [
        tuple(
            json.loads(value) if name in parse and value else value
            for name, value in row.items()
        )
        for row in df.toArrow().to_pylist()
    ]


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row!r:.900}\nexpected {expected_row!r:.900}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_dataframe_rows(
    df: DataFrame,
    schema: str | None,
    expected: Iterable[tuple],
    parse: Iterable[str] = (),
) -> None:
    assert_rows_equal(collect_rows(df, schema, parse), expected)


def assert_matches_sql(df: DataFrame, shop: PlainShop, query: str) -> None:
    expected = shop.sql(query)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows_equal(
        collect_rows(df), [tuple(row.values()) for row in expected.to_pylist()]
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_files_recursively(directory: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def stop_here(*_, **__):
    raise InterruptedError("the job is stopped for the test")


def decode_in_jvm(
    spark: SparkSession, directory: Path, files: list[bytes]
) -> list[np.ndarray]:
    """Decode image files into RGB arrays using Spark's image data source."""
    directory.mkdir()
    for index, content in enumerate(files):
        (directory / f"{index:09d}").write_bytes(content)
    images = sorted(
        spark.read.format("image").load(str(directory)).select("image.*").collect()
    )
    return [
        np.frombuffer(image.data, np.uint8).reshape(image.height, image.width, 3)[
            ..., ::-1
        ]
        for image in images
    ]


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, (float, list, dict))]


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return False
