"""Declared schemas for the shop's tables, and schema validation for inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TEXT = StringType()
_BYTES = BinaryType()
_TIME = TimestampNTZType()
_INT, _LONG = IntegerType(), LongType()
_VECTOR_TYPE = ArrayType(FloatType())
_INTEGER_TYPES = [ByteType(), ShortType(), _INT, _LONG]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "product_catalog": _build_schema(
        row_no=_LONG,
        product_id=_LONG,
        gender=_TEXT,
        category=_TEXT,
        sub_category=_TEXT,
        product_type=_TEXT,
        colour=_TEXT,
        usage_type=_TEXT,
        product_title=_TEXT,
        image=_TEXT,
        image_url=_TEXT,
    ),
    "product_status": _build_schema(
        report_no=_LONG,
        product_id=_LONG,
        week_no=_INT,
        units_sold=_INT,
        units_onhand=_INT,
        status=_TEXT,
        oos=_INT,
        reported_at=_TIME,
    ),
    "image_files": _build_schema(path=_TEXT, modified_at=_TIME, content=_BYTES),
    "image_archives": _build_schema(
        archive_path=_TEXT, delivered_at=_TIME, content=_BYTES
    ),
    "search_requests": _build_schema(request_id=_LONG, received_at=_TIME, text=_TEXT),
    "encoder_weights": _build_schema(feature=_TEXT, weights=ArrayType(_INT)),
    "image_vectors": _build_schema(path=_TEXT, embedding=_VECTOR_TYPE),
    "query_vectors": _build_schema(query_id=_LONG, top_k=_INT, embedding=_VECTOR_TYPE),
    "catalog_exports": _build_schema(file_no=_LONG, content=_BYTES),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `table` from `df`, or raise `SchemaError` listing every mismatch.

    Extra columns are ignored, narrower integers are widened, and zoned timestamps become TIMESTAMP_NTZ in UTC.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    columns, errors = [], []
    for field in SCHEMAS[table]:
        name = field.name
        expected = field.dataType
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"column {name} is missing")
        elif actual.simpleString() == expected.simpleString():
            columns.append(name)
        elif (
            expected in _INTEGER_TYPES
            and actual in _INTEGER_TYPES[: _INTEGER_TYPES.index(expected)]
        ):
            columns.append(F.col(name).cast(expected).alias(name))
        elif expected == _TIME and actual == TimestampType():
            columns.append(_to_utc_timestamp_ntz(name).alias(name))
        else:
            errors.append(
                f"column {name} is {actual.simpleString()}, expected {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(
            f"{table} does not match its declared schema: " + "; ".join(errors)
        )
    return df.select(*columns)


def _to_utc_timestamp_ntz(column: str) -> Column:
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(column), F.lit("1970-01-01").cast(_TIME)
    )
