"""Lossless CSV export and import of the enriched catalog.

Nested columns are serialized as JSON. No field contains a raw line break, so large files are splittable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.sources.storage import get_current_release, new_release, escape_glob

_SCHEMA = (
    "row_no bigint, product_id bigint, information string, image string, "
    "week_no string, units_sold string, units_onhand string, status string, oos string"
)
_COLUMNS = [column.split()[0] for column in _SCHEMA.split(", ")]
_NESTED_COLUMNS = [
    "information",
    "week_no",
    "units_sold",
    "units_onhand",
    "status",
    "oos",
]

# Percent-encoding for image names. Literal percent signs are escaped, so no name can collide with the null marker.
_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00")]
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "%NULL",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_item_csv(enriched_df: DataFrame, path: str) -> None:
    """Export the enriched catalog, superseding any previous export in `path` once the write succeeds."""
    json_columns = {
        name: F.to_json(name, {"ignoreNullFields": "false"}) for name in _NESTED_COLUMNS
    }
    serialized_df = enriched_df.withColumns(
        json_columns | {"image": _replace_all(F.col("image"), _ESCAPES)}
    )
    with new_release(enriched_df.sparkSession, path) as folder:
        serialized_df.select(*_COLUMNS).write.options(**_CSV_OPTIONS).csv(folder)


def read_item_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export. A header mismatch or malformed record fails the job."""
    reader = spark.read.schema(_SCHEMA).options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(escape_glob(get_current_release(spark, path)))
    unescapes = [(escaped, raw) for raw, escaped in reversed(_ESCAPES)]
    return df.withColumn("image", _replace_all(F.col("image"), unescapes))


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
