"""Map a shop's raw exports, which have custom column names and no row numbers, to the declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.schemas import SCHEMAS
from shelflens.sources.storage import escape_glob
from shelflens.sources.tables import DATABASE_PREFIX

# Sort key column that preserves the export's original row order.
POSITION = "_position"

# Alternative names that exports use for declared columns, beyond differences in case and underscores.
_COLUMN_ALIASES = {"usage": "usage_type", "color": "colour", "week": "week_no"}


def read_export(spark: SparkSession, source: str) -> DataFrame:
    """Read ``database:<name>.<table>``, a ``.csv`` file or folder with a header, or Parquet, adding `POSITION`."""
    if source.startswith(DATABASE_PREFIX):
        df = spark.table(source.removeprefix(DATABASE_PREFIX))
    elif source.rstrip("/").endswith(".csv"):
        df = spark.read.csv(
            escape_glob(source),
            header=True,
            escape='"',
            multiLine=True,
            mode="FAILFAST",
        )
    else:
        df = spark.read.parquet(escape_glob(source))
    row_id = F.monotonically_increasing_id()
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn(POSITION, row_id)
    return df.withColumn(
        POSITION, F.struct(metadata["file_path"], metadata["file_block_start"], row_id)
    )


def rename_and_cast_columns(df: DataFrame, table: str) -> DataFrame:
    """Rename and cast the columns that map to the declared schema of `table`, such as ProductId to product_id.

    A value that cannot be cast to its declared type fails the job.
    """
    declared_fields = {field.name.replace("_", ""): field for field in SCHEMAS[table]}
    for name in df.columns:
        if field := declared_fields.get(
            _COLUMN_ALIASES.get(name.lower(), name.lower()).replace("_", "")
        ):
            df = df.withColumnRenamed(name, field.name)
            df = df.withColumn(field.name, F.col(field.name).cast(field.dataType))
    return df
