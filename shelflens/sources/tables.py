"""Batch and streaming readers for the shop's input tables, with schema enforcement."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelflens.schemas import SCHEMAS, enforce_schema
from shelflens.sources.storage import escape_glob

DATABASE_PREFIX = "database:"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a folder.

    A `data_dir` of the form ``database:<name>`` reads the table from that database instead.
    """
    if data_dir.startswith(DATABASE_PREFIX):
        return enforce_schema(
            spark.table(f"{data_dir.removeprefix(DATABASE_PREFIX)}.{table_name}"),
            table_name,
        )
    return enforce_schema(
        spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet")), table_name
    )


def create_table(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    """Write `df` as a new table and read it back with `read_table`. Fails if the table exists."""
    writer = (
        enforce_schema(df, table_name).write.format("parquet").mode("errorifexists")
    )
    if data_dir.startswith(DATABASE_PREFIX):
        writer.saveAsTable(f"{data_dir.removeprefix(DATABASE_PREFIX)}.{table_name}")
    else:
        writer.save(f"{data_dir}/{table_name}.parquet")
    return read_table(df.sparkSession, data_dir, table_name)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a table's existing and newly added Parquet files as a stream."""
    reader = file_stream_reader(spark, files_per_batch)
    if data_dir.startswith(DATABASE_PREFIX):
        return enforce_schema(
            reader.table(f"{data_dir.removeprefix(DATABASE_PREFIX)}.{table_name}"),
            table_name,
        )
    # Spark's file stream source rejects a path to a single file but accepts a glob that matches it.
    return reader.schema(SCHEMAS[table_name]).parquet(
        f"{escape_glob(data_dir)}/{{{table_name}.parquet}}"
    )


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


class ShopData:
    """The input tables under `data_dir`, each loaded and validated on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    @cached_property
    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "product_catalog")

    @cached_property
    def status(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "product_status")

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "image_files")

    @cached_property
    def archives(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "image_archives")

    @cached_property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "search_requests")

    @cached_property
    def encoder_weights(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "encoder_weights")

    @cached_property
    def image_vectors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "image_vectors")

    @cached_property
    def query_vectors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "query_vectors")
