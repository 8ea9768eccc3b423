"""Input table reader for the text corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelflens.sources.staging import repartition_small_scan
from shelflens.sources.storage import escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, repartitioning if it has too few files to use all cores."""
    return repartition_small_scan(
        spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))
    )
