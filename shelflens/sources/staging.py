"""Materialize intermediate results on shared storage, so they survive executor loss and have a known size."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from shelflens.settings import BROADCAST_BYTES
from shelflens.sources.storage import get_shared_folder, unique_name, escape_glob

# Unique ID for each staged row, including duplicates. Stable across task retries.
ROW_ID = "_serial"

_SPLIT_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


@dataclass(frozen=True)
class Staged:
    """A DataFrame materialized on shared storage, with its row count and size in bytes."""

    numbered: DataFrame
    count: int
    size: int

    @property
    def rows(self) -> DataFrame:
        return self.numbered.drop(ROW_ID)

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES.get(self.numbered.sparkSession)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the broadcast threshold."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Staged":
        """Apply `func` without updating statistics, so it may filter, rename or add constants but not fan out."""
        return Staged(func(self.numbered), self.count, self.size)


def stage(df: DataFrame | Staged) -> Staged:
    """Checkpoint `df` unless already staged, collecting its row count and size in the same pass."""
    return (
        df
        if isinstance(df, Staged)
        else _materialize_with_stats(df, lambda df_with_ids: df_with_ids.checkpoint())
    )


def stage_as_table(df: DataFrame) -> Staged:
    """Like `stage`, but write to Parquet. Use this for state carried across many iterations.

    A checkpoint inherits the optimizer's size estimate, which joins inflate without bound across iterations.
    """
    spark = df.sparkSession
    folder = f"{get_shared_folder(spark)}/{unique_name('staged')}"

    def write_and_reload(df_with_ids: DataFrame) -> DataFrame:
        df_with_ids.write.parquet(folder)
        return spark.read.schema(df_with_ids.schema).parquet(escape_glob(folder))

    return _materialize_with_stats(df, write_and_reload)


def as_dataframe(df: DataFrame | Staged) -> DataFrame:
    return df.rows if isinstance(df, Staged) else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without triggering a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to parallelize expensive per-row work. Other scans are unchanged."""
    size_bytes = estimate_size_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    if size_bytes >= parallelism * _SPLIT_BYTES or num_partitions <= max(
        1, len(df.inputFiles())
    ):
        return df
    return df.repartition(num_partitions)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that short stages don't leave the cluster idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _materialize_with_stats(
    df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> Staged:
    get_shared_folder(df.sparkSession)
    row_size_sql = " + ".join(
        _arrow_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    observation = Observation()
    observed_df = df.observe(
        observation, F.expr("count(*) AS count"), F.expr(f"sum({row_size_sql}) AS size")
    )
    materialized_df = materialize(
        observed_df.withColumn(ROW_ID, F.monotonically_increasing_id())
    )
    metrics = observation.get
    return Staged(materialized_df, metrics["count"], metrics["size"] or 0)


def _arrow_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for the size in bytes of `expr` in an Arrow batch."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0) + 4L"
    if isinstance(data_type, StructType):
        return " + ".join(
            _arrow_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _arrow_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        element_size_sql = _arrow_size_sql("element", data_type.elementType)
        if isinstance(data_type.elementType, NumericType):
            return f"coalesce(array_size({expr}), 0) * {element_size_sql} + 4L"
        return f"coalesce(aggregate({expr}, 4L, (total, element) -> total + {element_size_sql}), 4L)"
    return "4L" if isinstance(data_type, (FloatType, IntegerType)) else "8L"
