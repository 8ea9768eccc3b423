"""Global row numbering without shuffling all rows into a single partition."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.sources.staging import ROW_ID, stage


def add_row_numbers(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Add consecutive 0-based row numbers as `output_col`, ordered by the unique column `order_by`.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding ones.
    Only one summary row per partition is collected to the driver.
    """
    sorted_df = stage(
        stage(df).rows.orderBy(order_by).withColumn("_range", F.spark_partition_id())
    ).numbered
    partition_stats = (
        sorted_df.groupBy("_range")
        .agg(F.min(ROW_ID), F.count("*"))
        .toArrow()
        .sort_by("_range")
    )
    partition_ids, min_row_ids, counts = (
        column.to_numpy() for column in partition_stats.columns
    )
    offsets = df.sparkSession.createDataFrame(
        pa.table(
            {"_range": partition_ids, "_shift": counts.cumsum() - counts - min_row_ids}
        )
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), "_range")
    return with_offsets.select(
        (F.col(ROW_ID) + F.col("_shift")).alias(output_col), *df.columns
    )
