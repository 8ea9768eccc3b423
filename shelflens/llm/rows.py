"""Table-level helpers shared by several operators, using only native DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from shelflens.sources.staging import ROW_ID, Staged, stage

_COPIES_PER_TASK = 10_000


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a uniform value in [0, 1) that is stable across retries and repartitioning."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53


def exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum `value` over the preceding rows of the window, excluding the current row."""
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def with_offsets(
    staged: Staged, order_by: list[Column | str], size_col: str, offset_col: str
) -> DataFrame:
    """Add `offset_col`, the sum of `size_col` over all preceding rows when sorted by `order_by`.

    Rows are range-partitioned evenly, even with many ties. Only the per-partition totals go through a single task.
    """
    ranged_df = staged.numbered.repartitionByRange(*order_by, ROW_ID).drop(ROW_ID)
    ranged_df = stage(ranged_df.withColumn("_range", F.spark_partition_id())).numbered
    totals_df = ranged_df.groupBy("_range").agg(F.sum(size_col).alias(size_col))
    starts_df = totals_df.select(
        "_range",
        exclusive_running_sum(size_col, Window.orderBy("_range")).alias("_start"),
    )
    local_offset = exclusive_running_sum(
        size_col, Window.partitionBy("_range").orderBy(*order_by, ROW_ID)
    )
    offsets_df = ranged_df.join(F.broadcast(starts_df), "_range").withColumn(
        offset_col, F.col("_start") + local_offset
    )
    return offsets_df.drop("_range", "_start")


def bounded_sample(df: DataFrame, max_rows: int, sample_key: Column) -> DataFrame:
    """Return the `max_rows` rows with the lowest uniform `sample_key`, pre-filtering to reduce the shuffle."""
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def replicate_records(
    docs_df: DataFrame, record_key: Column, counts_df: DataFrame
) -> DataFrame:
    """Replicate each record of `docs_df` the number of times given in `counts_df`, preserving all columns.

    Rows with the same `record_key` are interchangeable. `counts_df` has at most one row per key (`record`), with
    the number of `copies` to return and whether the key is duplicated in `docs_df` (`repeated`).
    """
    counts_df = stage(counts_df.filter("copies > 0")).rows
    keyed_df = docs_df.select(record_key.alias("record"), F.struct("*").alias("row"))
    selected_df = keyed_df.join(counts_df.filter("NOT repeated"), "record").select(
        "row", "copies"
    )
    duplicate_keys_df = counts_df.filter("repeated")
    if not duplicate_keys_df.isEmpty():
        # A duplicated record may need a very large number of copies, so spread its replication across tasks.
        deduped_df = (
            keyed_df.join(duplicate_keys_df, "record")
            .hint("rebalance")
            .dropDuplicates(["record"])
        )
        chunks_df = deduped_df.withColumn(
            "made", F.explode(F.expr(f"sequence(0, copies - 1, {_COPIES_PER_TASK})"))
        )
        chunks_df = chunks_df.repartition("record", "made").selectExpr(
            "row", f"least(copies - made, {_COPIES_PER_TASK})"
        )
        selected_df = selected_df.union(chunks_df)
    return selected_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
