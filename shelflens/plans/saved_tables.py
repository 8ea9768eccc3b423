"""Incrementally updated tables and their merge-on-read rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens.operators.catalog import current_rows
from shelflens.operators.status import final_weekly_reports, latest_status
from shelflens.operators.store import newest_versions_and_problems
from shelflens.sources.saved import (
    SavedTable,
    ScreenedTable,
    merge_by_aggregation,
    upsert_by_key,
)


def read_saved_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Return the current rows of table `name` in `out_dir`. Quarantined rows have a non-null `error`."""
    table = (
        open_upsert_table(spark, out_dir, name)
        if name in _UPSERT_TABLES
        else SavedTable(spark, f"{out_dir}/{name}")
    )
    return table.read()


def open_upsert_table(spark: SparkSession, out_dir: str, name: str) -> SavedTable:
    table_cls, merge_fn = _UPSERT_TABLES[name]
    return table_cls(spark, f"{out_dir}/{name}", merge_fn)


def _merge_top_k_hits(hits: DataFrame) -> DataFrame:
    """Return the top `k` hits per query, deduplicated across batches."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "path")
    )
    return hits.withColumn("rank", rank).filter("rank <= k").distinct()


def _sum_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("day").agg(
        *(F.sum(col_name).alias(col_name) for col_name in days.drop("day").columns)
    )


_UPSERT_TABLES = {
    "current_stock": (SavedTable, merge_by_aggregation(latest_status)),
    "delivered_corpus": (ScreenedTable, upsert_by_key("path")),
    "delivered_files": (
        ScreenedTable,
        merge_by_aggregation(newest_versions_and_problems),
    ),
    "product_descriptions": (SavedTable, merge_by_aggregation(current_rows)),
    "refreshed_catalog": (SavedTable, upsert_by_key("row_no")),
    "refreshed_reports": (SavedTable, upsert_by_key("page_id")),
    "request_traffic": (SavedTable, merge_by_aggregation(_sum_daily_totals)),
    "standing_hits": (SavedTable, merge_by_aggregation(_merge_top_k_hits)),
    "weekly_stock": (SavedTable, merge_by_aggregation(final_weekly_reports)),
}
