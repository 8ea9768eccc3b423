"""Streaming upserts of product descriptions and stock levels.

The latest record is chosen by column values, not arrival order, so late and duplicate rows need no special handling.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflens.operators.catalog import current_rows, extract_listings
from shelflens.operators.status import STATUS_COLUMNS, latest_status
from shelflens.plans import sql_terms as sql
from shelflens.plans.saved_tables import open_upsert_table
from shelflens.sources.storage import resolve_output_folder
from shelflens.streaming.runner import Pace, stream_into_table


def stream_catalog_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = Pace(),
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert catalog rows into ``product_descriptions``, keeping the row with the highest row_no per product."""
    table = open_upsert_table(
        spark, resolve_output_folder(spark, out_dir), "product_descriptions"
    )
    stream_into_table(
        table,
        extract_listings(pace.read(spark, data_dir, "product_catalog")),
        current_rows,
        pace,
    )
    return table.read()


CURRENT_DESCRIPTIONS_SQL = f"""
WITH {sql.CURRENT_ROWS} SELECT product_id, row_no, {sql.INFORMATION} AS information, image FROM current_rows
"""


def stream_current_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = Pace(),
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert each product's latest weekly report into ``current_stock``, ignoring late reports for earlier weeks."""
    table = open_upsert_table(
        spark, resolve_output_folder(spark, out_dir), "current_stock"
    )
    columns = "product_id", "week_no", "report_no", *STATUS_COLUMNS[1:]
    stream_into_table(
        table,
        pace.read(spark, data_dir, "product_status"),
        lambda batch_df: latest_status(batch_df).select(*columns),
        pace,
    )
    return table.read()


CURRENT_STOCK_SQL = f"""
WITH {sql.LATEST_STATUS}
SELECT product_id, week_no, report_no, units_sold, units_onhand, status, oos FROM latest_status
"""
