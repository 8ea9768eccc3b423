"""Jobs that join the catalog with the weekly stock reports to build product records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.catalog import (
    extract_listings,
    enriched,
    get_latest_product_records,
    join_pages,
)
from shelflens.operators.report_pages import to_status_pages, get_changed_pages
from shelflens.operators.skew import skew_aware_join, prefilter_by_keys
from shelflens.operators.status import (
    STATUS_COLUMNS,
    WEEK_ORDER,
    Pages,
    final_weekly_reports,
    get_product_reports,
    collect_status_lists,
    concat_pages,
)
from shelflens.plans import sql_terms as sql
from shelflens.plans.saved_tables import open_upsert_table
from shelflens.sources.item_csv import read_item_csv, write_item_csv
from shelflens.sources.saved import SavedTable
from shelflens.sources.staging import run_concurrently, stage
from shelflens.sources.storage import resolve_output_folder
from shelflens.sources.tables import ShopData


def weekly_status_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's stock reports into parallel arrays, ordered by week, for charting."""
    status_lists = collect_status_lists(ShopData(spark, data_dir).status, WEEK_ORDER)
    return status_lists.select(
        "product_id",
        F.size("week_no").cast("bigint").alias("n_reports"),
        *STATUS_COLUMNS,
    )


WEEKLY_LISTS_SQL = f"""
SELECT product_id, count(*) AS n_reports, {sql.status_list_aggregates("week_no NULLS LAST, report_no")}
FROM product_status WHERE product_id IS NOT NULL GROUP BY product_id
"""


def enrich_catalog(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write ``enriched_catalog``: each catalog row with its description as a struct and its reports as arrays.

    Rows for products with no reports are dropped. A rerun overwrites the table.
    """
    shop = ShopData(spark, data_dir)
    table = SavedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/enriched_catalog"
    )
    return table.replace(enriched(shop.catalog, shop.status)).read()


ENRICHED_CATALOG_SQL = f"""
SELECT row_no, product_id, {sql.INFORMATION} AS information, image, week_no, units_sold, units_onhand, status, oos
FROM product_catalog
JOIN (SELECT product_id, {sql.status_list_aggregates("report_no")} FROM product_status GROUP BY product_id) USING (product_id)
"""


def export_item_details_csv(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the enriched catalog to ``item_details_csv`` for consumers that cannot read Parquet, and read it back."""
    shop = ShopData(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/item_details_csv"
    write_item_csv(enriched(shop.catalog, shop.status), path)
    return read_item_csv(spark, path)


def load_product_lookup(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the scorer's lookup table: the latest record for each product in the saved ``enriched_catalog``.

    The enriched catalog is built first if it does not exist in `out_dir`.
    """
    shop = ShopData(spark, data_dir)
    table = SavedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/enriched_catalog"
    )
    return get_latest_product_records(
        table.ensure(lambda: enriched(shop.catalog, shop.status)).read()
    )


PRODUCT_LOOKUP_SQL = f"""
SELECT * EXCLUDE (row_no) FROM ({ENRICHED_CATALOG_SQL})
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no DESC) = 1
"""


def refresh_enriched_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2025-06-30",
    out_dir: str | None = None,
) -> DataFrame:
    """Merge all new reports into ``refreshed_catalog`` and return each record with its change type as of `since`.

    The change type reflects reports on or after `since`; a missing table is first built from the earlier ones. Reports
    are merged into ``refreshed_reports`` page by page, so a late-arriving report does not require a full re-sort. Only
    records whose reports or description changed are then written, and a run with no new data writes nothing.
    """
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    pages, records = (
        open_upsert_table(spark, output_path, name)
        for name in ("refreshed_reports", "refreshed_catalog")
    )
    pages.ensure(
        lambda: get_changed_pages(
            shop.status.filter(F.col("reported_at") < _timestamp_literal(since))
        )
    )
    records.ensure(lambda: _get_changed_records(shop.catalog, pages.read(), None))

    pages.upsert(get_changed_pages(shop.status, pages.read()))
    merged = records.upsert(
        _get_changed_records(shop.catalog, pages.read(), records.read())
    ).read()
    change_type = (
        F.when(F.col("last_at") < _timestamp_literal(since), "unchanged")
        .when(F.col("first_at") < _timestamp_literal(since), "updated")
        .otherwise("inserted")
    )
    columns = (
        "row_no",
        "product_id",
        change_type.alias("change"),
        "information",
        "image",
        *STATUS_COLUMNS,
    )
    return merged.filter("product_id IS NOT NULL").select(*columns)


def _get_changed_records(
    catalog: DataFrame, pages: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Return records that are new or differ in `version` from `existing`, plus row_no-only tombstones for deletes."""
    aggregates = map(
        F.expr,
        [
            "sum(checksum) AS checksum",
            "min(first_at) AS first_at",
            "max(last_at) AS last_at",
        ],
    )
    incoming = skew_aware_join(
        extract_listings(catalog),
        {"product_id": pages.groupBy("product_id").agg(*aggregates)},
        "inner",
    )
    incoming = incoming.withColumn(
        "version", F.xxhash64(F.to_json(F.struct("*")))
    ).drop("checksum")
    if existing is None:
        return concat_pages(join_pages(incoming, Pages.of(to_status_pages(pages))))
    changed = stage(incoming.join(existing, ["row_no", "version"], "left_anti"))
    records = concat_pages(
        join_pages(
            changed.rows,
            Pages.of(to_status_pages(prefilter_by_keys(pages, "product_id", changed))),
        )
    )
    tombstones = (
        existing.filter("product_id IS NOT NULL")
        .select("row_no")
        .join(incoming, "row_no", "left_anti")
    )
    return records.unionByName(tombstones, allowMissingColumns=True)


REFRESHED_CATALOG_SQL = f"""
WITH changes AS (
    SELECT product_id, CASE WHEN min(reported_at) >= TIMESTAMP '2025-06-30' THEN 'inserted'
                            WHEN max(reported_at) < TIMESTAMP '2025-06-30' THEN 'unchanged'
                            ELSE 'updated' END AS change
    FROM product_status GROUP BY product_id)
SELECT row_no, product_id, change, information, image, week_no, units_sold, units_onhand, status, oos
FROM ({ENRICHED_CATALOG_SQL}) JOIN changes USING (product_id)
"""


def merge_status_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2025-04-07",
    out_dir: str | None = None,
) -> DataFrame:
    """Merge all new reports into ``weekly_stock``, keeping one row per product and week.

    If the table does not exist, it is first loaded from the reports before `since`. The report with the highest
    report_no replaces earlier ones entirely; fields are not merged.
    """
    status = ShopData(spark, data_dir).status
    output_path = resolve_output_folder(spark, out_dir)
    if not open_upsert_table(spark, output_path, "weekly_stock").exists():
        upsert_weekly_stock(
            status.filter(F.col("reported_at") < _timestamp_literal(since)), output_path
        )
    merged = upsert_weekly_stock(status, output_path)
    return merged.select(
        "product_id", "week_no", "report_no", *STATUS_COLUMNS[1:], "n_reports"
    )


WEEKLY_STOCK_SQL = """
SELECT product_id, week_no, report_no, units_sold, units_onhand, status, oos,
       count(*) OVER (PARTITION BY product_id, week_no) AS n_reports
FROM (SELECT DISTINCT * FROM product_status WHERE product_id IS NOT NULL AND week_no IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY product_id, week_no ORDER BY report_no DESC) = 1
"""


def upsert_weekly_stock(reports: DataFrame, out_dir: str) -> DataFrame:
    """Upsert new `reports` into ``weekly_stock`` and return the table.

    New reports are first written to ``weekly_stock_log`` as a numbered batch, so any later resend is deduplicated.
    The table and ``weekly_stock_quarantine``, which holds rows missing a product or week, then each replay the log
    entries after their last applied batch.
    """
    spark = reports.sparkSession
    stock = open_upsert_table(spark, out_dir, "weekly_stock")
    log, quarantine = (
        SavedTable(spark, f"{out_dir}/weekly_stock_{name}")
        for name in ("log", "quarantine")
    )
    new_reports = (
        reports.join(log.read(), "report_no", "left_anti") if log.exists() else reports
    )
    latest_batch = log.upsert(
        new_reports.distinct().withColumn("batch", F.lit(log.last_batch() + 1))
    ).last_batch()

    def read_pending(table: SavedTable) -> DataFrame:
        return log.read().filter(F.col("batch") > table.last_batch()).drop("batch")

    valid_reports = (
        get_product_reports(read_pending(stock))
        .filter("week_no IS NOT NULL")
        .withColumn("n_reports", F.lit(1))
    )
    run_concurrently(
        spark,
        lambda: stock.apply(latest_batch, lambda: final_weekly_reports(valid_reports)),
        lambda: quarantine.apply(
            latest_batch,
            lambda: read_pending(quarantine).filter(
                "product_id IS NULL OR week_no IS NULL"
            ),
        ),
    )
    return stock.read()


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")
