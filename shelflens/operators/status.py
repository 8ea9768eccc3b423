"""Aggregate weekly stock reports into per-product lists, or deduplicate them to the latest report."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.operators.skew import get_latest_per_key, split_skewed_keys
from shelflens.settings import ROWS_PER_KEY
from shelflens.sources.staging import ROW_ID, stage

STATUS_COLUMNS = ["week_no", "units_sold", "units_onhand", "status", "oos"]

# Sort keys applied to a product's lists ahead of report_no: none, or week_no with nulls last.
SOURCE_ORDER: tuple[str, ...] = ()
WEEK_ORDER = ("week_no IS NULL", "week_no")

_LIST_COLUMNS = ["report_no", *STATUS_COLUMNS]


class Pages(NamedTuple):
    """Paginated report lists, split into single-page products (`page` = 0) and multi-page products (`page` > 0)."""

    single: DataFrame
    several: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        return cls(df.filter("page = 0"), df.filter("page > 0"))

    @property
    def rows(self) -> DataFrame:
        return self.single.unionByName(self.several)


def get_product_reports(status: DataFrame) -> DataFrame:
    """Return the reports with a non-null product_id, without their timestamp."""
    return status.filter("product_id IS NOT NULL").select("product_id", *_LIST_COLUMNS)


def collect_status_lists(
    status: DataFrame, order_by: tuple[str, ...] = SOURCE_ORDER
) -> DataFrame:
    """Collect report_no and the status columns into parallel lists per product, keeping nulls and duplicates."""
    return concat_pages(build_status_pages(status, order_by))


def build_status_pages(
    status: DataFrame, order_by: tuple[str, ...] = SOURCE_ORDER
) -> Pages:
    """Split each product's reports into sorted pages of bounded size, even if report_no has gaps or duplicates."""
    unskewed, skewed, skewed_keys = split_skewed_keys(
        get_product_reports(status), "product_id"
    )
    single_page = _collect_report_lists(unskewed, order_by).withColumn(
        "page", F.lit(0).cast("bigint")
    )
    if not skewed_keys.count:
        return Pages(single_page, single_page.limit(0))
    return Pages(
        single_page,
        _collect_report_lists(
            assign_page_numbers(skewed, ["product_id", *order_by, "report_no"]),
            order_by,
        ),
    )


def assign_page_numbers(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Run a distributed sort on the `order_by` expressions and give bounded row ranges an increasing `page` > 0."""
    with_tiebreaker = df.withColumn("_origin", F.spark_partition_id())
    ordered = stage(
        with_tiebreaker.orderBy(*map(F.expr, order_by), "_origin").drop("_origin")
    ).numbered
    return ordered.withColumn(
        "page", F.expr(f"{ROW_ID} DIV {ROWS_PER_KEY.get(df.sparkSession)} + 1")
    ).drop(ROW_ID)


def concat_pages(pages: Pages) -> DataFrame:
    """Concatenate the lists in page order, grouping by all non-list columns except `page`.

    Producing one row per product forces each skewed product into a single task, so do this last.
    """
    keys = pages.several.drop("page", *_LIST_COLUMNS).columns
    sorted_pages = F.expr(
        f"sort_array(collect_list(struct(page, {', '.join(_LIST_COLUMNS)}))) AS pages"
    )
    grouped = pages.several.repartition(*keys).groupBy(*keys).agg(sorted_pages)
    flattened = grouped.selectExpr(
        *keys, *(f"flatten(pages.{name}) AS {name}" for name in _LIST_COLUMNS)
    )
    return pages.single.drop("page").unionByName(flattened)


def _collect_report_lists(reports: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    """Group reports by all non-list columns and collect them into sorted lists, using one shuffle."""
    keys = reports.drop(*_LIST_COLUMNS).columns
    sort_keys = (f"{expr} AS _order{i}" for i, expr in enumerate(order_by))
    sorted_reports = F.expr(
        f"sort_array(collect_list(struct({', '.join([*sort_keys, *_LIST_COLUMNS])}))) AS reports"
    )
    # Partial aggregation doesn't reduce the data for collect_list, so shuffle the raw rows.
    grouped = reports.repartition(*keys).groupBy(*keys).agg(sorted_reports)
    return grouped.selectExpr(
        *keys, *(f"reports.{name} AS {name}" for name in _LIST_COLUMNS)
    )


def latest_status(status: DataFrame) -> DataFrame:
    """Return each product's report with the highest week_no (nulls lowest), breaking ties by highest report_no."""
    return get_latest_per_key(
        get_product_reports(status), ["product_id"], ["week_no", "report_no"]
    )


def final_weekly_reports(reports: DataFrame) -> DataFrame:
    """Return the row with the highest report_no per product and week, with `n_reports` summed over the group."""
    return get_latest_per_key(
        reports,
        ["product_id", "week_no"],
        ["report_no"],
        F.sum("n_reports").alias("n_reports"),
    )


def compute_weekly_sales_rates(status: DataFrame) -> DataFrame:
    """Average units_sold over each product's final weekly reports as `rate`, omitting products with no rate."""
    reports = get_product_reports(status).filter("week_no IS NOT NULL")
    weekly_sales = reports.groupBy("product_id", "week_no").agg(
        F.max_by("units_sold", "report_no").alias("units_sold")
    )
    return (
        weekly_sales.groupBy("product_id")
        .agg(F.avg("units_sold").alias("rate"))
        .filter("rate IS NOT NULL")
    )
