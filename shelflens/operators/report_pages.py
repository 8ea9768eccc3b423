"""Stock reports stored in sorted pages, so that upserts only rewrite the affected pages.

A page holds a product's reports from report_no `start` up to the start of its next page. Most products have one
page; oversized pages are split. Each element of `entries` is a report with its occurrence count in `copies`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.matrices import positions_by_value
from shelflens.operators.skew import skew_aware_join, split_skewed_keys
from shelflens.operators.status import STATUS_COLUMNS, assign_page_numbers
from shelflens.sources.staging import stage

_MIN_LONG = -(2**63)
_REPORT_COLUMNS = ["report_no", *STATUS_COLUMNS, "reported_at"]
_PAGE_COLUMNS = ["page_id", "product_id", "start"]


def get_changed_pages(
    status: DataFrame, saved_pages: DataFrame | None = None
) -> DataFrame:
    """Return the pages that are new or changed after upserting the reports in `status` into `saved_pages`.

    A report replaces the saved entry with the same report_no, so the merge is idempotent. Saved reports missing
    from `status` are retained. Checksums identify the affected pages before any report is shuffled.
    """
    reports = status.filter("product_id IS NOT NULL").withColumn(
        "start", _page_start(saved_pages)
    )
    reports = reports.withColumns({"page_id": _page_id(), "copies": F.lit(1)})
    if saved_pages is None:
        return _paginate_entries(_sum_report_counts(reports))

    saved_checksums = saved_pages.select("page_id", "checksum")
    stale_ids = stage(
        reports.groupBy("page_id")
        .agg(_checksum())
        .join(saved_checksums, saved_checksums.columns, "left_anti")
        .select("page_id")
    )
    incoming = _sum_report_counts(
        reports.join(stale_ids.for_join, "page_id", "left_semi")
    )
    existing = saved_pages.join(stale_ids.for_join, "page_id", "left_semi").select(
        *_PAGE_COLUMNS, F.inline("entries")
    )
    merged = incoming.unionByName(
        existing.join(incoming, ["page_id", "report_no"], "left_anti")
    )
    return _paginate_entries(merged).join(
        saved_checksums, saved_checksums.columns, "left_anti"
    )


def to_status_pages(saved_pages: DataFrame) -> DataFrame:
    """Convert saved pages to the schema returned by `build_status_pages`."""
    page_number = F.row_number().over(Window.partitionBy("product_id").orderBy("start"))
    split_products = (
        saved_pages.filter(F.col("start") > _MIN_LONG).select("product_id").distinct()
    )
    page_numbers = stage(
        saved_pages.select(_PAGE_COLUMNS)
        .join(split_products, "product_id")
        .select("page_id", page_number.alias("page"))
    )
    pages = saved_pages.join(page_numbers.for_join, "page_id", "left").fillna(
        {"page": 0}
    )
    pages = pages.selectExpr(
        "*",
        "flatten(transform(entries, one -> array_repeat(one, int(one.copies)))) AS reports",
    )
    return pages.select(
        "product_id",
        "page",
        *(f"reports.{name}" for name in ["report_no", *STATUS_COLUMNS]),
    )


def _page_id() -> Column:
    return F.concat_ws("/", "product_id", "start")


def _checksum() -> Column:
    return (
        F.sum(F.xxhash64(*_REPORT_COLUMNS).cast("decimal(20)") * F.col("copies"))
        .cast("decimal(38)")
        .alias("checksum")
    )


def _sum_report_counts(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*_PAGE_COLUMNS, *_REPORT_COLUMNS).agg(
        F.sum("copies").alias("copies")
    )


def _page_start(saved_pages: DataFrame | None) -> Column:
    """Return the `start` of each report's page. Only the split points of multi-page products are collected."""
    split_points = (
        []
        if saved_pages is None
        else saved_pages.filter(F.col("start") > _MIN_LONG)
        .select("product_id", "start")
        .toArrow()
    )
    if not len(split_points):
        return F.lit(_MIN_LONG)
    idx_by_product = positions_by_value(split_points["product_id"])
    starts = split_points["start"].to_numpy()
    boundaries = {
        product: np.sort(np.append(starts[idx], _MIN_LONG))
        for product, idx in idx_by_product.items()
    }

    @F.arrow_udf("long")
    def find_page_start(products: pa.Array, report_numbers: pa.Array) -> pa.Array:
        page_starts = np.full(len(products), _MIN_LONG)
        report_numbers = report_numbers.to_numpy()
        for product, idx in positions_by_value(products).items():
            if product in boundaries:
                page_starts[idx] = boundaries[product][
                    np.searchsorted(boundaries[product], report_numbers[idx], "right")
                    - 1
                ]
        return pa.array(page_starts)

    return find_page_start("product_id", "report_no")


def _paginate_entries(entries: DataFrame) -> DataFrame:
    paged_entries, skewed_entries, skewed_keys = split_skewed_keys(
        stage(entries).rows, "page_id"
    )
    if skewed_keys.count:
        split_entries = assign_page_numbers(
            skewed_entries, ["page_id", "report_no"]
        ).withColumn("page", F.concat_ws("/", "page_id", "page"))
        first_reports = split_entries.groupBy("page_id", "start", "page").agg(
            F.min("report_no").alias("first")
        )
        is_new_page = F.col("first") > F.min("first").over(
            Window.partitionBy("page_id")
        )
        starts = first_reports.select(
            "page",
            F.when(is_new_page, F.col("first"))
            .otherwise(F.col("start"))
            .alias("start"),
        )
        reassigned = skew_aware_join(
            split_entries.drop("start"), {"page": stage(starts)}
        ).withColumn("page_id", _page_id())
        paged_entries = paged_entries.unionByName(reassigned.drop("page"))
    return paged_entries.groupBy(_PAGE_COLUMNS).agg(
        _checksum(),
        F.min("reported_at").alias("first_at"),
        F.max("reported_at").alias("last_at"),
        F.sort_array(F.collect_list(F.struct(*_REPORT_COLUMNS, "copies"))).alias(
            "entries"
        ),
    )
