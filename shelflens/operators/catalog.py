"""Transform catalog rows into the product records shown in search results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.operators.skew import (
    get_latest_per_key,
    skew_aware_join,
    prefilter_by_keys,
)
from shelflens.operators.status import (
    STATUS_COLUMNS,
    Pages,
    build_status_pages,
    concat_pages,
)
from shelflens.sources.staging import estimate_size_bytes, stage

# Maps the descriptive catalog columns to their client-facing field names.
INFORMATION_FIELDS = {
    "gender": "Gender",
    "category": "Category",
    "sub_category": "SubCategory",
    "product_type": "ProductType",
    "colour": "Color",
    "usage_type": "Usage",
    "product_title": "ProductTitle",
}

PRODUCT_COLUMNS = ["product_id", "information", "image", *STATUS_COLUMNS]
ENRICHED_COLUMNS = ["row_no", *PRODUCT_COLUMNS]


def extract_listings(catalog: DataFrame) -> DataFrame:
    """Select row_no, product_id, the descriptive `information` struct and image where product_id is not null."""
    fields = ", ".join(
        f"{column} AS {field}" for column, field in INFORMATION_FIELDS.items()
    )
    valid_rows = catalog.filter("product_id IS NOT NULL")
    return valid_rows.select(
        "row_no", "product_id", F.expr(f"struct({fields}) AS information"), "image"
    )


def current_rows(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return each product's latest row by row_no, with product_id, row_no and `columns` (default: all columns)."""
    df = catalog.select("product_id", "row_no", *columns) if columns else catalog
    return get_latest_per_key(
        df.filter("product_id IS NOT NULL"), ["product_id"], ["row_no"]
    )


def join_pages(listings: DataFrame, pages: Pages) -> Pages:
    """Join `listings` to the status pages on product_id. A product may have many listings."""
    return Pages(
        skew_aware_join(listings, {"product_id": pages.single}, "inner"),
        _join_hot_product_listings(pages.several, listings),
    )


def enriched(catalog: DataFrame, status: DataFrame) -> DataFrame:
    """Return every catalog row whose product has reports, with its description and status arrays in source order."""
    return concat_pages(
        join_pages(extract_listings(catalog), build_status_pages(status))
    ).select(*ENRICHED_COLUMNS)


def get_latest_product_records(
    enriched_catalog: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Build the product lookup by deduplicating an enriched catalog to the latest row per product.

    The latest rows are found from the two key columns alone. If few rows are superseded, full records aren't shuffled.
    """
    latest = (
        enriched_catalog.groupBy("product_id")
        .agg(F.max("row_no").alias("row_no"))
        .select("row_no")
    )
    superseded = stage(
        enriched_catalog.select("row_no").join(latest, "row_no", "left_anti")
    )
    return enriched_catalog.join(superseded.for_join, "row_no", "left_anti").select(
        *columns
    )


def build_paged_records(catalog: DataFrame, status: DataFrame) -> DataFrame:
    """Join each product's latest listing to its status reports, with one row per `page` of bounded size.

    `merge_paged_records` concatenates a hot product's pages when it appears in a result.
    """
    pages = build_status_pages(status)
    latest = current_rows(extract_listings(catalog))
    return Pages(
        pages.single.join(latest, "product_id"),
        _join_hot_product_listings(pages.several, latest),
    ).rows


def merge_paged_records(paged_records: DataFrame) -> DataFrame:
    """Merge the pages from `build_paged_records` into one row per product."""
    return concat_pages(Pages.of(paged_records))


def _join_hot_product_listings(hot_pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Join hot products' pages to their listings, prefiltering the listings to avoid shuffling the pages."""
    if not estimate_size_bytes(hot_pages):
        return hot_pages.join(listings, "product_id")
    hot_pages = stage(hot_pages)
    hot_keys = stage(hot_pages.rows.select("product_id").distinct())
    return skew_aware_join(
        hot_pages,
        {"product_id": stage(prefilter_by_keys(listings, "product_id", hot_keys))},
        "inner",
    )
