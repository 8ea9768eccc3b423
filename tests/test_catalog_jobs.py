import pytest

from shelflens.operators.corpus import CorpusError
from shelflens.plans import catalog, validation
from shelflens.sources.item_csv import read_item_csv
from shelflens.sources.saved import SavedTable
from shelflens.sources.tables import ShopData
from tests.support.checks import (
    assert_matches_sql,
    assert_dataframe_rows,
    assert_rows_equal,
    collect_rows,
)

ARRAY_COLUMNS = ["week_no", "units_sold", "units_onhand", "status", "oos"]


def test_csv_export_round_trips(spark, shop):
    assert_dataframe_rows(
        catalog.export_item_details_csv(spark, shop.folder),
        "row_no bigint, product_id bigint, "
        + ", ".join(
            f"{name} string" for name in ["information", "image", *ARRAY_COLUMNS]
        ),
        [
            (row.row_no, row.product_id, *record.values())
            for row in shop.catalog
            if (record := shop.record(row))
        ],
        parse=["information", *ARRAY_COLUMNS],
    )


def test_rerun_overwrites_enriched_catalog_and_export(
    spark, awkward, open_shop, tmp_path
):
    for data_dir in (awkward.folder, open_shop("lone").folder):
        catalog.enrich_catalog(spark, data_dir, out_dir=str(tmp_path))
        catalog.export_item_details_csv(spark, data_dir, out_dir=str(tmp_path))
    assert SavedTable(spark, f"{tmp_path}/enriched_catalog").read().count() == 1
    assert read_item_csv(spark, f"{tmp_path}/item_details_csv").count() == 1


def test_product_lookup_requires_only_saved_catalog(spark, awkward, tmp_path):
    catalog.enrich_catalog(spark, awkward.folder, out_dir=str(tmp_path))
    lookup_df = catalog.load_product_lookup(
        spark, str(tmp_path / "no tables here"), out_dir=str(tmp_path)
    )
    assert_matches_sql(lookup_df, awkward, catalog.PRODUCT_LOOKUP_SQL)


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (
            catalog.refresh_enriched_catalog,
            "refreshed_catalog",
            catalog.REFRESHED_CATALOG_SQL,
        ),
        (catalog.merge_status_corrections, "weekly_stock", catalog.WEEKLY_STOCK_SQL),
    ],
    ids=["refreshed_catalog", "weekly_stock"],
)
def test_merge_is_idempotent(spark, awkward, tmp_path, job, table, statement):
    job(spark, awkward.folder, out_dir=str(tmp_path))
    initial_dirs = SavedTable(spark, f"{tmp_path}/{table}").folders()
    assert_matches_sql(
        job(spark, awkward.folder, out_dir=str(tmp_path)), awkward, statement
    )
    assert SavedTable(spark, f"{tmp_path}/{table}").folders() == initial_dirs


def test_weekly_stock_deduplicates_reports_across_overlapping_batches(
    spark, awkward, tmp_path
):
    status_df = ShopData(spark, awkward.folder).status
    catalog.upsert_weekly_stock(status_df.filter("report_no > 100"), str(tmp_path))
    merged_df = catalog.upsert_weekly_stock(
        status_df.filter("report_no < 300"), str(tmp_path)
    )
    assert_matches_sql(merged_df, awkward, catalog.WEEKLY_STOCK_SQL)

    quarantined_df = SavedTable(spark, f"{tmp_path}/weekly_stock_quarantine").read()
    assert_rows_equal(
        set(collect_rows(quarantined_df)),
        set(collect_rows(status_df.filter("product_id IS NULL OR week_no IS NULL"))),
    )


@pytest.mark.parametrize(
    "job", [validation.validate_saved_corpus, validation.unresolved_corpus_entries]
)
def test_strict_validation_raises_only_for_invalid_corpus(
    spark, awkward, open_shop, job
):
    job(spark, open_shop("lone").folder, strict=True).collect()
    with pytest.raises(CorpusError):
        job(spark, awkward.folder, strict=True)
