"""Test that incremental jobs match a full rebuild on changed input and write nothing on unchanged input."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelflens.operators.report_pages import to_status_pages, get_changed_pages
from shelflens.operators.status import Pages, collect_status_lists, concat_pages
from shelflens.plans import approximate, catalog, corpus
from shelflens.sources.saved import SavedTable, upsert_by_key
from tests.support.checks import (
    assert_matches_sql,
    assert_dataframe_rows,
    read_files_recursively,
    collect_rows,
    settings,
    stop_here,
)
from tests.support.made_up import (
    START_TIME,
    make_archive,
    awkward_shop,
    make_catalog_row,
    make_noise_image,
    write_shop_tables,
)
from tests.support.plain import PlainShop, Space
from tests.test_approximate_jobs import assert_mostly_exact
from tests.test_corpus_jobs import expected_refreshed_corpus

LATE_TIMESTAMP = datetime(2025, 8, 30)


@pytest.fixture(scope="module")
def changed(tmp_path_factory) -> PlainShop:
    """Build a later snapshot of the edge-case shop with inserts, updates and deletes. No reports are deleted."""
    shop = awkward_shop()
    shop["product_status"] += [
        (10**9 * n, 2 + n % 2, n % 3, n, n, "new", 0, LATE_TIMESTAMP)
        for n in range(-15, 15)
        if n
    ]
    shop["product_status"] += [
        (5000, 55, 1, 1, 1, "backdated", 0, START_TIME),
        shop["product_status"][40],
    ]
    unchanged_rows = [row for row in shop["product_catalog"] if row[1] not in (20, 21)]
    shop["product_catalog"] = [
        *unchanged_rows,
        make_catalog_row(52, 20, "20.jpg", "Edited"),
        make_catalog_row(9000, 22, "60.jpg"),
    ]
    files = {
        path: (path, *rest)
        for path, *rest in shop["image_files"]
        if path != "all_images/30.jpg"
    }
    files |= {
        f"all_images/{n}.jpg": (
            f"all_images/{n}.jpg",
            START_TIME,
            make_noise_image(200 + n),
        )
        for n in (8, 13, 60)
    }
    shop["image_files"] = list(files.values())
    new_archive = make_archive(
        ("all_images/5.jpg", make_noise_image(5)), ("all_images/2.jpg", b"spoilt")
    )
    shop["image_archives"].append(("later.zip", LATE_TIMESTAMP, new_archive))
    vectors = {
        path: vector
        for path, vector in shop["image_vectors"]
        if path[11:13] not in ("1.", "35", "36")
    }
    shop["image_vectors"] = list(
        (vectors | {"all_images/4.jpg": shop["query_vectors"][0][2]}).items()
    )
    return PlainShop(write_shop_tables(tmp_path_factory.mktemp("changed"), **shop))


def check_index(result, shop):
    exact_index = Space(
        {
            path: vector
            for path, vector in shop.saved.vectors.items()
            if path in shop.files
        }
    )
    assert_mostly_exact(collect_rows(result), shop.queries, exact_index, 3)


CHECKS_BY_JOB = {
    catalog.refresh_enriched_catalog: lambda df, shop: assert_matches_sql(
        df, shop, catalog.REFRESHED_CATALOG_SQL
    ),
    catalog.merge_status_corrections: lambda df, shop: assert_matches_sql(
        df, shop, catalog.WEEKLY_STOCK_SQL
    ),
    corpus.refresh_corpus_from_archives: lambda df, shop: assert_dataframe_rows(
        df, None, expected_refreshed_corpus(shop)
    ),
    approximate.approx_index_update: check_index,
}


@pytest.mark.parametrize("job", CHECKS_BY_JOB, ids=lambda job: job.__name__)
def test_initial_load_incremental_update_and_idempotent_rerun(
    spark, awkward, changed, tmp_path, job
):
    for shop in (awkward, changed, changed):
        files_before = read_files_recursively(tmp_path)
        CHECKS_BY_JOB[job](job(spark, shop.folder, out_dir=str(tmp_path)), shop)
    assert read_files_recursively(tmp_path) == files_before


def test_weekly_stock_recovers_from_interruption_after_new_reports_arrive(
    spark, awkward, changed, tmp_path
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "final_weekly_reports", stop_here)
        catalog.merge_status_corrections(spark, awkward.folder, out_dir=str(tmp_path))
    result = catalog.merge_status_corrections(
        spark, changed.folder, out_dir=str(tmp_path)
    )
    assert_matches_sql(result, changed, catalog.WEEKLY_STOCK_SQL)


def test_late_report_for_hot_key_rewrites_one_page_without_replaying_history(
    spark, tmp_path
):
    key_exprs = (
        "id * id * id * 100000 AS report_no",
        "IF(id % 3 = 0, -1, id) AS product_id",
    )
    value_exprs = (
        "int(id) AS week_no",
        "1 AS units_sold",
        "int(NULL) AS units_onhand",
        "'x' AS status",
        "0 AS oos",
    )
    status_df = (
        spark.range(600)
        .selectExpr(*key_exprs, *value_exprs)
        .withColumn("reported_at", F.lit(START_TIME))
    )
    table = SavedTable(spark, str(tmp_path), upsert_by_key("page_id"))
    with settings(spark, {"spark.shelflens.rowsPerKey": "10"}):
        table.replace(get_changed_pages(status_df.filter("week_no <> 300")))
        table.upsert(get_changed_pages(status_df.filter("week_no = 300"), table.read()))
    assert (
        spark.read.parquet(table.folders()[-1]).agg(F.sum(F.size("entries"))).first()[0]
        <= 11
    )
    assert table.read().agg(F.max(F.size("entries"))).first()[0] <= 10
    assert_dataframe_rows(
        concat_pages(Pages.of(to_status_pages(table.read()))),
        None,
        collect_rows(collect_status_lists(status_df)),
    )
