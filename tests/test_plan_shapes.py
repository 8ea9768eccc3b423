"""Check that physical plans for large tables avoid unnecessary reads and shuffles."""

import re

import pytest

from shelflens.operators.approximate import SavedCellIndex
from shelflens.operators.catalog import enriched
from shelflens.operators.corpus import load_catalog_images
from shelflens.operators.saved_vectors import (
    deduplicate_valid_vectors,
    filter_valid_queries,
)
from shelflens.plans import pictures, request_search, validation, vector_search
from shelflens.sources.tables import ShopData
from tests.support.checks import (
    LARGE_SCALE_CONF,
    assert_dataframe_rows,
    get_executed_plan,
    settings,
)

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        yield


@pytest.mark.parametrize(
    "job",
    [
        pictures.folder_file_counts,
        validation.reconcile_catalog_folder,
        validation.saved_corpus_sync_plan,
    ],
)
def test_path_only_jobs_prune_content_column(spark, awkward, job):
    schemas = re.findall(
        "ReadSchema: (.*)", get_executed_plan(job(spark, awkward.folder))
    )
    assert "struct<path:string>" in schemas and not any(
        "content" in schema for schema in schemas
    )


def test_image_folder_filter_is_pushed_down(spark, awkward):
    assert "StringStartsWith(path,all_images/)" in get_executed_plan(
        pictures.folder_file_counts(spark, awkward.folder)
    )


def test_large_catalog_loads_images_without_shuffle(spark, awkward):
    shop = ShopData(spark, awkward.folder)
    images_df = load_catalog_images(shop.files, shop.catalog)
    assert "hashpartitioning" not in get_executed_plan(images_df)
    assert_dataframe_rows(images_df, None, awkward.indexable(awkward.files).items())


def test_enrichment_shuffles_status_and_catalog_once_each(spark, awkward):
    shop = ShopData(spark, awkward.folder)
    assert (
        get_executed_plan(enriched(shop.catalog, shop.status)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_no_shuffle_after_merging_skewed_product_pages(spark, awkward):
    shop = ShopData(spark, awkward.folder)
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(enriched(shop.catalog, shop.status))
    skewed_branch = plan[plan.index("\n   +- ") :]
    assert "Union" in plan.splitlines()[1]
    assert skewed_branch.index("collect_list(struct(page") < skewed_branch.index(
        "Exchange"
    )


def test_hits_are_limited_to_max_k_before_shuffle(spark, awkward):
    assert "WindowGroupLimit" in get_executed_plan(
        vector_search.vector_search_top_k(spark, awkward.folder)
    )


def test_single_search_pushes_down_hit_path_filter(spark, awkward):
    assert re.search(
        r"PushedFilters: \[.*In\(path",
        get_executed_plan(request_search.search_one_text(spark, awkward.folder)),
    )


def test_single_query_reads_only_probed_cells(spark, awkward, tmp_path):
    shop = ShopData(spark, awkward.folder)
    index = (
        SavedCellIndex(spark, str(tmp_path))
        .build(deduplicate_valid_vectors(shop.image_vectors))
        .load()
    )
    hits_df = index.search(
        filter_valid_queries(shop.query_vectors).filter("query_id = 0"), k=3
    )
    assert (
        re.search(r"PushedFilters: \[.*(In|EqualTo)\(cell", get_executed_plan(hits_df))
        and hits_df.count() == 3
    )


@pytest.mark.parametrize(
    "job", [vector_search.hits_with_products, request_search.search_by_text_or_image]
)
def test_large_scale_search_avoids_cross_join_and_single_partition(spark, awkward, job):
    with settings(spark, LARGE_SCALE_CONF):
        assert not re.search(
            "Cartesian|NestedLoop|SinglePartition",
            get_executed_plan(job(spark, awkward.folder)),
        )
