"""Test that every job expressible in SQL returns the same rows and schema as its reference query."""

import pytest

from shelflens.plans import (
    catalog,
    corpus,
    evaluation,
    learning,
    lookalikes,
    pictures,
    validation,
    vector_search,
)
from shelflens.streaming.pictures import STANDING_HITS_SQL, stream_standing_queries
from shelflens.streaming.products import (
    CURRENT_DESCRIPTIONS_SQL,
    CURRENT_STOCK_SQL,
    stream_catalog_upserts,
    stream_current_stock,
)
from tests.conftest import SHOPS
from tests.support.checks import assert_matches_sql

SQL_BY_JOB = {
    pictures.folder_file_counts: pictures.FOLDER_COUNTS_SQL,
    corpus.build_image_paths: corpus.IMAGE_PATHS_SQL,
    corpus.assign_corpus_ids: corpus.CORPUS_IDS_SQL,
    corpus.normalize_vectors: corpus.UNIT_VECTORS_SQL,
    catalog.weekly_status_lists: catalog.WEEKLY_LISTS_SQL,
    catalog.enrich_catalog: catalog.ENRICHED_CATALOG_SQL,
    catalog.load_product_lookup: catalog.PRODUCT_LOOKUP_SQL,
    catalog.refresh_enriched_catalog: catalog.REFRESHED_CATALOG_SQL,
    catalog.merge_status_corrections: catalog.WEEKLY_STOCK_SQL,
    validation.validate_catalog: validation.CATALOG_PROBLEMS_SQL,
    validation.validate_status_feed: validation.STATUS_FEED_REPORT_SQL,
    validation.reconcile_catalog_folder: validation.CATALOG_FOLDER_MATCH_SQL,
    validation.validate_saved_corpus: validation.SAVED_CORPUS_REPORT_SQL,
    validation.unresolved_corpus_entries: validation.UNRESOLVED_ENTRIES_SQL,
    validation.saved_corpus_sync_plan: validation.SYNC_PLAN_SQL,
    vector_search.vector_search_top_k: vector_search.TOP_K_SQL,
    vector_search.hits_with_products: vector_search.HITS_WITH_PRODUCTS_SQL,
    vector_search.similar_images: vector_search.SIMILAR_IMAGES_SQL,
    vector_search.search_in_stock: vector_search.IN_STOCK_HITS_SQL,
    vector_search.search_per_category: vector_search.CATEGORY_HITS_SQL,
    vector_search.search_distinct_products: vector_search.DISTINCT_PRODUCT_HITS_SQL,
    vector_search.search_within_threshold: vector_search.CLOSE_MATCHES_SQL,
    vector_search.diverse_search_results: vector_search.DIVERSE_HITS_SQL,
    lookalikes.lookalike_product_pairs: lookalikes.LOOKALIKE_PAIRS_SQL,
    lookalikes.lookalike_families: lookalikes.LOOKALIKE_FAMILIES_SQL,
    lookalikes.out_of_stock_substitutes: lookalikes.SUBSTITUTES_SQL,
    lookalikes.fill_missing_attributes: lookalikes.ATTRIBUTE_SUGGESTIONS_SQL,
    lookalikes.demand_from_lookalikes: lookalikes.DEMAND_ESTIMATES_SQL,
    evaluation.image_exposure: evaluation.IMAGE_EXPOSURE_SQL,
    learning.product_type_outliers: learning.TYPE_OUTLIERS_SQL,
    stream_standing_queries: STANDING_HITS_SQL,
    stream_catalog_upserts: CURRENT_DESCRIPTIONS_SQL,
    stream_current_stock: CURRENT_STOCK_SQL,
}


@pytest.mark.parametrize(
    "shop", dict.fromkeys([*SHOPS, "lone", "empty"]), indirect=True
)
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, shop, job):
    assert_matches_sql(job(spark, shop.folder), shop, SQL_BY_JOB[job])
