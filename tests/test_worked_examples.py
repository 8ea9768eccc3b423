"""Test jobs against hand-computed results on a small synthetic shop dataset, covering tie-breaking and nulls."""

import pytest

from shelflens.plans import (
    catalog,
    corpus,
    evaluation,
    lookalikes,
    validation,
    vector_search,
)
from shelflens.streaming.products import stream_current_stock
from tests.support.checks import assert_rows_equal, collect_rows
from tests.support.made_up import START_TIME, make_catalog_row, write_shop_tables

# Sorted by path. Cosine similarity is 1.0 among the first three and 0.96 for TWO and THREE. SIX's vector has a NaN.
BACK, ONE, TEN, TWO, THREE, FOUR, ZEROS, SIX = (
    f"all_images/{name}.jpg" for name in "1.back 1 10 2 3 4 5 6".split()
)
VECTORS = {
    BACK: (1, 0),
    ONE: (1, 0),
    TEN: (2, 0),
    TWO: (4, 3),
    THREE: (3, 4),
    FOUR: (0, 1),
    ZEROS: (0, 0),
}
SEVEN = "all_images/7.jpg"
UPPER_CASE = "all_images/8.JPG"
STRAY = "all_images/9.jpg"

CATALOG = [
    make_catalog_row(1, 1, "3.jpg", kind="Boots"),
    make_catalog_row(2, 2, "2.jpg", kind=" TEE ", colour="Red"),
    make_catalog_row(3, 3, "3.jpg", kind="Boots", colour="White"),
    make_catalog_row(4, 4, "4.jpg", colour="  "),
    make_catalog_row(5, 10, "10.jpg", colour="white"),
    make_catalog_row(6, 1, "1.jpg", colour="Red"),
    make_catalog_row(7, None, None),
    make_catalog_row(8, 6, "6.jpg"),
    make_catalog_row(9, 7, "7.jpg"),
    make_catalog_row(10, 8, "8.JPG"),
]
STATUS_ROWS = [
    (1, 1, 2, 4, 0, "out", 1),
    (2, 1, 1, 2, 9, "in", 0),
    (3, 1, None, 100, 9, "in", 0),
    (4, 2, 1, 50, 0, "out", 1),
    (5, 2, 1, 6, 7, "in", 0),
    (5, 2, 1, 6, 7, "in", 0),
    (6, 10, 1, None, 8, "in", 0),
    (7, 3, 1, -3, 1, None, None),
    (8, None, 1, 1, 1, "in", 0),
]


def to_ranked_rows(hits_by_key: dict) -> list[tuple]:
    return [
        (key, rank, *hit)
        for key, hits in hits_by_key.items()
        for rank, hit in enumerate(hits, 1)
    ]


EXPECTED = {
    vector_search.vector_search_top_k: to_ranked_rows(
        {1: [(BACK, 1.0), (ONE, 1.0), (TEN, 1.0)], 2: [(FOUR, 1.0)]}
    ),
    vector_search.search_in_stock: to_ranked_rows(
        {1: [(TEN, 1.0, 8), (TWO, 0.8, 7)], 2: [(TWO, 0.6, 7), (TEN, 0.0, 8)]}
    ),
    vector_search.search_distinct_products: to_ranked_rows(
        {
            1: [(1, BACK, 1.0), (10, TEN, 1.0), (2, TWO, 0.8)],
            2: [(4, FOUR, 1.0), (3, THREE, 0.8), (2, TWO, 0.6)],
        }
    ),
    vector_search.search_within_threshold: [
        (1, BACK, 1.0),
        (1, ONE, 1.0),
        (1, TEN, 1.0),
        (2, FOUR, 1.0),
    ],
    vector_search.diverse_search_results: to_ranked_rows(
        {
            1: [(BACK, 1.0), (TWO, 0.8), (FOUR, 0.0)],
            2: [(FOUR, 1.0), (THREE, 0.8), (BACK, 0.0)],
        }
    ),
    vector_search.similar_images: to_ranked_rows(
        {
            BACK: [(ONE, 1.0), (TEN, 1.0), (TWO, 0.8)],
            ONE: [(BACK, 1.0), (TEN, 1.0), (TWO, 0.8)],
            TEN: [(BACK, 1.0), (ONE, 1.0), (TWO, 0.8)],
            TWO: [(THREE, 0.96), (BACK, 0.8), (ONE, 0.8)],
            THREE: [(TWO, 0.96), (FOUR, 0.8), (BACK, 0.6)],
            FOUR: [(THREE, 0.8), (TWO, 0.6), (BACK, 0.0)],
            ZEROS: [(BACK, 0.0), (ONE, 0.0), (TEN, 0.0)],
        }
    ),
    evaluation.image_exposure: [
        *[(BACK, 1, 1, 1.0), (ONE, 1, 0, 1.0), (TEN, 1, 0, 1.0)],
        *[(FOUR, 1, 1, 1.0), (THREE, 1, 0, 0.8), (TWO, 1, 0, 0.6), (ZEROS, 0, 0, None)],
    ],
    lookalikes.lookalike_product_pairs: [(1, 10, 1.0), (2, 3, 0.96)],
    lookalikes.lookalike_families: [
        (1, 1, 2),
        (10, 1, 2),
        (2, 2, 2),
        (3, 2, 2),
        (4, 4, 1),
    ],
    lookalikes.out_of_stock_substitutes: to_ranked_rows({1: [(10, 1.0), (2, 0.8)]}),
    lookalikes.fill_missing_attributes: [(4, "colour", "white", 2)],
    lookalikes.demand_from_lookalikes: [(4, [3, 2, 1], 2.0), (10, [1, 2, 3], 2.0)],
    catalog.weekly_status_lists: [
        (1, 3, [1, 2, None], [2, 4, 100], [9, 0, 9], ["in", "out", "in"], [0, 1, 0]),
        (2, 3, [1, 1, 1], [50, 6, 6], [0, 7, 7], ["out", "in", "in"], [1, 0, 0]),
        (3, 1, [1], [-3], [1], [None], [None]),
        (10, 1, [1], [None], [8], ["in"], [0]),
    ],
    catalog.merge_status_corrections: [
        (1, 1, 2, 2, 9, "in", 0, 1),
        (1, 2, 1, 4, 0, "out", 1, 1),
        (2, 1, 5, 6, 7, "in", 0, 2),
        (3, 1, 7, -3, 1, None, None, 1),
        (10, 1, 6, None, 8, "in", 0, 1),
    ],
    stream_current_stock: [
        (1, 2, 1, 4, 0, "out", 1),
        (2, 1, 5, 6, 7, "in", 0),
        (3, 1, 7, -3, 1, None, None),
        (10, 1, 6, None, 8, "in", 0),
    ],
    corpus.build_image_paths: [(THREE,), (THREE,), (ONE,), (SIX,), (SEVEN,)],
    corpus.assign_corpus_ids: [(0, THREE, 1), (1, ONE, 6), (2, SIX, 8), (3, SEVEN, 9)],
    validation.validate_status_feed: [
        (1, True, 3, 0, 2, 0, 1),
        (2, True, 3, 1, 1, 1, 0),
        (3, True, 1, 0, 1, 0, 1),
        (10, True, 1, 0, 1, 0, 1),
        (None, False, 1, 0, 1, 0, 0),
    ],
    validation.reconcile_catalog_folder: [
        *((path, "matched", 1, 1) for path in (ONE, SIX, SEVEN)),
        *((path, "no_file", 1, 1) for path in (TWO, FOUR, TEN)),
        (THREE, "repeated", 2, 2),
        (UPPER_CASE, "not_listed", 1, 1),
        (STRAY, "no_catalog_row", 0, 0),
        (None, "no_image_name", 1, 0),
    ],
    validation.saved_corpus_sync_plan: [
        *((path, "drop", 1) for path in (BACK, TEN, FOUR, ZEROS)),
        *[
            (TWO, "drop", 2),
            (ONE, "keep", 1),
            (THREE, "keep", 1),
            (SIX, "redo", 1),
            (SEVEN, "embed", 0),
        ],
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def pad_vector(x: float, y: float) -> list[float]:
        return [x, y] + [0.0] * 126

    vectors = [*VECTORS.items(), (TWO, VECTORS[TWO]), (SIX, (float("nan"), 1))]
    return write_shop_tables(
        tmp_path_factory.mktemp("worked"),
        product_catalog=CATALOG,
        product_status=[(*status_row, START_TIME) for status_row in STATUS_ROWS],
        image_files=[
            (path, START_TIME, b"")
            for path in (ONE, THREE, SIX, SEVEN, UPPER_CASE, STRAY)
        ],
        image_vectors=[
            (path, pad_vector(*vector)) for path, vector in reversed(vectors)
        ],
        query_vectors=[
            (1, None, pad_vector(1, 0)),
            (2, 1, pad_vector(0, 5)),
            (3, 2, None),
        ],
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, folder, job):
    assert_rows_equal(collect_rows(job(spark, folder)), EXPECTED[job])
