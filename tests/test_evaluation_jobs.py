from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np

from shelflens.plans import evaluation
from tests.support.checks import assert_dataframe_rows, assert_rows_equal, collect_rows
from tests.support.plain import (
    Space,
    b64,
    normalize_text,
    parse_product_id,
    route,
    score,
)


def test_images_retrieve_themselves_unless_duplicated_or_too_small(spark, shop):
    def expected_row(path):
        text = b64(shop.files[path])
        request = route(text)
        hits = [
            hit
            for _, hit, _ in shop.corpus.ranking(
                shop.encode(request.picture or text), 3
            )
        ]
        return (
            path,
            request.route,
            hits[0],
            hits.index(path) + 1 if path in hits else None,
        )

    assert_dataframe_rows(
        evaluation.check_self_retrieval(spark, shop.folder),
        "path string, route string, best_path string, own_rank int",
        map(expected_row, shop.corpus.names),
    )


def iter_titled_images(shop, rows):
    for row in rows:
        if (
            row.product_title is not None
            and (path := f"all_images/{row.image}") in shop.corpus.vectors
        ):
            yield row, path, shop.encode(row.product_title)


def test_each_title_is_scored_against_its_product_image(spark, shop):
    assert_dataframe_rows(
        evaluation.score_title_image_similarity(spark, shop.folder),
        "row_no bigint, product_id bigint, path string, score double",
        [
            (
                row.row_no,
                row.product_id,
                path,
                score(title_vector, shop.corpus.vectors[path]),
            )
            for row, path, title_vector in iter_titled_images(shop, shop.catalog)
        ],
    )


def test_title_retrieval_uses_untruncated_rank_of_product_image(spark, shop):
    ranks_by_type = defaultdict(list)
    for row, path, title_vector in iter_titled_images(shop, shop.current.values()):
        ranks_by_type[normalize_text(row.product_type)] += [
            rank for rank, hit, _ in shop.corpus.ranking(title_vector) if hit == path
        ]
    assert_dataframe_rows(
        evaluation.evaluate_title_retrieval(spark, shop.folder),
        "product_type string, n_products bigint, n_top1 bigint, n_top3 bigint, mrr double",
        [
            (
                product_type,
                len(ranks),
                ranks.count(1),
                sum(rank <= 3 for rank in ranks),
                float(np.mean(1 / np.array(ranks))),
            )
            for product_type, ranks in ranks_by_type.items()
        ],
    )


def test_computes_neighbour_overlap_between_embedding_spaces(spark, shop):
    paths = shop.corpus.vectors.keys() & shop.saved.vectors.keys()
    indexes = [
        Space({path: index.vectors[path] for path in paths})
        for index in (shop.corpus, shop.saved)
    ]

    def expected_overlap(path):
        corpus_hits, saved_hits = (
            [hit for _, hit, _ in index.ranking(index.vectors[path], 10, without=path)]
            for index in indexes
        )
        return (
            path,
            len(corpus_hits),
            len(set(corpus_hits) & set(saved_hits)),
            bool(corpus_hits) and corpus_hits[0] == saved_hits[0],
        )

    assert_dataframe_rows(
        evaluation.encoder_neighbour_overlap(spark, shop.folder),
        "path string, n_neighbours int, n_shared int, same_best boolean",
        map(expected_overlap, paths),
    )


def test_out_of_stock_hit_rate_uses_reports_as_of_request_time(spark, shop):
    counts_by_day = defaultdict(Counter)
    for request in shop.valid_requests:
        for rank, path, _ in shop.corpus.ranking(request.vector, 3):
            prior_reports = [
                row
                for row in shop.reports.get(parse_product_id(path), [])
                if row.reported_at <= request.received_at
            ]
            prior_reports.sort(
                key=lambda row: (row.week_no is not None, row.week_no, row.report_no)
            )
            oos = prior_reports[-1].oos if prior_reports else None
            flags = {
                "requests": rank == 1,
                "hits": True,
                "out": oos == 1,
                "unknown": oos not in (0, 1),
            }
            counts_by_day[request.received_at.date()].update(
                name for name, applies in flags.items() if applies
            )
    assert_dataframe_rows(
        evaluation.out_of_stock_hit_rate(spark, shop.folder),
        "day date, n_requests bigint, n_hits bigint, n_out bigint, n_unknown bigint",
        [
            (day, n["requests"], n["hits"], n["out"], n["unknown"])
            for day, n in counts_by_day.items()
        ],
    )


def test_best_score_quantiles_are_within_rank_tolerance(spark, shop):
    scores_by_route = defaultdict(list)
    for request in shop.valid_requests:
        for _, _, value in shop.corpus.ranking(request.vector, 1):
            scores_by_route[request.route].append(value)
    result = evaluation.best_score_quantiles(spark, shop.folder)
    rows = collect_rows(
        result, "route string, percentile int, n_requests bigint, score double"
    )

    expected = [
        (name, percentile, len(scores_by_route[name]))
        for name in scores_by_route
        for percentile in (1, 5, 25, 50, 75, 95)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    for name, percentile, n, value in rows:
        scores = sorted(scores_by_route[name])
        position = n * percentile / 100
        assert value in scores
        assert (
            bisect_left(scores, value) - n / 1000
            <= position
            <= bisect_right(scores, value) + 1 + n / 1000
        )
