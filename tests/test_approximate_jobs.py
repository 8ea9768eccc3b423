from collections import defaultdict

import numpy as np
import pytest

from shelflens.plans import approximate, lookalikes, request_search
from shelflens.sources.saved import SavedTable
from shelflens.sources.storage import get_current_release
from tests.support.checks import (
    LARGE_SCALE_CONF,
    assert_dataframe_rows,
    assert_rows_equal,
    collect_rows,
    settings,
)
from tests.support.plain import Space, score

HITS_SCHEMA = "query_id bigint, rank int, path string, score double"


def get_exact_and_approximate_hits(rows, queries, corpus, k, others=False):
    """Yield (vector, exact hits, approximate hits) per query, asserting the latter are complete, unique and sorted."""
    hits_by_query = defaultdict(list)
    for query_id, *hit in sorted(rows):
        hits_by_query[query_id].append(hit)
    assert hits_by_query.keys() <= queries.keys()
    for query_id, vector in queries.items():
        exact_hits, approx_hits = (
            corpus.ranking(vector, k, without=query_id if others else None),
            hits_by_query[query_id],
        )
        assert [rank for rank, _, _ in approx_hits] == [
            rank for rank, _, _ in exact_hits
        ]
        assert approx_hits == sorted(approx_hits, key=lambda hit: (-hit[2], hit[1]))
        assert len({path for _, path, _ in approx_hits} - {query_id}) == len(
            approx_hits
        )
        yield vector, exact_hits, approx_hits


def assert_mostly_exact(rows, queries, corpus, k, others=False):
    true_positives = 0
    for vector, exact_hits, approx_hits in get_exact_and_approximate_hits(
        rows, queries, corpus, k, others
    ):
        for _, path, hit_score in approx_hits:
            assert hit_score == score(vector, corpus.vectors[path])
            true_positives += hit_score >= exact_hits[-1][2]
    assert true_positives >= 0.9 * len(rows)


def test_approx_vector_search_has_exact_scores_and_high_recall(spark, shop):
    rows = collect_rows(
        approximate.approx_vector_search(spark, shop.folder), HITS_SCHEMA
    )
    assert_mostly_exact(rows, shop.queries, shop.saved, 3)


def test_approx_request_search_has_high_recall(spark, shop):
    rows = collect_rows(
        request_search.approx_request_search(spark, shop.folder),
        HITS_SCHEMA.replace("query", "request"),
    )
    assert_mostly_exact(
        rows,
        {request.request_id: request.vector for request in shop.valid_requests},
        shop.corpus,
        3,
    )


def test_approx_similar_images_has_high_recall(spark, shop):
    result_df = approximate.approx_similar_images(spark, shop.folder)
    rows = collect_rows(
        result_df, "path string, rank int, similar_path string, score double"
    )
    assert_mostly_exact(rows, shop.saved.vectors, shop.saved, 10, others=True)


@pytest.mark.parametrize(
    "job",
    [
        approximate.approx_vector_search,
        approximate.compressed_vector_search,
        approximate.navigable_graph_index,
    ],
)
def test_approx_results_are_independent_of_plan_and_partitioning(spark, open_shop, job):
    data_dir = open_shop("sf0.01").folder
    baseline_rows = collect_rows(job(spark, data_dir))
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(
        spark, LARGE_SCALE_CONF | no_coalesce_conf | {"spark.shelflens.tileRows": "400"}
    ):
        assert_dataframe_rows(job(spark, data_dir), None, baseline_rows)


def test_updated_index_contains_only_paths_with_files(spark, shop):
    expected_index = Space(
        {
            path: vector
            for path, vector in shop.saved.vectors.items()
            if path in shop.files
        }
    )
    assert_mostly_exact(
        collect_rows(approximate.approx_index_update(spark, shop.folder), HITS_SCHEMA),
        shop.queries,
        expected_index,
        3,
    )


def test_index_update_is_idempotent(spark, awkward, tmp_path):
    baseline_rows = collect_rows(
        approximate.approx_index_update(spark, awkward.folder, out_dir=str(tmp_path))
    )
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert_dataframe_rows(
        approximate.approx_index_update(spark, awkward.folder, out_dir=str(tmp_path)),
        HITS_SCHEMA,
        baseline_rows,
    )
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes


def test_recall_report_covers_both_effort_levels(spark, shop):
    schema = "query_id bigint, effort string, exact_paths array<string>, found_paths array<string>, recall double"
    rows = collect_rows(approximate.approx_recall_report(spark, shop.folder), schema)
    queries = shop.queries if shop.saved.names else {}
    assert_rows_equal(
        [row[:2] for row in rows],
        [(query_id, effort) for query_id in queries for effort in ("low", "high")],
    )

    for query_id, _, exact_paths, found_paths, recall in rows:
        exact_hits = shop.saved.ranking(queries[query_id], 3)
        scores = {
            path: score(queries[query_id], shop.saved.vectors[path])
            for path in found_paths
        }
        assert exact_paths == [path for _, path, _ in exact_hits]
        assert found_paths == sorted(scores, key=lambda path: (-scores[path], path))
        assert recall == sum(
            hit_score >= exact_hits[-1][2] for hit_score in scores.values()
        ) / len(exact_hits)
    for effort, min_recall in {"low": 0.5, "high": 0.95}.items():
        assert sum(row[4] for row in rows if row[1] == effort) >= min_recall * len(
            queries
        )


def test_recall_report_handles_corpus_large_enough_for_pruning(spark, awkward):
    with settings(spark, LARGE_SCALE_CONF | {"spark.shelflens.tileRows": "24"}):
        report_df = approximate.approx_recall_report(spark, awkward.folder).filter(
            "effort = 'high'"
        )
        rankings = {
            query_id: awkward.saved.ranking(vector, 3)
            for query_id, vector in awkward.queries.items()
        }
        expected = [
            (query_id, [path for _, path, _ in hits])
            for query_id, hits in rankings.items()
        ]
        assert_dataframe_rows(
            report_df.select("query_id", "exact_paths"), None, expected
        )


def test_approx_pairs_have_no_false_positives_and_high_recall(spark, shop):
    result_df = lookalikes.approx_lookalike_pairs(spark, shop.folder)
    approx_pairs = collect_rows(
        result_df, "product_a bigint, product_b bigint, score double"
    )
    exact_pairs = {
        tuple(row.values())
        for row in shop.sql(lookalikes.LOOKALIKE_PAIRS_SQL).to_pylist()
    }
    assert (
        len(approx_pairs) == len(set(approx_pairs)) and set(approx_pairs) <= exact_pairs
    )
    assert len(approx_pairs) >= 0.95 * len(exact_pairs)


def test_32_byte_codes_approximate_cosine_similarity(spark, shop, tmp_path):
    result_df = approximate.compressed_vector_search(
        spark, shop.folder, out_dir=str(tmp_path)
    )
    rows = collect_rows(
        result_df, "query_id bigint, rank int, path string, estimate double"
    )
    errors, losses = [], []
    for vector, exact_hits, approx_hits in get_exact_and_approximate_hits(
        rows, shop.queries, shop.saved, 3
    ):
        for (_, _, best_score), (_, path, estimate) in zip(exact_hits, approx_hits):
            true_score = score(vector, shop.saved.vectors[path])
            errors.append(abs(estimate - true_score))
            losses.append(best_score - true_score)
    assert np.sum(errors) <= 0.05 * len(rows) and np.sum(losses) <= 0.03 * len(rows)

    release_dir = get_current_release(spark, f"{tmp_path}/compressed_corpus")
    stored_codes = collect_rows(
        SavedTable(spark, f"{release_dir}/codes").read(), "path string, code binary"
    )
    assert_rows_equal(
        [(path, len(code)) for path, code in stored_codes],
        [(path, 32) for path in shop.saved.names],
    )
