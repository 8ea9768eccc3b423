from collections import Counter

import numpy as np
import pytest

from shelflens.functions.matrices import normalize_rows
from shelflens.llm.embedding_dedup import tune_beam_width, cluster_by_embedding
from shelflens.llm.hnsw import HnswGraph
from shelflens.llm.queries import group_similar_embeddings
from tests.llm.conftest import with_conflicting_columns
from tests.llm.graphs import reference_connected_components
from tests.support.checks import assert_dataframe_rows, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_SCHEMA = "vec_id long, n_links long, component_id long, kept boolean"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    vec_ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = [
        vec_ids[list(component)].min()
        for component in reference_connected_components(
            len(rows), np.argwhere(adjacency)
        )
    ]
    return [
        (vec_id, links.sum() - 1, component_id, vec_id == component_id)
        for vec_id, links, component_id in zip(vec_ids, adjacency, component_ids)
    ]


def generate_test_vectors() -> list[tuple]:
    """Generate singletons, pairs on both sides of the threshold, a chain, exact duplicates and a dense cluster (1/3 of rows)."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(700, 64))
    perturbed = base[:200] + np.linspace(0.1, 0.3, 200)[:, None] * rng.normal(
        size=(200, 64)
    )
    angles = 0.15 * np.arange(20)[:, None]
    chain = np.cos(angles) * base[300] + np.sin(angles) * base[301]
    dense_cluster = base[302] + 0.135 * rng.normal(size=(500, 64))
    vectors = np.vstack(
        [base, 3 * perturbed, chain, dense_cluster, base[:40], dense_cluster[:10]]
    )
    rows = [(vector, 0) for vector in vectors] + [
        (vector, 1) for vector in vectors[::5]
    ]
    return [
        (int(vec_id), vector.tolist(), label)
        for vec_id, (vector, label) in zip(rng.permutation(len(rows)), rows)
    ]


@pytest.mark.parametrize("shard_rows", [16_384, 400])
def test_synthetic_duplicate_clusters_match_brute_force(spark, shard_rows):
    rows = generate_test_vectors()
    actual = sorted(
        collect_rows(
            cluster_by_embedding(
                spark.createDataFrame(rows, VECTOR_SCHEMA), shard_rows=shard_rows
            ),
            RESULT_SCHEMA,
        )
    )
    actual = np.array(actual)
    expected = np.array(sorted(brute_force_dedup(rows)))
    assert (actual[:, 1] <= expected[:, 1]).all() and actual[
        :, 1
    ].sum() >= 0.99 * expected[:, 1].sum()
    assert (actual[:, [0, 2, 3]] == expected[:, [0, 2, 3]]).all()


def test_group_similar_embeddings_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        collect_rows(spark.read.parquet(f"{sample_dir}/embeddings.parquet"))
    )
    assert Counter(
        collect_rows(group_similar_embeddings(spark, sample_dir), RESULT_SCHEMA)
    ) == Counter(expected)


def test_invalid_and_unmatched_vectors_have_no_links(spark, either_size):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0], 0),
        (23, [1.0, 0.0], 1),
        (24, [-1.0, 0.0], 0),
        (25, [2.0], 0),
        (None, [0.0, 1.0], 0),
    ]
    duplicate_rows = [
        (31, [1e300, 0.0], 0),
        (30, [1e-310, 0.0], 0),
        (None, [1.0, 0.1], 0),
        *[(32, [1.0, 0.0], 0)] * 2,
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (vec_id, 4, 30, vec_id == 30) for vec_id, *_ in duplicate_rows
    ]
    assert_dataframe_rows(
        cluster_by_embedding(
            with_conflicting_columns(
                spark.createDataFrame(rows + duplicate_rows, VECTOR_SCHEMA)
            )
        ),
        RESULT_SCHEMA,
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_dataframe_rows(
        cluster_by_embedding(spark.createDataFrame([], VECTOR_SCHEMA)),
        RESULT_SCHEMA,
        [],
    )


def test_tuning_widens_beam_to_restore_recall_on_low_quality_graph():
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(3000, 64)))
    queries = normalize_rows(vectors[:500] + 0.015 * rng.normal(size=(500, 64)))
    default_graph = HnswGraph.build(vectors)
    sparse_graph = HnswGraph.build(vectors, degree=4, beam=8)
    beam_widths = [
        tune_beam_width(graph, queries, 0.98, 0.99)
        for graph in (default_graph, sparse_graph)
    ]
    assert (
        len(default_graph.layers) == 3
        and beam_widths[0] <= 64
        and beam_widths[0] < beam_widths[1]
    )
    for graph, beam_width in zip((default_graph, sparse_graph), beam_widths):
        assert sum(
            (rows == nodes).sum()
            for rows, nodes in graph.within(queries, 0.02, beam_width)
        ) >= 0.97 * len(queries)
