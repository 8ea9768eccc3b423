"""Test how search compute cost, memory usage and shuffle volume scale with table size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelflens.functions import scoring
from shelflens.functions.matrices import to_lists, to_matrix
from shelflens.functions.scoring import (
    UnitVectors,
    top_k_pairs,
    bidirectional_top_k_pairs,
)
from shelflens.operators.approximate import SavedCellIndex
from shelflens.operators.cells import Cells
from shelflens.operators.graph import _build_layer_links
from shelflens.operators.nearest import _TopKSearch, nearest, knn_self_join
from shelflens.operators.tiles import BlockPair, compare_tiles
from shelflens.sources.staging import stage
from tests.support.checks import (
    assert_dataframe_rows,
    get_executed_plan,
    collect_rows,
    settings,
)
from tests.support.plain import Space

SMALL_TILES_CONF = {
    "spark.shelflens.broadcastBytes": "0",
    "spark.shelflens.tileRows": "100",
}


def make_embeddings_df(spark, key, vectors):
    return spark.createDataFrame(
        pa.table(
            {key: np.arange(len(vectors)), "embedding": to_lists(np.float32(vectors))}
        )
    )


@pytest.fixture
def tiled(spark, monkeypatch):
    """Capture the DataFrames that are shuffled into tiles, one per comparison."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_group_by = df_class.groupBy

    def group_by_spy(df, *columns):
        if any(
            isinstance(column, str) and column.endswith("tile") for column in columns
        ):
            captured_dfs.append(df)
        return original_group_by(df, *columns)

    monkeypatch.setattr(df_class, "groupBy", group_by_spy)
    with settings(spark, SMALL_TILES_CONF):
        yield captured_dfs


def test_sketches_prune_most_dot_products_without_losing_hits(monkeypatch):
    rng = np.random.default_rng(0)
    scored_counts = []
    original_offer = scoring._TopKAccumulator.offer
    sides = [
        UnitVectors(np.float32(rng.normal(size=(6000, 64)) * 0.93 ** np.arange(64)))
        for _ in range(2)
    ]
    expected = [
        top_k_pairs(*pair, np.full(6000, 3), np.arange(6000))
        for pair in (sides, sides[::-1])
    ]
    monkeypatch.setattr(
        scoring._TopKAccumulator,
        "offer",
        lambda *args: scored_counts.append(args[1].size) or original_offer(*args),
    )
    assert np.array_equal(bidirectional_top_k_pairs(*sides, 3), expected)
    assert sum(scored_counts) / 2 < 0.4 * 6000**2


def test_self_join_replication_scales_with_cores_not_row_count(spark, tiled):
    vectors = np.float32(np.random.default_rng(0).integers(-1, 2, (1500, 32)))
    vectors[::50], vectors[1::200] = vectors[7], 0
    hits_df = knn_self_join(make_embeddings_df(spark, "id", vectors), 3, "id", "other")
    exact_index = Space(dict(enumerate(vectors)))
    assert_dataframe_rows(
        hits_df,
        None,
        [
            (key, *hit)
            for key, vector in enumerate(vectors)
            for hit in exact_index.ranking(vector, 3, key)
        ],
    )
    assert tiled[-1].count() <= 8 * len(vectors)


def test_task_does_not_load_entire_corpus_block_into_memory(spark):
    def measure_memory(_queries, entries, _group):
        yield pa.table({"rows": [len(entries)], "bytes": [pa.total_allocated_bytes()]})

    queries_df = spark.range(1).selectExpr(
        "array(1.0D) AS embedding", "array(0) AS groups"
    )
    corpus_df = spark.range(400_000).selectExpr(
        "binary(lpad(id, 256, '0')) AS embedding", "array(0) AS groups"
    )
    with settings(spark, SMALL_TILES_CONF | {"spark.shelflens.tileRows": "400000"}):
        row_counts, allocated_bytes = zip(
            *collect_rows(
                compare_tiles(
                    queries_df, corpus_df, measure_memory, "rows long, bytes long"
                ).rows
            )
        )
    assert sum(row_counts) == 400_000 and max(allocated_bytes) < 400_000 * 256 / 2


def test_task_keeps_top_k_hits_per_query_across_corpus_chunks():
    rng = np.random.default_rng(0)
    queries, corpus = (
        np.float32(rng.integers(-2, 3, (count, 4))) for count in (30, 2000)
    )
    query_table = pa.table(
        {"id": np.arange(30), "_k": np.full(30, 16), "embedding": to_lists(queries)}
    )
    corpus_table = pa.table(
        {"path": np.arange(2000), "embedding": to_lists(corpus)}
    ).take(rng.permutation(3000) % 2000)
    block_pairs = (
        BlockPair(np.arange(30), query_table, corpus_table.slice(start, 100), None)
        for start in range(0, 3000, 100)
    )
    hits = pa.concat_tables(
        _TopKSearch(["id"], "path", 16, "path", None, None, to_matrix)._search_block(
            query_table, block_pairs
        )
    )
    exact_index = Space(dict(enumerate(corpus)))
    expected = [
        (query_id, *hit)
        for query_id, vector in enumerate(queries)
        for hit in exact_index.ranking(vector, 16)
    ]
    assert (
        list(zip(*hits.select(["id", "rank", "path", "score"]).to_pydict().values()))
        == expected
    )


def test_query_replication_does_not_grow_with_corpus_size(spark, tiled):
    rng, replica_counts = np.random.default_rng(0), []
    for size in (1024, 8192):
        queries, corpus = (
            np.float32(rng.normal(size=(count, 8))) for count in (20, size)
        )
        queries_df = make_embeddings_df(spark, "query_id", queries).withColumn(
            "cell", F.expr("sequence(0L, 127L)")
        )
        hits_df = nearest(
            queries_df,
            make_embeddings_df(spark, "path", corpus).withColumn(
                "cell", F.expr("path % 128")
            ),
            within="cell",
        )
        exact_index = Space(dict(enumerate(corpus)))
        expected = [
            (query_id, *hit)
            for query_id, vector in enumerate(queries)
            for hit in exact_index.ranking(vector, 3)
        ]
        assert_dataframe_rows(
            hits_df.select("query_id", "rank", "path", "score"), None, expected
        )
        replica_counts.append(tiled[-1].filter("is_query").count())
    assert replica_counts[1] <= replica_counts[0]


def test_nodes_are_shuffled_once_when_joined_to_much_smaller_layer(spark, tiled):
    nodes_df = make_embeddings_df(
        spark, "path", np.random.default_rng(0).normal(size=(8000, 16))
    )
    links_df = _build_layer_links(
        nodes_df.withColumn("layer", F.lit(0)),
        stage(nodes_df.filter("path < 500")),
        8,
        0.9,
    )
    assert tiled[-1].filter(
        "is_query"
    ).count() == 8000 and "_same_search" not in get_executed_plan(links_df)
    assert links_df.count() == 9 * 8000 - 500


def test_index_update_does_not_shuffle_unchanged_vectors(spark, tmp_path):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    vectors = np.float32(np.random.default_rng(0).normal(size=(3000, 128)))
    index = SavedCellIndex(spark, str(tmp_path)).build(
        make_embeddings_df(spark, "path", vectors[:2990])
    )
    vectors[7] *= -1
    updated_df = stage(
        make_embeddings_df(spark, "path", vectors).filter("path > 0")
    ).rows
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bytes_before = get_shuffle_write_bytes()
        index.update(updated_df)
        assert 0 < get_shuffle_write_bytes() - bytes_before < vectors.nbytes / 4
    saved_entries = index.load().entries.toArrow().sort_by("path")
    assert np.array_equal(to_matrix(saved_entries["embedding"]), vectors[1:])


def test_cosine_matrix_size_does_not_grow_with_cell_count(spark):
    rng = np.random.default_rng(0)
    vectors_df = make_embeddings_df(spark, "id", rng.normal(size=(10_000, 4))).coalesce(
        1
    )

    def get_max_matrix_size(n_cells):
        cells = Cells(spark, rng.normal(size=(n_cells, 4)))
        matrix_size = cells.from_cosines(
            "long", lambda cosines, *_: pa.array(np.full(len(cosines), cosines.size))
        )
        return vectors_df.select(F.max(matrix_size)).first()[0]

    assert get_max_matrix_size(512) <= get_max_matrix_size(64)
