"""Check that operators return exact results and balance load when one hot key has a third of the rows."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelflens.operators import skew
from shelflens.operators.catalog import build_paged_records, merge_paged_records
from shelflens.operators.components import connected_components
from shelflens.operators.numbering import add_row_numbers
from shelflens.operators.skew import (
    skew_aware_join,
    prefilter_by_keys,
    skew_aware_semi_join,
)
from shelflens.operators.status import collect_status_lists, build_status_pages
from shelflens.operators.tiles import GROUPS, compare_tiles, compare_blocks
from shelflens.sources.staging import stage
from shelflens.sources.tables import ShopData
from tests.support.checks import (
    LARGE_SCALE_CONF,
    assert_dataframe_rows,
    get_executed_plan,
    collect_rows,
    settings,
)

# Disable AQE so tests can inspect the partition sizes that each operator produces.
LARGE_SCALE_NO_AQE_CONF = LARGE_SCALE_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_aware_join_distributes_hot_key_and_preserves_rows(spark, hot_key):
    skewed_df = spark.range(3000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    with settings(spark, LARGE_SCALE_NO_AQE_CONF):
        joined_df = skew_aware_join(skewed_df, {"key": lookup_df})
        assert_dataframe_rows(
            joined_df, None, collect_rows(skewed_df.join(lookup_df, "key", "left"))
        )
        assert (
            max(
                size
                for _, size in collect_rows(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 400
        )


def test_prefilter_pushes_down_small_key_set(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/table")
    staged_keys = stage(spark.createDataFrame([(5,), (None,), (5,), (9,)], "id long"))
    filtered_df = prefilter_by_keys(
        spark.read.parquet(f"{tmp_path}/table"), "id", staged_keys
    )
    assert "PushedFilters: [In(id" in get_executed_plan(filtered_df)
    assert_dataframe_rows(filtered_df, None, [(5,), (9,)])


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(skew, "_SIEVE_WORDS", 64)
    df = spark.range(10_000).selectExpr("string(id) AS key")
    with settings(spark, LARGE_SCALE_CONF):
        staged_keys = stage(df.filter("key % 20 = 0"))
        candidates = set(collect_rows(prefilter_by_keys(df, "key", staged_keys)))
        assert (
            set(collect_rows(staged_keys.rows)) < candidates and len(candidates) < 2000
        )
        assert_dataframe_rows(
            skew_aware_semi_join(df, "key", staged_keys),
            None,
            collect_rows(staged_keys.rows),
        )


@pytest.mark.parametrize("partitions", ["4", "200"])
def test_skewed_product_is_aggregated_in_pages_and_merged_in_order(spark, partitions):
    value_exprs = [
        "int(id) AS week_no",
        "1 AS units_sold",
        "int(NULL) AS units_onhand",
        "'x' AS status",
        "0 AS oos",
    ]
    key_exprs = [
        "id * id * id * 100000 AS report_no",
        "IF(id % 3 = 0, -1, id % 90 + 90) AS product_id",
    ]
    status_df = spark.range(-50, 550).selectExpr(*key_exprs, *value_exprs)
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": partitions}
    ):
        status_lists_df = collect_status_lists(status_df).join(
            spark.range(-1, 200).toDF("product_id"), "product_id"
        )
        expected_df = status_df.groupBy("product_id").agg(
            F.sort_array(F.collect_list("week_no"))
        )
        assert_dataframe_rows(
            status_lists_df.select("product_id", "week_no"),
            None,
            collect_rows(expected_df),
        )
        page_sizes = [
            len(page.week_no)
            for page in build_status_pages(status_df).several.collect()
        ]
        assert (
            sum(page_sizes) == 200 and max(page_sizes) <= 10 and len(page_sizes) <= 25
        )


def test_paged_record_size_is_bounded_with_duplicate_reports(spark, awkward):
    shop = ShopData(spark, awkward.folder)
    with settings(spark, LARGE_SCALE_CONF):
        records_df = build_paged_records(shop.catalog, shop.status)
        assert records_df.agg(F.max(F.size("week_no"))).first()[0] <= 10
        assert_dataframe_rows(
            merge_paged_records(records_df).select("product_id", "image", "week_no"),
            None,
            [
                (key, row.image, record["Week"])
                for key, row in awkward.current.items()
                if (record := awkward.record(row))
            ],
        )


def collect_tile_sizes(queries, corpus):
    def measure_tile(tile_queries, tile_entries, _group):
        yield pa.table({"queries": [len(tile_queries)], "corpus": [len(tile_entries)]})

    return collect_rows(
        compare_tiles(queries, corpus, measure_tile, "queries long, corpus long").rows
    )


def test_small_query_set_uses_few_tiles_for_interleaved_corpus_groups(spark):
    df = spark.range(5000).selectExpr(
        "array(1.0F) AS embedding", f"array(id % 100) AS {GROUPS}"
    )
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.shelflens.broadcastBytes": "10000"}
    ):
        tile_sizes = collect_tile_sizes(df.distinct(), stage(df))
    assert (
        sum(n_queries * n_entries for n_queries, n_entries in tile_sizes) == 5000
        and len(tile_sizes) < 250
    )


def test_skewed_group_is_tiled_and_each_pair_is_compared_once(spark):
    df = spark.range(900).selectExpr(
        "array(1.0F) AS embedding", f"array(IF(id % 3 = 0, -1, id DIV 30)) AS {GROUPS}"
    )
    with settings(spark, LARGE_SCALE_CONF):
        tile_sizes = collect_tile_sizes(df, df)
    assert (
        sum(n_queries * n_entries for n_queries, n_entries in tile_sizes)
        == 300**2 + 30 * 20**2
    )
    assert max(map(max, tile_sizes)) < 2 * 48


def test_multi_group_query_is_shuffled_once_per_bucket_of_groups(spark):
    corpus_df = spark.range(192).selectExpr(
        "array(1.0F) AS embedding", f"array(id DIV 2) AS {GROUPS}"
    )
    queries_df = spark.range(80).selectExpr(
        "array(1.0F) AS embedding", f"sequence(id, id + 15) AS {GROUPS}"
    )

    def measure_block(block, tiles):
        yield pa.table(
            {
                "sent": [len(block)],
                "pairs": [sum(len(tile.queries) * len(tile.entries) for tile in tiles)],
            }
        )

    with settings(spark, LARGE_SCALE_CONF):
        n_shuffled, n_pairs = map(
            sum,
            zip(
                *collect_rows(
                    compare_blocks(
                        queries_df, corpus_df, measure_block, "sent long, pairs long"
                    ).rows
                )
            ),
        )
    assert n_pairs == 80 * 16 * 2 and n_shuffled <= 2 * 80


def test_full_tile_is_passed_to_kernel_in_batches(spark):
    df = spark.range(60_000).selectExpr(
        "array(1.0F) AS embedding", f"array(0) AS {GROUPS}"
    )
    with settings(spark, {"spark.shelflens.broadcastBytes": "0"}):
        tile_sizes = collect_tile_sizes(df.limit(10), df)
    assert (
        sum(n_queries * n_entries for n_queries, n_entries in tile_sizes) == 600_000
        and max(map(max, tile_sizes)) <= 16_384
    )


def test_large_partition_is_compared_with_broadcast_side_in_batches(spark):
    df = spark.range(60_000, numPartitions=1).selectExpr("array(1.0F) AS embedding")
    tile_sizes = collect_tile_sizes(df.limit(10), df)
    assert (
        sum(n_queries * n_entries for n_queries, n_entries in tile_sizes) == 600_000
        and max(map(max, tile_sizes)) <= 16_384
    )


def test_narrow_rows_are_replicated_to_fewer_tiles(spark):
    df = spark.range(768).selectExpr("array(1.0F) AS embedding")
    with settings(spark, LARGE_SCALE_CONF):
        block_sizes_df = compare_blocks(
            df, df, lambda block, _: [pa.table({"sent": [len(block)]})], "sent long"
        ).rows
        assert sum(count for (count,) in collect_rows(block_sizes_df)) == 4 * 768


def test_disjoint_groups_produce_no_tiles(spark):
    input_dfs = [
        spark.range(60).selectExpr(
            "array(1.0F) AS embedding", f"array({n}) AS {GROUPS}"
        )
        for n in (1, 2)
    ]
    with settings(spark, LARGE_SCALE_CONF):
        assert collect_tile_sizes(*input_dfs) == []
        assert (
            collect_tile_sizes(
                *(df.withColumn(GROUPS, F.slice(GROUPS, 1, 0)) for df in input_dfs)
            )
            == []
        )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, LARGE_SCALE_NO_AQE_CONF):
        numbered_df = add_row_numbers(
            spark.range(500).selectExpr("-id * id AS key"), "key", "number"
        )
        assert "SinglePartition" not in get_executed_plan(numbered_df)
        assert_dataframe_rows(
            numbered_df, None, enumerate(sorted(-n * n for n in range(500)))
        )


def test_connected_components_handles_long_chain_and_large_star(spark, either_size):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (5000, 5001),
        (5001, 5000),
        (7, 7),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_dataframe_rows(
        stats_df, None, [(0, 199, 200), (1000, 1099, 100), (5000, 5001, 2)]
    )
