import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelflens.llm import sharding
from shelflens.llm.queries import shard_by_bytes
from shelflens.llm.sharding import assign_shards, text_size, write_shards
from tests.llm.conftest import documents
from tests.support.checks import assert_dataframe_rows, assert_rows_equal, collect_rows


def assert_valid_shards(
    assignments: list[tuple[int, int, int]], n_shards: int, slack: float = 0.02
) -> None:
    """Assert that (shard, slot, size) rows form balanced shards with contiguous slots."""
    sizes = [size for *_, size in assignments]
    assert all(0 <= shard < n_shards for shard, *_ in assignments)
    for shard in range(n_shards):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert sorted(slot for _, slot, _ in shard_rows) == list(range(len(shard_rows)))
        mean_size = sum(sizes) / n_shards
        assert abs(
            sum(size for *_, size in shard_rows) - mean_size
        ) <= slack * mean_size + max(sizes, default=0)


def test_shard_by_bytes_balances_shard_sizes(spark, sample_dir, sample_rows):
    result_df = shard_by_bytes(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text, _ in sample_rows
    ]
    rows = collect_rows(
        result_df,
        "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    )
    assert_rows_equal([row[:4] for row in rows], expected)
    assert_valid_shards(
        [(shard, slot, size) for _, size, _, _, shard, slot, _ in rows], 16
    )


def test_assigns_slot_to_every_edge_case_row(table):
    _, docs_df = table
    sharded_df = assign_shards(docs_df, text_size(), F.xxhash64("text"), shards=3)
    assert_dataframe_rows(sharded_df.drop("shard", "slot"), None, collect_rows(docs_df))
    assert_valid_shards(
        collect_rows(sharded_df.select("shard", "slot", text_size())), 3
    )


def test_splits_only_skewed_group_regardless_of_partitioning(spark):
    def collect_assignments(n_partitions: int) -> list[tuple]:
        records_df = spark.range(30_000, numPartitions=n_partitions).toDF("doc_id")
        records_df = records_df.withColumn(
            "group", F.expr("if(doc_id % 3 = 0, 0, xxhash64(doc_id DIV 3))")
        )
        records_df = records_df.withColumn(
            "size", F.expr("1 + pmod(hash(doc_id), 100)")
        )
        return sorted(
            collect_rows(
                assign_shards(
                    records_df, F.col("size"), F.col("group"), 8, ranges_per_shard=64
                )
            )
        )

    rows = collect_assignments(1)
    assert rows == collect_assignments(7)
    assert_valid_shards(
        [(shard, slot, size) for _, _, size, shard, slot in rows], 8, slack=2 / 64
    )
    shards_per_group = Counter(group for group, _ in {(row[1], row[3]) for row in rows})
    assert shards_per_group.pop(0) >= 3 and set(shards_per_group.values()) == {1}
    assert sorted(rows, key=lambda row: row[3:]) == sorted(
        rows, key=lambda row: (row[1], row[0])
    )


def test_balances_identical_rows_across_shards(spark):
    sharded_df = assign_shards(
        documents(spark, [(1, "same")] * 400), text_size(), F.lit(None), shards=4
    )
    assert_valid_shards(
        collect_rows(sharded_df.select("shard", "slot", text_size())), 4, slack=0.05
    )


def test_splits_oversized_ranges_caused_by_sparse_sampling(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 1)
    sharded_df = assign_shards(
        spark.range(20_000).toDF("doc_id"),
        F.lit(1),
        F.col("doc_id"),
        50,
        ranges_per_shard=4,
    )
    assert (
        np.bincount([row.shard for row in sharded_df.collect()]).max()
        <= 400 * (1 + 2 / 4) + 1
    )


def test_writes_one_partition_directory_per_shard(spark, sample_rows, tmp_path):
    write_shards(documents(spark, sample_rows), str(tmp_path / "out"), shards=4)
    assert len(list(tmp_path.glob("out/shard=*"))) == 4
    assert_dataframe_rows(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text", "source"),
        None,
        sample_rows,
    )
