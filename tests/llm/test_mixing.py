import heapq
import re
from collections import Counter

import pytest

from shelflens.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    compute_shard_quotas,
)
from shelflens.llm.queries import mix_sources
from tests.llm.conftest import documents, prose
from tests.support.checks import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    settings,
)


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def reference_mixing_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)}
    targets = {}
    while weights:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if words_per_weight * weights[name] > 2 * sizes[name]
        ]
        targets |= {
            name: min(words_per_weight * weights.pop(name), 2 * sizes[name])
            for name in capped_sources or list(weights)
        }
    return targets


def assert_valid_plan(plan: list, rows: list[tuple]) -> None:
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    for source, target in reference_mixing_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= 1.5 * MixConfig().block_words
        )
        assert sum(row.taken != row.copies * row.size for row in source_rows) <= 2


def test_mix_sources_meets_every_source_target(spark, sample_dir, sample_rows):
    assert_valid_plan(mix_sources(spark, sample_dir).collect(), sample_rows)


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark, table):
    rows, docs_df = table
    plan = plan_mix(docs_df).collect()
    assert_valid_plan(plan, rows)
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert sorted(map(repr, plan_mix(docs_df.repartition(5)).collect())) == sorted(
            map(repr, plan)
        )


def test_shard_quotas_match_sequential_block_allocation(spark):
    targets = [700.0, 700.0, 3100.5, 12.0, 0.0, 233.0, 100.0, 300.0]
    config = MixConfig(block_words=10, shards=7)
    n_blocks = round(sum(targets) / 10)
    expected = Counter()
    heap = sorted((-target, source, 0) for source, target in enumerate(targets))
    for block in range(n_blocks):
        _, source, n_allocated = heapq.heappop(heap)
        heapq.heappush(
            heap, (-targets[source] / (2 * n_allocated + 3), source, n_allocated + 1)
        )
        expected[
            next(shard for shard in range(7) if block < n_blocks * (shard + 1) // 7),
            source,
        ] += 1
    quotas_df = compute_shard_quotas(
        spark.createDataFrame(enumerate(targets), "source_no int, target double"),
        config,
    )
    assert (
        Counter({(row.shard, row.source_no): row.blocks for row in quotas_df.collect()})
        == expected
    )


def test_named_weights_produce_balanced_shards_with_seed_dependent_samples(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, prose(doc_id, 50), ["a", None, "unwanted"][doc_id % 3])
            for doc_id in range(60)
        ],
    )
    samples = []
    for seed in (0, 1):
        config = MixConfig(
            {"a": 3, None: 1},
            budget=0.2,
            max_repeats=1,
            block_words=10,
            shards=3,
            seed=seed,
        )
        segments = [
            (row, segment)
            for row in plan_mix(docs_df, config).collect()
            for segment in row.pieces
        ]
        words = [
            (row, segment.shard, segment.first_word + offset)
            for row, segment in segments
            for offset in range(segment.words)
        ]
        word_counts = Counter((row.source, shard) for row, shard, _ in words)
        assert word_counts == {
            (source, shard): size
            for source, size in [("a", 150), (None, 50)]
            for shard in range(3)
        }
        samples.append({(row.doc_id, word) for row, _, word in words})
    assert len(samples[0]) == len(samples[1]) == 600 and samples[0] != samples[1]


def test_mix_documents_replicates_rows_according_to_plan(table, either_size):
    _, docs_df = table
    mixed_df = mix_documents(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [
        (row.doc_id, row.source, row.size)
        for row in plan_mix(docs_df).collect()
        for _ in range(row.copies)
    ]
    assert_rows_equal(
        [
            (doc_id, source, count_words(text))
            for doc_id, text, _, source, *_ in collect_rows(mixed_df)
        ],
        expected,
    )


@pytest.mark.parametrize(
    "recipe", [MixConfig(), MixConfig(budget=0.4, max_repeats=3.5, seed=7)]
)
def test_mixes_distinct_documents_without_shuffle(spark, sample_rows, recipe):
    docs_df = documents(spark, sample_rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix_documents(docs_df, recipe)
        assert "partitioning" not in get_executed_plan(mixed_df)
    expected = Counter(
        {row.doc_id: row.copies for row in plan_mix(docs_df, recipe).collect()}
    )
    assert Counter(doc_id for doc_id, *_ in collect_rows(mixed_df)) == expected


def test_duplicate_rows_spanning_sampling_boundary_get_correct_total_copies(spark):
    docs_df = documents(spark, [(1, prose(1, 32))] * 40)
    assert collect_rows(mix_documents(docs_df)) == collect_rows(docs_df)[:1] * 60


def test_mix_config_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig(weights=(1, -1))
