import re
import string
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from shelflens.llm.queries import group_similar_texts
from shelflens.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    region_masks,
    cluster_by_simhash,
)
from shelflens.sources.staging import stage
from tests.llm.graphs import reference_connected_components
from tests.support.checks import assert_dataframe_rows, collect_rows

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def simhash(text: str | None) -> int:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in range(len(fingerprints))
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [simhash(text) for _, text, _ in rows]
    components = reference_connected_components(
        len(rows), find_near_duplicate_pairs(fingerprints, 3)
    )
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], fingerprint, component_id)
        for row, fingerprint, component_id in zip(rows, fingerprints, component_ids)
    ]


def test_group_similar_texts_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_groups(sample_rows)
    ]
    assert_dataframe_rows(
        group_similar_texts(spark, sample_dir),
        "doc_id long, fingerprint string, component_id long",
        expected,
    )


def test_edge_case_rows_match_brute_force(table, either_size):
    rows, docs_df = table
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in collect_rows(
            cluster_by_simhash(docs_df, tile_rows=4)
        )
    ]
    assert Counter(actual) == Counter(expected_groups(rows))


@pytest.mark.parametrize(
    ("n_prints", "n_layouts"),
    [(0, 1), (10**4, 1), (10**6, 4), (10**10, 10), (10**12, 20)],
)
def test_region_masks_bound_bucket_size_and_tolerate_any_three_bit_flips(
    n_prints, n_layouts
):
    masks = np.array(region_masks(n_prints / 8192, 3)).view(np.uint64)
    assert (
        len(masks) == n_layouts
        and n_prints / 2.0 ** np.bitwise_count(masks).min().item() < 3 * 8192
    )
    flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    assert (flips[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.parametrize(
    ("radius", "tile_rows", "planned_for"),
    [
        (3, 1000, None),
        (3, 16, None),
        (0, 16, None),
        (7, 16, None),
        (3, 16, 10**6),
        (3, 16, 10**8),
        (3, 16, 10**10),
    ],
)
def test_tiling_preserves_connectivity_of_chains_and_dense_clusters(
    spark, radius, tile_rows, planned_for
):
    rng = np.random.default_rng(0)
    fingerprints = [0, 7, 2**64 - 1, 2**64 - 8]
    for step in range(600):
        base = [
            fingerprints[-1],
            0x0123456789ABCDEF,
            int(rng.integers(2**64, dtype=np.uint64)),
        ][step % 7 % 3]
        fingerprints.append(
            base
            ^ sum(
                1 << int(bit)
                for bit in rng.choice(64, rng.integers(1, 6), replace=False)
            )
        )
    fingerprints = sorted(set(fingerprints))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    staged_fingerprints = stage(
        spark.createDataFrame(zip(signed_fingerprints), "fingerprint long")
    )
    staged_fingerprints = replace(
        staged_fingerprints, count=planned_for or staged_fingerprints.count
    )
    edges = [
        tuple(map(signed_fingerprints.index, edge))
        for edge in collect_rows(
            link_fingerprints(staged_fingerprints, radius, tile_rows)
        )
    ]
    assert reference_connected_components(
        len(fingerprints), edges
    ) == reference_connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, radius)
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(table):
    rows, docs_df = table
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in expected_groups(rows)
        if doc_id == component_id
    }
    assert Counter(
        (doc_id, simhash(text)) for doc_id, text, *_ in collect_rows(deduplicated_df)
    ) == Counter(representatives)
