"""Similarity joins: find all vector pairs scoring at or above a threshold without a full cross join.

Two unit vectors that score at least t are at most d = sqrt(2 - 2t) apart. If their home cells differ, the
boundary between those cells separates them, so one of the two lies within d/2 of it. Each vector is therefore
replicated to the cells whose boundary is within d/2 and compared with the vectors assigned to them. No pair
is missed. A pair found in both cells is emitted only by the cell nearer to the pair's midpoint.
"""

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.functions.matrices import chunk_slices, to_matrix
from shelflens.functions.scoring import SCORE_STEP, UnitVectors, Pairs, pairs_above
from shelflens.functions.vectors import is_zero
from shelflens.operators.cells import Cells
from shelflens.operators.components import union_components
from shelflens.operators.tiles import GROUPS, Kernel, compare_tiles, packed
from shelflens.sources.staging import Staged, stage

# Each group is a cell. Tasks hold the build side (home cell only) in memory and stream the replicated probe side.
_AT_HOME = "array(home)"
_VISITING = "near"
_AT_HOME_AND_VISITING = "array_prepend(near, home)"


def find_matches_above(
    queries: DataFrame,
    corpus: DataFrame,
    threshold: float,
    query_key: str = "query_id",
    corpus_key: str = "path",
) -> DataFrame:
    """Return `query_key`, `corpus_key` and score for each query and distinct corpus row scoring at least `threshold`."""
    query_vectors, entries, centroids_bc = (
        stage(_drop_zero_vectors(queries, query_key)),
        _drop_zero_vectors(corpus, corpus_key),
        None,
    )
    radius = _search_radius(threshold)
    if not query_vectors.fits_broadcast:
        entries = stage(entries)
        if not entries.fits_broadcast:
            cells = Cells.train_in_order(entries)
            query_vectors, entries = (
                stage(_assign_nearby_cells(side, cells, radius))
                for side in (query_vectors, entries)
            )
            centroids_bc = cells.shared

    def match_tile(
        left: pa.Table, right: pa.Table, cell: int | None
    ) -> Iterator[pa.Table]:
        for left_idx, right_idx, score in _deduplicated_tile_pairs(
            left, right, cell, centroids_bc, threshold
        ):
            yield pa.table(
                {
                    query_key: left["key"].take(left_idx),
                    corpus_key: right["key"].take(right_idx),
                    "score": score,
                }
            )

    schema = StructType([queries.schema[query_key], corpus.schema[corpus_key]]).add(
        "score", "double"
    )
    if centroids_bc is None:
        return compare_tiles(query_vectors, entries, match_tile, schema).rows

    def join_by_cell(
        probe_side: Staged, groups_expr: str, build_side: Staged, kernel: Kernel
    ) -> DataFrame:
        by_home_cell = build_side.transform(lambda df: _with_groups(df, _AT_HOME))
        return compare_tiles(
            probe_side.transform(lambda df: _with_groups(df, groups_expr)),
            by_home_cell,
            kernel,
            schema,
        ).rows

    reverse_matches = join_by_cell(
        entries,
        _VISITING,
        query_vectors,
        lambda right, left, cell: match_tile(left, right, cell),
    )
    return join_by_cell(
        query_vectors, _AT_HOME_AND_VISITING, entries, match_tile
    ).union(reverse_matches)


def find_similar_pairs(
    items: DataFrame, key: str, threshold: float, radius_scale: float = 1.0
) -> DataFrame:
    """Return each pair of items scoring at least `threshold` once, as the lower key `a`, the higher key `b` and score.

    A `radius_scale` below 1 shrinks the search radius to that fraction of the exact one. A pair is then
    missed if it crosses a cell boundary almost perpendicularly, which is rare in high dimensions.
    """
    left, right, centroids_bc = _prepare_self_join(
        stage(_drop_zero_vectors(items, key)),
        radius_scale * _search_radius(threshold),
        radius_scale < 1,
    )

    def find_tile_pairs(
        left: pa.Table, right: pa.Table, cell: int | None
    ) -> Iterator[pa.Table]:
        keys = pa.concat_arrays([*left["key"].chunks, *right["key"].chunks])
        key_ranks = np.unique(keys.to_numpy(zero_copy_only=False), return_inverse=True)[
            1
        ]
        is_replica = (
            np.zeros(len(left), bool)
            if cell is None
            else left["home"].to_numpy() != cell
        )
        for left_idx, right_idx, score in _deduplicated_tile_pairs(
            left, right, cell, centroids_bc, threshold
        ):
            right_idx = right_idx + len(left)
            # Drop the mirrored pairs and self-matches produced by items that share a home cell.
            ascending = key_ranks[left_idx] < key_ranks[right_idx]
            keep = ascending | is_replica[left_idx]
            low = np.where(ascending, left_idx, right_idx)[keep]
            high = np.where(ascending, right_idx, left_idx)[keep]
            yield pa.table(
                {"a": keys.take(low), "b": keys.take(high), "score": score[keep]}
            )

    return compare_tiles(
        left, right, find_tile_pairs, _edge_schema(items, key).add("score", "double")
    ).rows


def find_spanning_edges(items: DataFrame, key: str, threshold: float) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs scoring at least `threshold`.

    Each tile reduces its pairs to one edge per linked item, so large clusters of near-duplicates produce few rows.
    """
    left, right, _ = _prepare_self_join(
        stage(_drop_zero_vectors(items, key)),
        _search_radius(threshold),
        always_cells=False,
    )

    def find_tile_edges(
        left: pa.Table, right: pa.Table, _cell: Any
    ) -> Iterator[pa.Table]:
        keys = pa.concat_arrays([*left["key"].chunks, *right["key"].chunks])
        _, first_idx, node_ids = np.unique(
            keys.to_numpy(zero_copy_only=False), return_index=True, return_inverse=True
        )
        labels = np.arange(len(first_idx))
        for left_idx, right_idx, _ in pairs_above(
            _to_unit_vectors(left), _to_unit_vectors(right), threshold
        ):
            labels = union_components(
                labels, node_ids[left_idx], node_ids[right_idx + len(left)]
            )
        non_roots = np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.table(
            {
                "a": keys.take(first_idx[labels[non_roots]]),
                "b": keys.take(first_idx[non_roots]),
            }
        )

    return compare_tiles(left, right, find_tile_edges, _edge_schema(items, key)).rows


def _search_radius(threshold: float) -> float:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    return math.sqrt(2 - 2 * (threshold - SCORE_STEP)) / 2


def _drop_zero_vectors(df: DataFrame, key: str) -> DataFrame:
    """Drop zero vectors, which score 0 against everything and so never meet a threshold."""
    return df.filter(~is_zero("embedding")).select(F.col(key).alias("key"), "embedding")


def _assign_nearby_cells(vectors: Staged, cells: Cells, radius: float) -> DataFrame:
    return packed(vectors.rows.withColumn("cells", cells.around(radius))).select(
        "key", "embedding", "cells.*"
    )


def _with_groups(df: DataFrame, groups_expr: str) -> DataFrame:
    return df.withColumn(GROUPS, F.expr(groups_expr)).drop("near")


def _prepare_self_join(
    items: Staged, radius: float, always_cells: bool
) -> tuple[DataFrame, DataFrame | Staged, Broadcast | None]:
    """Return both sides of a self-join of `items`, plus the broadcast centroids if it is partitioned by cell."""
    if items.fits_broadcast and not always_cells:
        return items.rows, items, None
    cells = Cells.train_in_order(items)
    assigned = stage(_assign_nearby_cells(items, cells, radius)).rows
    return (
        _with_groups(assigned, _AT_HOME_AND_VISITING),
        _with_groups(assigned, _AT_HOME),
        cells.shared,
    )


def _edge_schema(items: DataFrame, key: str) -> StructType:
    key_type = items.schema[key].dataType
    return StructType().add("a", key_type).add("b", key_type)


def _to_unit_vectors(table: pa.Table) -> UnitVectors:
    return UnitVectors(to_matrix(table["embedding"]))


def _deduplicated_tile_pairs(
    left: pa.Table,
    right: pa.Table,
    cell: int | None,
    centroids_bc: Broadcast | None,
    threshold: float,
) -> Iterator[Pairs]:
    """Yield a tile's pairs scoring at least `threshold`, excluding those emitted by the pair's other cell."""
    queries = _to_unit_vectors(left)
    corpus = _to_unit_vectors(right)
    for left_idx, right_idx, score in pairs_above(queries, corpus, threshold):
        keep = np.ones(len(left_idx), bool)
        if cell is not None:
            low, high = np.sort(
                [
                    left["home"].to_numpy()[left_idx],
                    right["home"].to_numpy()[right_idx],
                ],
                axis=0,
            )
            cross_cell_pairs = np.flatnonzero(low != high)
            for idx in (
                cross_cell_pairs[chunk] for chunk in chunk_slices(len(cross_cell_pairs))
            ):
                midpoints = queries.exact(left_idx[idx]) + corpus.exact(right_idx[idx])
                score_diff = (
                    midpoints
                    * (centroids_bc.value[low[idx]] - centroids_bc.value[high[idx]])
                ).sum(axis=1)
                keep[idx] = np.where(score_diff >= 0, low[idx], high[idx]) == cell
        yield left_idx[keep], right_idx[keep], score[keep]
