"""Search space pruning for exact search over tightly clustered vectors.

Each corpus cell has a bounding cone around its centroid. No vector in the cone can be closer to an outside query
than the cone's boundary. Given a lower bound on relevant scores, e.g. from an initial search of its own cell, a query
can therefore skip every cone whose best possible score is lower. No row that reaches the lower bound is lost.

Cones are fitted on a sample so that rare outliers do not widen them. The few rows outside their cell's cone form
an extra outlier group, which every query searches. When vectors are poorly clustered, cones overlap and little
is pruned. This is detected on a sample of queries, and the search falls back to the full tile grid.
"""

import logging
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.functions.matrices import (
    index_within_run,
    factorize_rows,
    to_matrix,
    true_column_indices,
    normalize_rows,
)
from shelflens.functions.scoring import (
    SCORE_STEP,
    UnitVectors,
    bidirectional_top_k_pairs,
)
from shelflens.operators.cells import Cells, choose_cell_count
from shelflens.operators.tiles import GROUPS, map_blocks, packed
from shelflens.settings import TILE_ROWS
from shelflens.sources.staging import ROW_ID, Staged, stage

# Query column holding the minimum score a corpus row needs to be relevant to the query.
SCORE_LOWER_BOUND = "_floor"

# Takes (queries, corpus) and adds SCORE_LOWER_BOUND to the queries, searching the corpus if needed.
LowerBoundEstimator = Callable[[Staged, Staged], DataFrame]

_MIN_TILES = 4
_ROWS_PER_CONE = 512
_SAMPLE_QUERY_COUNT = 256
_ROWS_PER_CENTRE, _ROWS_AROUND = 128, 8192


def prune_search_space(
    queries: Staged, corpus: Staged, with_lower_bound: LowerBoundEstimator
) -> tuple[DataFrame | Staged, Staged]:
    """Add comparison groups to both sides, or return them unchanged if pruning would not halve the cost."""
    tile_rows = TILE_ROWS.get(queries.numbered.sparkSession)
    if (
        queries.fits_broadcast
        or corpus.fits_broadcast
        or queries.count * corpus.count < _MIN_TILES * tile_rows**2
    ):
        return queries, corpus

    cones = _Cones(corpus)
    sample_queries = stage(
        queries.numbered.orderBy(F.xxhash64(ROW_ID))
        .limit(_SAMPLE_QUERY_COUNT)
        .drop(ROW_ID)
    )
    # Sending a query to a cell costs about as much as comparing it with a sixteenth of a tile.
    cost_ratio = (
        cones.work_per_query(
            with_lower_bound(sample_queries, corpus), visit_cost=tile_rows / 16
        )
        / corpus.count
    )
    logging.getLogger(__name__).info(
        "pruning would leave %.1f%% of the work", 100 * cost_ratio
    )
    if cost_ratio > 0.5:
        return queries, corpus

    grouped_corpus = stage(
        packed(corpus.rows.withColumn(GROUPS, F.array(cones.own_group())))
    )
    grouped_queries = stage(
        packed(
            queries.rows.withColumn(
                GROUPS, cones.cells.probes(0, cones.sizes, tile_rows // 64)
            )
        )
    )
    return (
        with_lower_bound(grouped_queries, grouped_corpus).withColumn(
            GROUPS, cones.groups_in_reach()
        ),
        grouped_corpus,
    )


def with_knn_lower_bounds(items: Staged, k: int) -> Staged:
    """Sort `items` to colocate similar vectors, and add each row's k-th best score in its block as SCORE_LOWER_BOUND.

    The sort order comes from cells trained on a sample. Any order gives valid bounds; a good one makes them tighter.
    """

    def add_lower_bounds(block: pa.Table) -> pa.Table:
        matrix = to_matrix(block["embedding"])
        vector_ids = factorize_rows(matrix)
        distinct_vectors = UnitVectors(
            matrix, np.unique(vector_ids, return_index=True)[1]
        )
        ((row_idx, _, scores),) = bidirectional_top_k_pairs(
            distinct_vectors, distinct_vectors, k
        )
        lower_bounds = np.full(len(distinct_vectors), -1.0)
        is_kth = index_within_run(row_idx) == k - 1
        lower_bounds[row_idx[is_kth]] = scores[is_kth]
        return block.append_column(
            SCORE_LOWER_BOUND, pa.array(lower_bounds[vector_ids])
        )

    n_cells = choose_cell_count(items.count)
    sample = items.rows.select("embedding").sample(
        min(1.0, n_cells * _ROWS_PER_CENTRE / items.count), seed=0
    )
    assigned = items.numbered.withColumn(
        "_cell", Cells.train_in_order(stage(sample), n_cells).home()
    )
    sorted_df = packed(assigned).orderBy("_cell", ROW_ID).drop("_cell", ROW_ID)
    block_rows = min(_ROWS_AROUND, TILE_ROWS.get(sorted_df.sparkSession))
    return stage(
        map_blocks(
            sorted_df,
            block_rows,
            add_lower_bounds,
            StructType(list(sorted_df.schema)).add(SCORE_LOWER_BOUND, "double"),
        )
    )


class _Cones:
    """Bounding cones of the cells, with estimated row counts (`sizes`) and minimum member-centroid cosines (`rims`)."""

    def __init__(self, corpus: Staged):
        n_cells = choose_cell_count(corpus.count)
        fraction = min(1.0, n_cells * _ROWS_PER_CONE / corpus.count)
        sample = stage(corpus.rows.select("embedding").sample(fraction, seed=0))
        self.cells = Cells.train_in_order(sample, n_cells)
        centroid_cosine = self.cells.from_cosines(
            "float", lambda cosines, *_: pa.array(cosines.max(axis=1))
        )
        assigned = sample.rows.select(
            self.cells.home().alias("cell"), centroid_cosine.alias("cosine")
        )
        min_cosine_expr = F.expr("coalesce(min(cosine) FILTER (WHERE cosine > 0), 1)")
        cell_stats = (
            assigned.groupBy("cell").agg(F.count("*"), min_cosine_expr).toArrow()
        )
        cell_ids, counts, min_cosines = (
            column.to_numpy() for column in cell_stats.columns
        )

        self.sizes, self.rims = np.zeros(max(1, len(self.cells.centres))), np.ones(
            max(1, len(self.cells.centres))
        )
        self.sizes[cell_ids], self.rims[cell_ids] = (
            counts * corpus.count / counts.sum(),
            min_cosines,
        )

    def own_group(self) -> Column:
        """Assign a corpus row to its cell if it is inside the cone, else to the outlier group (last cell ID + 1)."""
        min_cosines = self.rims

        def assign_group(
            cosines: np.ndarray, _centroids: np.ndarray, margin: float
        ) -> pa.Array:
            nearest_cell = cosines.argmax(axis=1)
            return pa.array(
                np.where(
                    cosines.max(axis=1) >= min_cosines[nearest_cell] - margin,
                    nearest_cell,
                    len(min_cosines),
                ),
                pa.int32(),
            )

        return self.cells.from_cosines("int", assign_group)

    def groups_in_reach(self) -> Column:
        """Return the outlier group and every cell that may contain a row reaching the query's score lower bound."""
        min_cosines = self.rims

        def select_groups(
            cosines: np.ndarray,
            _centroids: np.ndarray,
            margin: float,
            lower_bounds: np.ndarray,
        ) -> pa.Array:
            return true_column_indices(
                np.pad(
                    _can_reach_lower_bound(cosines, min_cosines, lower_bounds, margin),
                    ((0, 0), (0, 1)),
                    constant_values=True,
                )
            )

        return self.cells.from_cosines("array<int>", select_groups, SCORE_LOWER_BOUND)

    def work_per_query(self, sample_queries: DataFrame, visit_cost: float) -> float:
        """Estimate the mean cost per query, in comparisons, from a small sample of queries."""
        if not len(self.cells.centres):
            return np.inf
        query_table = sample_queries.select("embedding", SCORE_LOWER_BOUND).toArrow()
        cosines = (
            normalize_rows(to_matrix(query_table["embedding"])) @ self.cells.centres.T
        )
        return (
            _can_reach_lower_bound(
                cosines, self.rims, query_table[SCORE_LOWER_BOUND].to_numpy(), 0
            )
            @ (self.sizes + visit_cost)
        ).mean()


def _can_reach_lower_bound(
    cosines: np.ndarray,
    min_cosines: np.ndarray,
    lower_bounds: np.ndarray,
    margin: float,
) -> np.ndarray:
    """Check whether each cone can reach each query's lower bound, allowing an error of `margin` in every cosine."""
    centroid_angles = np.arccos(np.clip(cosines + np.float64(margin), -1, 1))
    cone_angles = np.arccos(np.clip(min_cosines - 2 * margin, -1, 1))
    search_angles = np.arccos(np.clip(lower_bounds - SCORE_STEP, -1, 1))
    return centroid_angles <= cone_angles + search_angles[:, None]
