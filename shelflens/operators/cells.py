"""Partition the vector space into Voronoi cells, so that vectors are only compared with those in nearby cells."""

import math
from collections.abc import Callable
from statistics import NormalDist
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.matrices import chunk_slices, to_matrix, true_column_indices
from shelflens.functions.scoring import UnitVectors
from shelflens.operators.clustering import update_centroids, sample_initial_centroids
from shelflens.sources.staging import Staged

# The centroid count grows with the square root of the corpus size. At 128 dimensions, this covers 2 trillion vectors.
_MAX_CENTROID_BYTES = 256 * 2**20
# Real embeddings spread about twice as far towards other centroids as an isotropic distribution would.
_SCATTER = 2.2
_TRAINING_PASSES = 3
# Cell selection holds several arrays of this size in memory at once.
_SCORE_BATCH_SIZE = 2**19


class Cells:
    """Cells defined by unit-length centroids. A vector's home cell is that of its nearest centroid by cosine.

    The assignment methods return Column expressions over an `embedding` column.
    """

    def __init__(self, spark: SparkSession, centres: np.ndarray):
        self.centres = centres.astype(np.float32)
        if self.centres.nbytes > _MAX_CENTROID_BYTES:
            raise ValueError(
                f"{len(centres)} centres are too many to broadcast; index the corpus in parts"
            )
        self.shared = spark.sparkContext.broadcast(self.centres)

    @classmethod
    def train(cls, vectors: Staged, n_cells: int | None = None) -> Self:
        """Train up to `n_cells` centroids on all `vectors`. The default is derived from the number of vectors."""
        centres = sample_initial_centroids(
            vectors.rows, n_cells or choose_cell_count(vectors.count)
        ).astype(np.float32)
        for _ in range(_TRAINING_PASSES if len(centres) > 1 else 0):
            centres = update_centroids(vectors.rows, centres)
        return cls(vectors.rows.sparkSession, centres)

    @classmethod
    def train_in_order(cls, vectors: Staged, n_cells: int | None = None) -> Self:
        """Like `train`, but assign cell IDs in spatial order so that shuffles co-locate neighbouring cells."""
        cells = cls.train(vectors, n_cells)
        return (
            cls(vectors.rows.sparkSession, cells.centres[cells.order_in_space()])
            if len(cells.centres)
            else cells
        )

    def order_in_space(self) -> np.ndarray:
        """Return the cell IDs in locality-preserving order, using recursive bisection along the principal axis."""
        stack = [np.arange(max(1, len(self.centres)))]
        order = []
        while stack:
            cell_ids = stack.pop()
            if len(cell_ids) <= 2:
                order.extend(cell_ids)
                continue
            offsets = self.centres[cell_ids] - self.centres[cell_ids].mean(axis=0)
            projections = offsets @ np.linalg.svd(offsets, full_matrices=False).Vh[0]
            split_idx = np.clip(np.count_nonzero(projections < 0), 1, len(cell_ids) - 1)
            stack += np.split(
                cell_ids[np.argsort(projections, kind="stable")], [split_idx]
            )
        return np.array(order)

    def home(self) -> Column:
        """Return the ID of the vector's home cell."""
        return self.from_cosines(
            "int", lambda cosines, *_: pa.array(cosines.argmax(axis=1), pa.int32())
        )

    def around(self, radius: float) -> Column:
        """Return a struct of the vector's `home` cell and the `near` cells, whose boundary with it is within `radius`."""

        def select_nearby_cells(
            cosines: np.ndarray, centres: np.ndarray, margin: float
        ) -> pa.Array:
            home_cells = cosines.argmax(axis=1).astype(np.int32)
            nearby_mask = _borders_within(radius, cosines, centres, margin)
            nearby_mask[np.arange(len(home_cells)), home_cells] = False
            return pa.StructArray.from_arrays(
                [home_cells, true_column_indices(nearby_mask)], ["home", "near"]
            )

        return self.from_cosines(
            "struct<home: int, near: array<int>>", select_nearby_cells
        )

    def probes(self, recall: float, cell_sizes: np.ndarray, least_rows: int) -> Column:
        """Return the cells to probe for roughly the target `recall`, adding more to cover at least `least_rows` rows.

        Cells are selected independently for each vector. Its neighbours are assumed to be normally distributed around
        it, with a spread of about its distance to its centroid. Every cell whose boundary is within the `recall`
        quantile of that distribution is probed.
        """
        scaled_z_score = _SCATTER * NormalDist().inv_cdf(
            min(max(recall, 0.5), 1 - 1e-12)
        )

        def select_probe_cells(
            cosines: np.ndarray, centres: np.ndarray, margin: float
        ) -> pa.Array:
            radius = scaled_z_score * np.sqrt(
                (2 + 2 * margin - 2 * cosines.max(axis=1, keepdims=True))
                / centres.shape[1]
            )
            # A zero vector scores the same against everything, so it can probe any cells.
            probe_mask = _borders_within(
                radius, cosines, centres, margin
            ) & cosines.any(axis=1, keepdims=True)
            for row in np.flatnonzero(probe_mask @ cell_sizes < least_rows):
                order = np.argsort(-cosines[row], kind="stable")
                probe_mask[
                    row,
                    order[
                        : np.searchsorted(cell_sizes[order].cumsum(), least_rows) + 1
                    ],
                ] = True
            return true_column_indices(probe_mask & (cell_sizes > 0))

        return self.from_cosines("array<int>", select_probe_cells)

    def from_cosines(
        self, result_type: str, selector: Callable[..., pa.Array], *columns: str
    ) -> Column:
        """Apply `selector` in a UDF to the cosines with all centroids, the centroids, the error margin and `columns`."""
        centres_bc = self.shared

        @F.arrow_udf(result_type)
        def select_cells(vectors: pa.Array, *extra_cols: pa.Array) -> pa.Array:
            unit_vectors = UnitVectors(to_matrix(vectors))
            results = []
            centres = _centroids_or_default(
                centres_bc.value, unit_vectors.rough.shape[1]
            )
            for chunk in chunk_slices(
                len(unit_vectors), max(1, _SCORE_BATCH_SIZE // len(centres))
            ):
                values = (column[chunk].to_numpy() for column in extra_cols)
                results.append(
                    selector(
                        unit_vectors.rough[chunk] @ centres.T,
                        centres,
                        unit_vectors.margin,
                        *values,
                    )
                )
            return pa.concat_arrays(results)

        return select_cells("embedding", *columns)


def choose_cell_count(n_vectors: int) -> int:
    """Choose a low cell count, since shuffling a vector to a cell costs as much as thousands of comparisons."""
    return math.isqrt(n_vectors) // 3 + 1


def _borders_within(
    radius: float | np.ndarray, cosines: np.ndarray, centres: np.ndarray, margin: float
) -> np.ndarray:
    """Return a mask of each vector's home cell and the cells whose boundary with it is within `radius` of the vector."""
    centroid_distances = np.sqrt(
        2 + 4 * margin - 2 * centres[cosines.argmax(axis=1)] @ centres.T
    )
    return (
        cosines.max(axis=1, keepdims=True) - cosines
        <= radius * centroid_distances + 2 * margin
    )


def _centroids_or_default(centres: np.ndarray, n_dims: int) -> np.ndarray:
    """Return the centroids, falling back to a single cell if there were no non-zero vectors to train on."""
    return centres if len(centres) else np.eye(1, n_dims, dtype=np.float32)
