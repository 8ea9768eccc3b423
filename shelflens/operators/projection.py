"""Single-pass principal component analysis (PCA) of unit vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.matrices import to_lists, to_matrix, normalize_rows
from shelflens.operators.sums import sum_over_batches
from shelflens.sources.models import load_matrices, save_matrices


@dataclass(frozen=True)
class Projection:
    """A PCA model: the `mean` of the unit vectors and their orthonormal principal components (`directions`)."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, dim: int, n_components: int) -> Self:
        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.column_stack(
                [normalize_rows(to_matrix(batch["embedding"])), np.ones(batch.num_rows)]
            )
            return augmented.T @ augmented

        totals = sum_over_batches(
            vectors.select("embedding"), compute_moments, (dim + 1, dim + 1)
        )
        moments = totals / max(1, totals[-1, -1])
        mean = moments[-1, :-1]
        _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
        return cls(mean, np.ascontiguousarray(eigenvectors.T[::-1][:n_components]))

    def apply(self, vector_col: str) -> Column:
        """Return a struct of the projected coordinates (`reduced`) and squared reconstruction error (`residual`)."""
        mean, directions = self.mean, self.directions

        @F.arrow_udf("struct<reduced: array<double>, residual: double>")
        def project(vectors: pa.Array) -> pa.Array:
            centred = normalize_rows(to_matrix(vectors)) - mean
            # Unlike matmul, einsum gives identical results for identical rows regardless of their position in a batch.
            reduced = np.einsum("ij,kj->ik", centred, directions)
            residual = np.maximum(
                0, (centred**2).sum(axis=1) - (reduced**2).sum(axis=1)
            )
            return pa.StructArray.from_arrays(
                [to_lists(reduced), residual], ["reduced", "residual"]
            )

        return project(vector_col)

    def save(self, spark: SparkSession, path: str) -> None:
        save_matrices(spark, path, mean=self.mean[None], directions=self.directions)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        mean, directions = load_matrices(spark, path, "mean", "directions")
        return cls(mean[0], directions)
