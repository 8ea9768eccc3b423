"""Product quantisation (Jégou, Douze and Schmid, 2011): compress a vector to one byte per subvector."""

from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.matrices import (
    to_contiguous,
    from_bytes,
    chunk_slices,
    sum_rows_by_label,
    to_bytes,
    to_matrix,
    normalize_rows,
)
from shelflens.operators.clustering import sample_initial_centroids
from shelflens.operators.nearest import nearest
from shelflens.operators.sums import sum_over_batches
from shelflens.sources.models import load_matrices, save_matrices
from shelflens.sources.staging import Staged

_NUM_CODEWORDS = 256
_TRAINING_ITERATIONS = 5


class ProductQuantizer:
    """A quantizer whose `codebook` holds 256 codewords per subspace. Codeword 0 is zero, to preserve zero vectors."""

    def __init__(self, codebook: np.ndarray):
        self.codebook = codebook.astype(np.float32)

    @classmethod
    def train(cls, vectors: Staged, dim: int, code_bytes: int) -> Self:
        """Run k-means on all subspaces of the normalized vectors at once, with one Spark job per iteration."""
        if dim % code_bytes:
            raise ValueError(
                f"{dim} numbers cannot be cut into {code_bytes} equal slices"
            )
        df = vectors.rows
        initial_centroids = sample_initial_centroids(df, _NUM_CODEWORDS - 1).reshape(
            -1, code_bytes, dim // code_bytes
        )
        quantizer = cls(
            np.pad(
                initial_centroids,
                ((1, _NUM_CODEWORDS - 1 - len(initial_centroids)), (0, 0), (0, 0)),
            ).swapaxes(0, 1)
        )
        for _ in range(_TRAINING_ITERATIONS):
            quantizer = quantizer._improved(df)
        return quantizer

    def code(self, vector_col: str) -> Column:
        """Normalize the vector and encode it as one byte per subspace."""
        codebook = self.codebook

        @F.arrow_udf("binary")
        def compress(vectors: pa.Array) -> pa.Array:
            return to_bytes(
                _nearest_codewords(normalize_rows(to_matrix(vectors)), codebook)
            )

        return compress(vector_col)

    def search(self, queries: DataFrame, compressed: DataFrame, k: int) -> DataFrame:
        """Search (path, `code`) rows, returning an approximate `score`. Codes are only decoded within a tile."""
        codebook = self.codebook

        def decompress(column: pa.ChunkedArray) -> np.ndarray:
            codes = from_bytes(to_contiguous(column), len(codebook))
            return codebook[np.arange(len(codebook)), codes].reshape(len(codes), -1)

        return nearest(
            queries,
            compressed.withColumnRenamed("code", "embedding"),
            k,
            decode=decompress,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_matrices(
            spark, path, codewords=self.codebook.reshape(-1, self.codebook.shape[2])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        (codewords,) = load_matrices(spark, path, "codewords")
        return cls(codewords.reshape(-1, _NUM_CODEWORDS, codewords.shape[1]))

    def _improved(self, df: DataFrame) -> Self:
        codebook = self.codebook
        n_subspaces, _, subspace_dim = codebook.shape

        def compute_sums_and_counts(batch: pa.RecordBatch) -> np.ndarray:
            unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            labels = _nearest_codewords(
                unit_vectors, codebook
            ) + _NUM_CODEWORDS * np.arange(n_subspaces)
            augmented = np.column_stack(
                [unit_vectors.reshape(-1, subspace_dim), np.ones(labels.size)]
            )
            return sum_rows_by_label(
                augmented, labels.ravel(), n_subspaces * _NUM_CODEWORDS
            )

        totals = sum_over_batches(
            df.select("embedding"),
            compute_sums_and_counts,
            (n_subspaces, _NUM_CODEWORDS, subspace_dim + 1),
        )
        sums, counts = totals[..., :-1], totals[..., -1:]
        updated_codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
        updated_codebook[:, 0] = 0
        return ProductQuantizer(updated_codebook)


def _nearest_codewords(unit_vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    subvectors = (
        unit_vectors.astype(np.float32)
        .reshape(len(unit_vectors), len(codebook), -1)
        .swapaxes(0, 1)
    )
    half_squared_norms = (codebook**2).sum(axis=2)[:, None, :] / 2
    codes = np.empty((len(unit_vectors), len(codebook)), np.uint8)
    for rows in chunk_slices(len(unit_vectors), 64):
        codes[rows] = (
            (subvectors[:, rows] @ codebook.swapaxes(1, 2) - half_squared_norms)
            .argmax(axis=2)
            .T
        )
    return codes
