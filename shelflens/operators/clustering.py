"""Spherical k-means. Each iteration is one Spark job that broadcasts the centroids and collects per-cluster sums."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.matrices import (
    chunk_slices,
    sum_rows_by_label,
    to_matrix,
    normalize_rows,
)
from shelflens.functions.vectors import is_zero
from shelflens.operators.sums import sum_over_batches

_SCORE_BATCH_SIZE = 2**22


def assign_nearest_centroid(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the index of the centroid with the highest cosine similarity for each row."""
    labels = np.zeros(len(unit_vectors), np.int32)
    unit_vectors = unit_vectors.astype(centroids.dtype, copy=False)
    for chunk in chunk_slices(
        len(unit_vectors), max(1, _SCORE_BATCH_SIZE // len(centroids))
    ):
        labels[chunk] = (unit_vectors[chunk] @ centroids.T).argmax(axis=1)
    return labels


def sample_initial_centroids(df: DataFrame, n_clusters: int) -> np.ndarray:
    """Sample up to `n_clusters` distinct unit vectors as initial centroids, using a hash of the whole row."""
    sample = (
        df.filter(~is_zero("embedding"))
        .orderBy(F.xxhash64(*df.columns))
        .limit(n_clusters)
    )
    return np.unique(
        normalize_rows(to_matrix(sample.select("embedding").toArrow()["embedding"])),
        axis=0,
    )


def update_centroids(df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean direction of its assigned vectors, dropping empty clusters."""
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)

    def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
        return sum_rows_by_label(
            unit_vectors,
            assign_nearest_centroid(unit_vectors, centroids_bc.value),
            len(centroids_bc.value),
        )

    sums = sum_over_batches(df.select("embedding"), sum_by_cluster, centroids.shape)
    return (
        _deterministic_centroids(sums).astype(centroids.dtype)
        if sums.any()
        else centroids
    )


def fit_clusters(
    vectors: DataFrame,
    key: str,
    n_clusters: int,
    tolerance: float = 0.02,
    most_passes: int = 100,
) -> tuple[np.ndarray, np.ndarray]:
    """Deterministically group non-zero `vectors` into at most `n_clusters` clusters.

    Returns the centroids used for assignment and the centroids of the resulting clusters. Initializes from the
    vectors with the lowest keys, and converges once the fraction of vectors nearer to another cluster's centroid
    than to their own is at most `tolerance`. Raises RuntimeError if that takes more than `most_passes` iterations.
    """
    seeds = (
        vectors.orderBy(key)
        .limit(n_clusters)
        .select("embedding")
        .toArrow()["embedding"]
    )
    assignment_centroids = np.unique(normalize_rows(to_matrix(seeds)), axis=0)
    if not len(assignment_centroids):
        return assignment_centroids, assignment_centroids
    assignment_centroids = update_centroids(vectors, assignment_centroids)
    if len(assignment_centroids) < n_clusters:
        extra_seeds = sample_initial_centroids(
            vectors.select("embedding").distinct(),
            n_clusters - len(assignment_centroids),
        )
        assignment_centroids = np.unique(
            np.vstack([assignment_centroids, _deterministic_centroids(extra_seeds)]),
            axis=0,
        )

    sums, _ = _evaluate_iteration(
        vectors, assignment_centroids, assignment_centroids, assignment_centroids
    )
    for _ in range(most_passes):
        next_centroids = (
            _deterministic_centroids(sums) if sums.any() else assignment_centroids
        )
        next_sums, reassigned_fraction = _evaluate_iteration(
            vectors, assignment_centroids, normalize_rows(sums), next_centroids
        )
        if reassigned_fraction <= tolerance:
            return assignment_centroids, normalize_rows(sums)
        assignment_centroids = next_centroids
        sums = next_sums
    raise RuntimeError(
        f"over {tolerance:.0%} of the vectors are still unsettled after {most_passes} passes"
    )


def cluster_assignment(
    spark: SparkSession, assignment_centroids: np.ndarray, centroids: np.ndarray
) -> Column:
    """Return a struct of each `embedding`'s `cluster` and its cosine similarity to that centroid as `score`."""
    centroids_bc = spark.sparkContext.broadcast((assignment_centroids, centroids))

    @F.arrow_udf("struct<cluster: int, score: double>")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(to_matrix(vectors))
        cluster = assign_nearest_centroid(unit_vectors, centroids_bc.value[0])
        score = np.einsum("ij,ij->i", unit_vectors, centroids_bc.value[1][cluster])
        return pa.StructArray.from_arrays([cluster, score], ["cluster", "score"])

    return assign_cluster("embedding")


def _evaluate_iteration(
    vectors: DataFrame,
    assignment_centroids: np.ndarray,
    centroids: np.ndarray,
    next_centroids: np.ndarray,
) -> tuple[np.ndarray, float]:
    """In one pass, compute the cluster sums for `next_centroids` and the fraction that `centroids` would reassign."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        (assignment_centroids, centroids, next_centroids)
    )

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        assignment_centroids, centroids, next_centroids = centroids_bc.value
        unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
        centroid_diff = (
            centroids[assign_nearest_centroid(unit_vectors, centroids)]
            - centroids[assign_nearest_centroid(unit_vectors, assignment_centroids)]
        )
        n_reassigned = np.count_nonzero(
            np.einsum("ij,ij->i", unit_vectors, centroid_diff) > 1e-7
        )
        return np.append(
            sum_rows_by_label(
                unit_vectors,
                assign_nearest_centroid(unit_vectors, next_centroids),
                len(next_centroids),
            ),
            [n_reassigned, len(unit_vectors)],
        )

    totals = sum_over_batches(
        vectors.select("embedding"), compute_batch_stats, (next_centroids.size + 2,)
    )
    return totals[:-2].reshape(next_centroids.shape), totals[-2] / totals[-1]


def _deterministic_centroids(sums: np.ndarray) -> np.ndarray:
    """Normalize the non-zero sums, rounding to float32 precision to drop the bits that depend on summation order."""
    return normalize_rows(sums[sums.any(axis=1)]).astype(np.float32).astype(np.float64)
