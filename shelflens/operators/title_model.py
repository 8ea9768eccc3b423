"""A linear model that predicts an image embedding from the words of a title.

All word weights are fitted jointly by ridge regression using the conjugate gradient method. Each iteration is one
distributed pass over the titles. The preconditioner solves the block of the most frequent words exactly, as they
interact the most; the size of that block affects the number of iterations, not the solution.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.encoders.words import WordVectors
from shelflens.functions.matrices import (
    to_contiguous,
    flatten_lists,
    chunk_slices,
    sum_rows_by_label,
    to_lists,
    to_matrix,
    normalize_rows,
)
from shelflens.functions.text import words
from shelflens.operators.sums import sum_over_batches
from shelflens.sources.saved import appended
from shelflens.sources.staging import stage

# Token added to every title. Its weights are the intercept, which is not regularized.
_INTERCEPT = "*"
# Maximum number of weights broadcast per pass. Large vocabularies are solved in chunks of output dimensions.
_WEIGHTS_PER_PASS = 2**24
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 1000


def fit_title_model(
    examples: DataFrame, width: int, penalty: float = 1.0, frequent_words: int = 1024
) -> DataFrame:
    """Fit per-word weights from rows with a `title` and a non-zero `embedding`, which is L2-normalized."""
    spark = examples.sparkSession
    examples = stage(
        examples.select(_title_features("title").alias("words"), "embedding")
    ).rows
    counts = stage(
        examples.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    if counts.count > _WEIGHTS_PER_PASS:
        raise ValueError(
            f"the titles have {counts.count} different words; at most {_WEIGHTS_PER_PASS} can be fitted"
        )
    counts = counts.rows.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    ridge = _RidgeNormalEquations(
        examples,
        to_contiguous(counts["word"]),
        counts["count"].to_numpy(),
        penalty,
        frequent_words,
    )

    def solve_chunk(dims: slice) -> DataFrame:
        weights_df = spark.createDataFrame(
            pa.table({"word": counts["word"], "weights": to_lists(ridge.solve(dims))})
        )
        return stage(weights_df.withColumn("first", F.lit(dims.start))).rows

    chunks_df = appended(
        [
            solve_chunk(dims)
            for dims in chunk_slices(width, _WEIGHTS_PER_PASS // max(1, len(counts)))
        ]
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("first", "weights")))
    return chunks_df.groupBy("word").agg(
        F.flatten(sorted_chunks["weights"]).alias("weights")
    )


def predict_from_titles(
    model: DataFrame, width: int, rows: DataFrame, title: str, output_col: str
) -> DataFrame:
    """Add the model's prediction for the text column `title` as the array<double> column `output_col`."""
    return WordVectors(model, width).add_sums(rows, _title_features(title), output_col)


def _title_features(title: str) -> Column:
    return F.array_prepend(F.array_distinct(words(title)), _INTERCEPT)


class _RidgeNormalEquations:
    """Normal equations for ridge regression. `vocabulary` must be sorted by descending word frequency."""

    def __init__(
        self,
        examples: DataFrame,
        vocabulary: pa.Array,
        counts: np.ndarray,
        penalty: float,
        n_frequent: int,
    ):
        vocabulary_bc = examples.sparkSession.sparkContext.broadcast(vocabulary)

        @F.arrow_udf("array<int>")
        def to_word_ids(titles: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                titles.offsets, pc.index_in(titles.values, vocabulary_bc.value)
            )

        self.examples = stage(examples.withColumn("words", to_word_ids("words"))).rows
        self.penalties = (
            penalty
            * pc.not_equal(vocabulary, _INTERCEPT).to_numpy(zero_copy_only=False)[
                :, None
            ]
        )
        self.diagonal = counts[:, None] + self.penalties
        n_frequent = min(n_frequent, len(counts))
        self.head = self._co_occurrences(n_frequent) + np.diag(
            self.penalties[:n_frequent, 0]
        )

    def solve(self, dims: slice) -> np.ndarray:
        """Solve for the weights of all words in the output dimensions `dims`. Each dimension is independent."""
        weights = np.zeros((len(self.diagonal), dims.stop - dims.start))

        def get_targets(batch: pa.RecordBatch) -> np.ndarray:
            return normalize_rows(to_matrix(batch["embedding"]))[:, dims]

        residual = _sum_per_word(self.examples, get_targets, weights.shape)
        direction = 0.0
        rho = 0.0
        threshold = _TOLERANCE * np.linalg.norm(residual)
        for _ in range(_MAX_ITERATIONS):
            if np.linalg.norm(residual) <= threshold:
                return weights
            preconditioned = residual / self.diagonal
            preconditioned[: len(self.head)] = np.linalg.solve(
                self.head, residual[: len(self.head)]
            )
            prev_rho = rho
            rho = (residual * preconditioned).sum(axis=0)
            direction = preconditioned + _safe_divide(rho, prev_rho) * direction
            matvec = self._times(direction)
            step = _safe_divide(rho, (direction * matvec).sum(axis=0))
            weights = weights + step * direction
            residual = residual - step * matvec
        raise RuntimeError(
            f"the title model has not converged in {_MAX_ITERATIONS} passes"
        )

    def _times(self, weights: np.ndarray) -> np.ndarray:
        weights_bc = self.examples.sparkSession.sparkContext.broadcast(weights)

        def predict_batch(batch: pa.RecordBatch) -> np.ndarray:
            row_indices, word_ids = flatten_lists(batch["words"])
            return sum_rows_by_label(
                weights_bc.value[word_ids.to_numpy()], row_indices, batch.num_rows
            )

        product = _sum_per_word(
            self.examples.select("words"), predict_batch, weights.shape
        )
        weights_bc.destroy()
        return product + self.penalties * weights

    def _co_occurrences(self, size: int) -> np.ndarray:
        def count_word_pairs(batch: pa.RecordBatch) -> np.ndarray:
            totals = np.zeros((size, size))
            for chunk in (
                batch[row_slice] for row_slice in chunk_slices(batch.num_rows)
            ):
                row_indices, word_ids = flatten_lists(chunk["words"])
                multi_hot = np.zeros((chunk.num_rows, size + 1), np.float32)
                multi_hot[row_indices, np.minimum(word_ids.to_numpy(), size)] = 1
                totals += multi_hot[:, :size].T @ multi_hot[:, :size]
            return totals

        return sum_over_batches(
            self.examples.select("words"), count_word_pairs, (size, size)
        )


def _sum_per_word(
    examples: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """For each word, sum `values` over the examples that contain it."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        row_indices, word_ids = flatten_lists(batch["words"])
        return sum_rows_by_label(
            values(batch)[row_indices], word_ids.to_numpy(), shape[0]
        )

    return sum_over_batches(examples, sum_batch, shape)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray | float) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.zeros_like(numerator),
        where=np.asarray(denominator) > 0,
    )
