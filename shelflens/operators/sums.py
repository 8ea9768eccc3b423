"""Sum vectors per key into a DataFrame, or globally into a fixed-size array for model fitting."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.matrices import (
    to_contiguous,
    chunk_slices,
    to_lists,
    to_matrix,
)
from shelflens.functions.vectors import norm
from shelflens.settings import BROADCAST_BYTES

_CHUNK_SIZE = 2**16
_CHUNK_SCHEMA = "start long, values array<double>"


def sum_vectors(
    df: DataFrame, key: str, vector_col: str, unit_length: bool = False
) -> DataFrame:
    """Sum the non-null `vector_col` element-wise per `key`, normalizing each vector first if `unit_length` is set."""
    with_norms = df.select(
        key,
        vector_col,
        (norm(vector_col) if unit_length else F.lit(1.0)).alias("_length"),
    )
    elements = with_norms.select(
        key, "_length", F.posexplode_outer(vector_col).alias("_axis", "_value")
    )
    value = F.coalesce(F.try_divide("_value", "_length"), F.lit(0.0))
    sums = elements.groupBy(key, "_axis").agg(F.sum(value).alias("_sum"))
    return sums.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("_axis", "_sum")))["_sum"].alias(
            vector_col
        )
    )


def sum_over_batches(
    df: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum `statistic`, which returns an array of `shape`, over all Arrow batches of `df`.

    Each task computes a partial sum. If the partial sums are too large to collect to the driver, they are
    first reduced by chunk in a shuffle. `df` should be staged or a plain scan.
    """
    size = int(np.prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (statistic(batch).ravel() for batch in batches if batch.num_rows),
            np.zeros(size),
        )
        for chunk in chunk_slices(size, _CHUNK_SIZE):
            if total[chunk].any():
                yield pa.record_batch(
                    {"start": [chunk.start], "values": to_lists(total[None, chunk])}
                )

    def sum_chunk(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(to_matrix(batch["values"]).sum(axis=0) for batch in batches)
        yield pa.record_batch(
            {"start": [key[0].as_py()], "values": to_lists(total[None])}
        )

    partial_sums = df.mapInArrow(sum_partition, _CHUNK_SCHEMA)
    if 8 * size * df.rdd.getNumPartitions() > BROADCAST_BYTES.get(df.sparkSession):
        partial_sums = partial_sums.groupBy("start").applyInArrow(
            sum_chunk, _CHUNK_SCHEMA
        )
    collected = partial_sums.toArrow()
    total = np.zeros(size)
    for start, values in zip(
        collected["start"].to_pylist(), to_contiguous(collected["values"])
    ):
        total[start : start + len(values)] += values.values.to_numpy()
    return total.reshape(shape)
