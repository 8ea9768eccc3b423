"""Limit per-task memory usage regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TEXT_BYTES_PER_BATCH = 4 * 2**20


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks holding a few megabytes of `column` to keep intermediate results small."""
    for batch in batches:
        chunk_ids = (
            pc.binary_length(batch[column]).to_numpy().cumsum() // _TEXT_BYTES_PER_BATCH
        )
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
        ):
            yield batch[start:end]


def apply_in_batches(
    func: Callable[..., pa.Array], texts: pa.Array, *extra_columns: pa.Array
) -> pa.Array:
    """Evaluate `func(texts, *extra_columns)` on a few megabytes of `texts` at a time and concatenate the results."""
    batch = pa.record_batch(
        {str(index): column for index, column in enumerate([texts, *extra_columns])}
    )
    return pa.concat_arrays(
        [func(*chunk.columns) for chunk in split_batches_by_size([batch], "0")]
    )
