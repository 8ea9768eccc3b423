"""Write streams to saved tables with exactly-once semantics."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelflens.functions.matrices import factorize_values
from shelflens.sources.saved import SavedTable
from shelflens.sources.staging import stage
from shelflens.sources.tables import stream_table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger settings: the maximum files per micro-batch and an optional processing-time interval.

    Unless `follow_every` is set (e.g. ``"30 seconds"``), the job processes all available data and stops.
    """

    files_per_batch: int = 1000
    follow_every: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        return stream_table(spark, data_dir, table_name, self.files_per_batch)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each `key` in the stream. Run the result with ``stateful=True``.

    Duplicates may arrive arbitrarily late, so there is no watermark: the state store retains every key, but no
    other columns, on disk. Streaming deduplication has no map-side combine, so each Arrow batch is deduplicated
    before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(factorize_values(batch[key]), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def stream_into_table(
    table: SavedTable,
    stream_df: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame],
    trigger_config: Pace,
    stateful: bool = False,
) -> None:
    """Apply `transform_batch` to each micro-batch of `stream_df` and merge the result into `table`.

    The checkpoint is stored in the table's folder, so a new run resumes where the last one stopped.
    Batches replayed after a restart are detected by batch ID and not merged again.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consuming the batch commits its state, so materialize it exactly once, even if it was already merged.
        batch_df = stage(batch_df).rows if stateful else batch_df
        table.apply(batch_id, lambda: transform_batch(batch_df))

    _run_streaming_query(
        stream_df, merge_batch, trigger_config, f"{table.path}/_stream"
    )
    if not table.exists():
        # No input files yet. Commit an empty table as batch -1 so the stream's batch 0 is not skipped.
        table.apply(
            -1,
            lambda: transform_batch(table.spark.createDataFrame([], stream_df.schema)),
        )


def poll_into_table(
    table: SavedTable, get_changes: Callable[[], DataFrame], trigger_config: Pace
) -> None:
    """Upsert the result of `get_changes` once, then on every trigger if an interval is set.

    `get_changes` must return only changes that are missing from `table`.
    """
    table.upsert(get_changes())
    if trigger_config.follow_every:
        rate_df = (
            table.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        _run_streaming_query(
            rate_df,
            lambda *_: table.upsert(get_changes()),
            trigger_config,
            f"{table.path}/_ticks",
        )


def _run_streaming_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    trigger_config: Pace,
    checkpoint_path: str,
) -> None:
    trigger = (
        {"processingTime": trigger_config.follow_every}
        if trigger_config.follow_every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = _start(
        stream_df.sparkSession, writer.option("checkpointLocation", checkpoint_path)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with RocksDB to keep state off the heap, unless a state store provider is already set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
