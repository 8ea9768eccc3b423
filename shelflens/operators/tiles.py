"""Compare query vectors with corpus vectors in tiles of bounded size.

Pairs are never materialized as rows. A task scores a query block against a corpus block using matrix
multiplication and emits only the kernel's output. If one side's measured size is small, it is broadcast and
the other side is scanned in place. Otherwise both are hash-partitioned into blocks that form a grid of tiles, and
each task spills its corpus block to a temporary file and keeps one chunk of each side in memory. Grouped rows are
shuffled by buckets of consecutive groups (the `bundle` column), once per bucket rather than once per group. A bucket
too large for one tile gets its own grid.
"""

import logging
import math
import os
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from inspect import signature
from itertools import groupby, islice
from operator import itemgetter
from tempfile import TemporaryFile
from typing import IO, Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.functions.matrices import (
    flatten_lists,
    positions_by_value,
    to_bytes,
    to_matrix,
)
from shelflens.operators.skew import MAX_SKEWED_KEYS
from shelflens.settings import TILE_ROWS
from shelflens.sources.staging import ROW_ID, Staged, as_dataframe, stage

# Optional array column on both sides. If present, two rows are compared once for each group they share.
# Shuffle volume is lowest when a row's groups are close together in sort order.
GROUPS = "groups"

# Takes a query block, a corpus block and their group, if any. Neither block is empty.
Kernel = Callable[[pa.Table, pa.Table, Any], Iterator[pa.Table]]

_MIN_BLOCK_ROWS = 2048
# A task takes up to _BLOCKS_PER_TASK * TILE_ROWS queries, and as many corpus rows if well under _WIDE_ROW_BYTES each.
_BLOCKS_PER_TASK, _WIDE_ROW_BYTES = 4, 1024
# Kernels make several copies of their input, so tiles are passed to them in chunks.
_ROWS_PER_CHUNK = 16_384
_MAX_TASKS = 200_000
# Use the fewest blocks that keep all cores busy, with block size capped at this multiple of TILE_ROWS.
_MAX_BLOCK_SIZE = 32


class BlockPair(NamedTuple):
    """The queries at `positions` in their block, paired with the corpus rows that share their `group`, if any."""

    positions: np.ndarray
    queries: pa.Table
    entries: pa.Table
    group: Any


# Takes a query block and the block pairs it forms with a corpus block.
BlockKernel = Callable[[pa.Table, Iterator[BlockPair]], Iterator[pa.Table]]


class ComparisonResult(NamedTuple):
    rows: DataFrame
    # Whether each query was compared with the entire corpus in a single kernel call.
    complete: bool


def compare_tiles(
    queries: DataFrame | Staged,
    corpus: DataFrame | Staged,
    kernel: Kernel,
    schema: StructType | str,
) -> ComparisonResult:
    """Run `kernel` on tiles, comparing each query with each corpus row exactly once (per shared group, if grouped).

    Stage the corpus beforehand if it is likely to be the small side; the queries are then never staged.
    """

    def run_pairs(_block: pa.Table, pairs: Iterator[BlockPair]) -> Iterator[pa.Table]:
        for pair in pairs:
            yield from kernel(pair.queries, pair.entries, pair.group)

    return compare_blocks(queries, corpus, run_pairs, schema)


def compare_blocks(
    queries: DataFrame | Staged,
    corpus: DataFrame | Staged,
    kernel: BlockKernel,
    schema: StructType | str,
    max_query_rows: int = _ROWS_PER_CHUNK,
) -> ComparisonResult:
    """Like `compare_tiles`, but for a kernel that keeps per-query state across block pairs.

    In a grid, each call gets at most `max_query_rows` queries. Lower it for kernels with more state per query.
    """

    def run_kernel(
        query_block: pa.Table, corpus_chunks: Iterable[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        for result in kernel(
            query_block, _iter_block_pairs(query_block, corpus_chunks)
        ):
            yield from result.to_batches()

    if not (isinstance(corpus, Staged) and corpus.fits_broadcast):
        queries = stage(queries)
        if queries.fits_broadcast:
            results = _broadcast_scan(
                _sort_by_group(corpus),
                queries,
                lambda small, block: run_kernel(small, [block]),
                schema,
            )
            return ComparisonResult(results, False)
        corpus = stage(corpus)
    has_groups = GROUPS in corpus.numbered.columns
    if corpus.fits_broadcast:
        return ComparisonResult(
            _broadcast_scan(
                as_dataframe(queries),
                corpus,
                lambda small, block: run_kernel(block, [small]),
                schema,
            ),
            not has_groups,
        )
    block_rows = min(_ROWS_PER_CHUNK, TILE_ROWS.get(corpus.numbered.sparkSession))

    def run_tile(
        _key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        corpus_chunks = []
        with TemporaryFile() as file:
            for index, (side, tagged_batches) in enumerate(
                groupby(_split_sides(batches), itemgetter(0))
            ):
                side_batches = map(itemgetter(1), tagged_batches)
                if side == "query":
                    for query_block in _iter_blocks(
                        side_batches, min(block_rows, max_query_rows)
                    ):
                        yield from run_kernel(query_block, corpus_chunks)
                elif index:
                    raise RuntimeError(
                        "the corpus rows of a tile must come before its queries"
                    )
                else:
                    corpus_chunks = _SpilledChunks(
                        _iter_blocks(side_batches, block_rows), file
                    )

    logging.getLogger(__name__).info(
        "tiling %d queries against %d corpus rows", queries.count, corpus.count
    )
    tiles = (
        _partition_by_bucket(queries, corpus)
        if has_groups
        else _partition_into_tiles(queries, corpus)
    )
    return ComparisonResult(
        tiles.groupBy("tile").applyInArrow(_with_memory_release(run_tile), schema),
        False,
    )


def self_compare_tiles(
    items: Staged,
    kernel: Callable[[list[pa.Table]], Iterator[pa.Table]],
    schema: StructType | str,
) -> DataFrame:
    """Run `kernel` once on each chunk of `items` and once on each unordered pair of chunks (half of a full grid).

    Row order is preserved within a chunk.
    """
    spark = items.numbered.sparkSession
    tile_rows = TILE_ROWS.get(spark)

    def run_tile(
        _key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tagged_batches = (
            (block, batch.take(idx))
            for batch in batches
            for block, idx in positions_by_value(batch["_block"]).items()
        )
        with TemporaryFile() as file:
            block_streams = (
                map(itemgetter(1), group)
                for _, group in groupby(tagged_batches, itemgetter(0))
            )
            for chunks in _iter_chunk_pairs(
                *[
                    _SpilledChunks(_iter_blocks(stream, tile_rows), file)
                    for stream in block_streams
                ]
            ):
                for result in kernel(chunks):
                    yield from result.to_batches()

    # Tiles are hash-partitioned across tasks, so about eight per core are needed to balance the load.
    min_blocks = min(
        math.ceil(items.count / tile_rows),
        math.isqrt(16 * spark.sparkContext.defaultParallelism),
    )
    num_blocks = max(min_blocks, math.ceil(items.count / (_MAX_BLOCK_SIZE * tile_rows)))
    with_block_ids = packed(items.numbered).withColumn(
        "_block", F.pmod(F.xxhash64(ROW_ID), F.lit(num_blocks))
    )
    tile_id = "greatest(_block, other) * (greatest(_block, other) + 1) DIV 2 + least(_block, other)"
    tiles = with_block_ids.withColumn(
        "_tile",
        F.explode(
            F.expr(f"transform(sequence(0, {num_blocks - 1}), other -> {tile_id})")
        ),
    )
    num_tasks = min(num_blocks * (num_blocks + 1) // 2, _MAX_TASKS)
    ordered = (
        tiles.repartition(num_tasks, "_tile")
        .sortWithinPartitions("_tile", "_block", ROW_ID)
        .drop(ROW_ID)
    )
    return ordered.groupBy("_tile").applyInArrow(_with_memory_release(run_tile), schema)


def map_blocks(
    df: DataFrame,
    block_rows: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each block of up to `block_rows` consecutive rows within a partition."""

    def run_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_rows):
            yield from func(block).to_batches()

    return df.mapInArrow(_with_memory_release(run_blocks), schema)


def packed(df: DataFrame) -> DataFrame:
    """Serialize a float32 `embedding` to binary, for vectors that will be sent to tasks many times.

    Spark transfers arrays to Python element by element, but binary values in bulk. `to_matrix` reads both formats.
    """
    if df.schema["embedding"].dataType.simpleString() != "array<float>":
        return df

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        return to_bytes(to_matrix(vectors))

    return df.withColumn("embedding", pack("embedding"))


class _SpilledChunks:
    """Tables spilled to a task's temporary `file`. Supports repeated iteration, loading one table at a time."""

    def __init__(self, tables: Iterable[pa.Table], file: IO[bytes]):
        self.file, self.starts = file, []
        for table in tables:
            self.starts.append(file.seek(0, os.SEEK_END))
            with pa.ipc.new_stream(file, table.schema) as writer:
                writer.write_table(table)

    def __iter__(self) -> Iterator[pa.Table]:
        for offset in self.starts:
            self.file.seek(offset)
            yield pa.ipc.open_stream(self.file).read_all()


def _iter_chunk_pairs(
    left: _SpilledChunks, right: _SpilledChunks | None = None
) -> Iterator[list[pa.Table]]:
    """Yield every pair of a `left` and a `right` chunk. Without `right`, yield each chunk alone and with each earlier one."""
    for index, chunk in enumerate(left):
        if right is None:
            yield [chunk]
        for other in islice(left, index) if right is None else right:
            yield [chunk, other]


def _with_memory_release(
    func: Callable[..., Iterator[pa.RecordBatch]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Release unused Arrow memory after `func`. Spark's idle Python workers would otherwise stay at peak usage."""

    @wraps(func)
    def wrapper(*args: Any) -> Iterator[pa.RecordBatch]:
        yield from func(*args)
        pa.default_memory_pool().release_unused()

    # Spark inspects a function's parameter count to decide which arguments to pass.
    wrapper.__signature__ = signature(func)
    return wrapper


def _sort_by_group(corpus: DataFrame | Staged) -> DataFrame:
    """Sort a large staged corpus by group, so that blocks aren't fragmented into many tiny groups.

    A corpus read from a table keeps its stored order.
    """
    df = as_dataframe(corpus)
    if (
        isinstance(corpus, Staged)
        and GROUPS in df.columns
        and corpus.count > 8 * TILE_ROWS.get(df.sparkSession)
    ):
        return corpus.numbered.orderBy(GROUPS, ROW_ID).drop(ROW_ID)
    return df


def _broadcast_scan(
    large: DataFrame,
    small: Staged,
    func: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Broadcast `small` and call `func(small, block)` on each block of `large`, avoiding a shuffle."""
    spark = large.sparkSession
    broadcast = spark.sparkContext.broadcast(small.rows.toArrow().combine_chunks())
    block_rows = min(_ROWS_PER_CHUNK, TILE_ROWS.get(spark))

    def run_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_rows):
            yield from func(broadcast.value, block)

    return large.mapInArrow(_with_memory_release(run_blocks), schema)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    """Rebatch the input into tables of `block_rows` rows. The last table may be smaller."""
    pending, remaining = [], block_rows
    for batch in batches:
        while len(batch) >= remaining:
            block = pa.Table.from_batches(
                [*pending, batch[:remaining]]
            ).combine_chunks()
            pending = []
            batch = batch[remaining:]
            remaining = block_rows
            yield block
        pending.append(batch)
        remaining -= len(batch)
    if remaining < block_rows:
        yield pa.Table.from_batches(pending).combine_chunks()


def _split_sides(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Stream a tile's rows as (side, batch) pairs, unpacking each side's struct into its original columns."""
    for batch in batches:
        for side in ("entry", "query"):
            rows = (
                batch.filter(batch[side].is_valid())
                if batch[side].null_count
                else batch
            )
            if len(rows):
                payload = pa.RecordBatch.from_struct_array(rows[side])
                yield side, (
                    payload.append_column(GROUPS, rows[GROUPS])
                    if GROUPS in rows.column_names
                    else payload
                )


def _iter_block_pairs(
    queries: pa.Table, corpus_chunks: Iterable[pa.Table]
) -> Iterator[BlockPair]:
    """Yield one `BlockPair` per corpus chunk and shared group. Rows in multiple groups are copied lazily."""
    query_index, queries = _index_by_group(queries)
    for chunk in corpus_chunks:
        corpus_index, entries = _index_by_group(chunk)
        for group, positions in corpus_index.items():
            if group in query_index:
                sides = (
                    (queries, entries)
                    if group is None
                    else (queries.take(query_index[group]), entries.take(positions))
                )
                yield BlockPair(query_index[group], *sides, group)


def _index_by_group(block: pa.Table) -> tuple[dict[Any, np.ndarray], pa.Table]:
    """Return a mapping of group to row positions, and the block without its groups column."""
    if GROUPS not in block.column_names:
        return {None: np.arange(len(block))} if len(block) else {}, block
    row_indices, groups = flatten_lists(block[GROUPS])
    return {
        group: row_indices[idx] for group, idx in positions_by_value(groups).items()
    }, block.drop_columns(GROUPS)


def _partition_into_tiles(queries: Staged, corpus: Staged) -> DataFrame:
    """Partition both sides into one task per tile, splitting blocks further until every core has work."""
    spark = queries.numbered.sparkSession
    counts = [queries.count, corpus.count]
    sizes = [queries.size, corpus.size]
    blocks_per_task = [
        _BLOCKS_PER_TASK,
        min(_BLOCKS_PER_TASK, max(1, _WIDE_ROW_BYTES * corpus.count / corpus.size)),
    ]
    num_blocks = [
        math.ceil(count / (TILE_ROWS.get(spark) * factor))
        for count, factor in zip(counts, blocks_per_task)
    ]
    split_threshold = min(2 * _MIN_BLOCK_ROWS, TILE_ROWS.get(spark) + 1)
    while math.prod(num_blocks) < 2 * spark.sparkContext.defaultParallelism:
        splittable = [
            side
            for side in (0, 1)
            if counts[side] / num_blocks[side] >= split_threshold
        ]
        if not splittable:
            break
        side = max(splittable, key=lambda side: sizes[side] / num_blocks[side])
        num_blocks[side] += 1
    grid = {
        "first_tile": F.lit(0),
        "query_blocks": F.lit(num_blocks[0]),
        "corpus_blocks": F.lit(num_blocks[1]),
    }
    return _replicate_to_tiles(
        _union_sides(queries, corpus).withColumns(grid), math.prod(num_blocks)
    )


def _partition_by_bucket(queries: Staged, corpus: Staged) -> DataFrame:
    """Partition both sides into one tile per bucket of groups, or a grid of tiles for a skewed bucket.

    A larger corpus gets larger buckets rather than more, because each query is replicated to all of its buckets.
    """
    spark = queries.numbered.sparkSession
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    tile_rows = TILE_ROWS.get(spark)
    min_rows = min(_MIN_BLOCK_ROWS, tile_rows)
    max_rows = _MAX_BLOCK_SIZE * tile_rows
    # When the query side is larger than the corpus, it is cheaper to replicate a few buckets to many query blocks.
    num_buckets = min(
        num_tasks, math.isqrt(4 * num_tasks * corpus.size // queries.size) or 1
    )
    bucket_rows = min(max_rows, max(min_rows, corpus.count // num_buckets))
    boundaries = _compute_bucket_boundaries(corpus, bucket_rows)

    def with_buckets(df: DataFrame) -> DataFrame:
        return df.withColumn(
            GROUPS,
            _assign_buckets(boundaries, df.schema[GROUPS].dataType.simpleString()),
        )

    combined = _union_sides(
        queries.transform(with_buckets), corpus.transform(with_buckets)
    )
    exploded = combined.select(*combined.drop(GROUPS).columns, F.inline_outer(GROUPS))
    sizes = (
        exploded.groupBy("bundle")
        .agg(F.count_if("is_query"), F.count_if(~F.col("is_query")))
        .toArrow()
        .drop_null()
    )
    bucket_ids, query_rows, corpus_rows = (
        column.to_numpy() for column in sizes.columns
    )

    corpus_blocks = -(-corpus_rows // max(tile_rows, bucket_rows))
    queries_per_task = max(min_rows, query_rows @ corpus_blocks // num_tasks)
    query_blocks = np.maximum(
        -(-query_rows // max_rows),
        (query_rows + queries_per_task // 2) // queries_per_task,
    )
    tile_counts = query_blocks * corpus_blocks
    grid = {
        "first_tile": tile_counts.cumsum() - tile_counts,
        "query_blocks": query_blocks,
        "corpus_blocks": corpus_blocks,
    }
    bucket_grids = spark.createDataFrame(pa.table({"bundle": bucket_ids} | grid))
    return _replicate_to_tiles(
        exploded.join(F.broadcast(bucket_grids), "bundle", "left").drop("bundle"),
        max(1, int(tile_counts.sum())),
    )


def _compute_bucket_boundaries(corpus: Staged, bucket_rows: int) -> np.ndarray:
    """Return the sorted group values at which a new bucket starts, targeting about `bucket_rows` rows per bucket.

    Only the largest groups determine the boundaries. Other groups fall into the bucket whose range contains them.
    """
    sizes = (
        corpus.rows.select(F.explode(GROUPS).alias("group")).groupBy("group").count()
    )
    largest = (
        sizes.orderBy(F.desc("count")).limit(MAX_SKEWED_KEYS).toArrow().sort_by("group")
    )
    counts = largest["count"].to_pylist()
    starts = []
    current_rows = 0
    capacity = sum(counts) * bucket_rows / corpus.count
    for position, count in enumerate(counts):
        if current_rows and current_rows + count > capacity:
            starts.append(position)
            current_rows = 0
        current_rows += count
    return largest["group"].to_numpy()[starts]


def _assign_buckets(boundaries: np.ndarray, list_type: str) -> Column:
    """Return an array column of each row's buckets, each paired with the row's groups in that bucket."""

    @F.arrow_udf(f"array<struct<bundle: int, {GROUPS}: {list_type}>>")
    def split_by_bucket(group_lists: pa.Array) -> pa.Array:
        row_indices, groups = flatten_lists(group_lists)
        bucket_ids = np.searchsorted(
            boundaries, groups.to_numpy(zero_copy_only=False), "right"
        ).astype(np.int32)
        order = np.lexsort((bucket_ids, row_indices))
        starts = np.flatnonzero(
            np.diff(row_indices, prepend=-1) | np.diff(bucket_ids[order], prepend=-1)
        )
        bucket_groups = pa.ListArray.from_arrays(
            np.append(starts, len(row_indices)).astype(np.int32), groups.take(order)
        )
        buckets = pa.StructArray.from_arrays(
            [bucket_ids[order[starts]], bucket_groups], ["bundle", GROUPS]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(
                row_indices[starts], np.arange(len(group_lists) + 1)
            ).astype(np.int32),
            buckets,
        )

    return split_by_bucket(GROUPS)


def _union_sides(queries: Staged, corpus: Staged) -> DataFrame:
    """Union both sides, nesting each row's payload columns in a `query` or `entry` struct."""

    def nest_payload(side: Staged, name: str) -> DataFrame:
        routing_columns = [
            column for column in side.numbered.columns if column in (ROW_ID, GROUPS)
        ]
        payload_columns = [
            column for column in side.numbered.columns if column not in routing_columns
        ]
        is_query = F.lit(name == "query").alias("is_query")
        return packed(side.numbered).select(
            *routing_columns, is_query, F.struct(*payload_columns).alias(name)
        )

    return nest_payload(queries, "query").unionByName(
        nest_payload(corpus, "entry"), allowMissingColumns=True
    )


def _replicate_to_tiles(df: DataFrame, num_tiles: int) -> DataFrame:
    """Replicate corpus rows down their grid column and queries across their grid row. Corpus rows sort first per tile."""
    tile_ids = f"""
        IF(is_query,
           sequence(pmod(hash({ROW_ID}), query_blocks) * corpus_blocks,
                    (pmod(hash({ROW_ID}), query_blocks) + 1) * corpus_blocks - 1),
           sequence(pmod(hash({ROW_ID}), corpus_blocks), query_blocks * corpus_blocks - 1, corpus_blocks))
    """
    grid_columns = ("first_tile", "query_blocks", "corpus_blocks")
    upcast = df.withColumns({name: F.col(name).cast("bigint") for name in grid_columns})
    replicated = upcast.withColumn(
        "tile",
        F.explode(F.when(F.expr("query_blocks * corpus_blocks > 0"), F.expr(tile_ids))),
    )
    replicated = replicated.withColumn(
        "tile", F.col("first_tile") + F.col("tile")
    ).drop(ROW_ID, *grid_columns)
    if num_tiles > _MAX_TASKS:
        partitioned = replicated.repartition(_MAX_TASKS, "tile")
    else:
        partitioned = replicated.withColumn(
            "tile", F.col("tile").cast("int")
        ).repartitionById(num_tiles, "tile")
    # Sort each side by group so that each chunk spans only a few groups.
    group_order = (
        [F.expr(f"get({GROUPS}, int(size({GROUPS}) / 2))")]
        if GROUPS in df.columns
        else []
    )
    return partitioned.sortWithinPartitions("tile", "is_query", *group_order)
