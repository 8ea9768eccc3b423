"""Size-balanced sharding using sampled splitters, as in sample sort (Frazer and McKellar, 1970).

Records are sampled with probability proportional to size, and quantiles of the sampled keys partition the key space
into many more ranges than shards. Exact range sizes are then computed, and oversized ranges are subdivided in the
same way. Each shard consists of consecutive ranges.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens.llm.rows import exclusive_running_sum, deterministic_uniform
from shelflens.llm.text import text_or_empty
from shelflens.sources.staging import stage

_SAMPLES_PER_RANGE = 16
_OVERFLOW_FACTOR = 2
_KEY_FIELDS = ("group", "id", "twin")
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_MAX_RANGES = 2**20


def text_size() -> Column:
    """Return the UTF-8 byte length of `text`, plus one for the record terminator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    records: DataFrame,
    size: Column,
    group_key: Column,
    shards: int = 16,
    ranges_per_shard: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Assign each record a `shard` and a `slot`, its contiguous zero-based index within the shard.

    Shards and slots are ordered by the integer `group_key`, then `doc_id`, with nulls last. A group stays in one
    shard unless it is about as large as a range. A shard's total `size` deviates from the mean by at most two ranges
    plus the largest record, and a null size counts as 0. The result is independent of input partitioning unless rows
    share both group key and id; such duplicates still get their own slots. Existing `shard` and `slot` columns are
    overwritten, all other columns pass through, and empty input returns no rows.
    """
    if not 0 < shards * ranges_per_shard <= _MAX_RANGES or shards < 0:
        raise ValueError(f"shards times ranges_per_shard must be 1 to {_MAX_RANGES}")
    keyed_df, keys_df = _with_keys(records, size, group_key)
    splitters, loads = _choose_splitters(keys_df, shards * ranges_per_shard, seed)

    assignments_df = F.broadcast(
        _assign_ranges_to_shards(records.sparkSession, loads, shards)
    )
    ranged_df = keyed_df.withColumn("range", _range_index(splitters))
    ranked_df = ranged_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("range").orderBy("key"))
    )
    slot = F.col("first_slot") + F.col("rank") - 1
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        ranked_df.join(assignments_df, "range").select(row.alias("row")).select("row.*")
    )


def write_shards(
    docs_df: DataFrame, folder: str, shards: int = 16, seed: int = 0
) -> None:
    """Write `docs_df` to a new `folder` as Parquet partitioned by shard, keeping identical texts adjacent."""
    ranges_per_shard = max(1, min(256, _MAX_RANGES // shards))
    sharded_df = assign_shards(
        docs_df,
        text_size(),
        F.xxhash64(text_or_empty()),
        shards,
        ranges_per_shard,
        seed,
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _with_keys(
    records: DataFrame, size: Column, group_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each full `row` with its `key` and `size`, and just the staged keys and sizes."""
    parts = [
        F.coalesce(part.cast("long"), F.lit(_HIGHEST))
        for part in (group_key, F.col("doc_id"), F.lit(0))
    ]
    key = F.struct(*(part.alias(name) for part, name in zip(parts, _KEY_FIELDS)))
    size = F.coalesce(size.cast("long"), F.lit(0))
    keyed_df = records.select(
        F.struct("*").alias("row"), key.alias("key"), size.alias("size")
    )
    keys_df = stage(keyed_df.drop("row")).rows
    if keys_df.groupBy("key").count().filter("count > 1").isEmpty():
        return keyed_df, keys_df
    # A splitter cannot separate duplicate keys, so number them within each input partition as a tiebreaker.
    tiebreaker = (
        F.row_number()
        .over(Window.partitionBy("key", "origin").orderBy("size"))
        .cast("long")
        - 1
    )
    keyed_df = keyed_df.withColumn("origin", F.spark_partition_id()).withColumn(
        "twin", tiebreaker
    )
    keyed_df = stage(
        keyed_df.select(
            "row", F.col("key").withField("twin", F.col("twin")).alias("key"), "size"
        )
    ).rows
    return keyed_df, keyed_df.drop("row")


def _choose_splitters(
    keys_df: DataFrame, n_ranges: int, seed: int
) -> tuple[np.ndarray, pa.Table]:
    """Return sorted splitters that leave no range oversized, and the `bytes` and `rows` of each non-empty `range`."""
    splitters = _encode_sort_keys([np.empty(0, np.int64)] * len(_KEY_FIELDS))
    for attempt in count():
        ranged_df = keys_df.withColumn("range", _range_index(splitters))
        aggregations = (
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            F.max("size").alias("largest"),
        )
        loads = ranged_df.groupBy("range").agg(*aggregations).toArrow().sort_by("range")
        sizes = loads["bytes"].to_numpy()
        target_bytes = max(sizes.sum() / n_ranges, 1.0)
        oversized = loads["range"].to_numpy()[
            sizes - loads["largest"].to_numpy() > _OVERFLOW_FACTOR * target_bytes
        ]
        if not len(oversized):
            break
        new_splitters = _sample_splitters(
            ranged_df.filter(_is_in("range", oversized)),
            target_bytes,
            f"{seed}/{attempt}",
        )
        if len(merged_splitters := np.union1d(splitters, new_splitters)) == len(
            splitters
        ):
            break
        splitters = merged_splitters
    return splitters, loads


def _is_in(column: str, values: np.ndarray) -> Column:
    return F.expr(f"{column} IN ({', '.join(map(str, values))})")


def _sample_splitters(
    ranged_df: DataFrame, target_bytes: float, salt: str
) -> np.ndarray:
    """Choose keys that split each range into subranges of about `target_bytes`, using a size-weighted sample."""
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    sample_df = ranged_df.filter(
        deterministic_uniform(F.lit(salt), "key") * bytes_per_sample < F.col("size")
    )
    sample_df = sample_df.groupBy("range", "key").agg(
        F.sum(F.greatest("size", F.lit(bytes_per_sample))).alias("weight")
    )
    offset = exclusive_running_sum("weight", Window.partitionBy("range").orderBy("key"))
    sample_df = sample_df.select(
        "key",
        (
            F.floor((offset + F.col("weight")) / target_bytes)
            > F.floor(offset / target_bytes)
        ).alias("at_quantile"),
        (
            F.sum("weight").over(Window.partitionBy("range", "key.group"))
            > target_bytes
        ).alias("in_large_group"),
    )
    key_suffix = (
        F.when(F.col("in_large_group"), F.col("key")[name]).otherwise(_LOWEST)
        for name in _KEY_FIELDS[1:]
    )
    splitter_keys = (
        sample_df.filter("at_quantile").select("key.group", *key_suffix).toArrow()
    )
    return _encode_sort_keys([column.to_numpy() for column in splitter_keys.columns])


def _range_index(splitters: np.ndarray) -> Column:
    """Return the range index of `key`: the number of splitters less than or equal to it."""

    @F.arrow_udf("long")
    def find_range(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                splitters,
                _encode_sort_keys([part.to_numpy() for part in keys.flatten()]),
                "right",
            )
        )

    return find_range("key") if len(splitters) else F.lit(0).cast("long")


def _encode_sort_keys(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Encode columns of signed integers as one order-preserving byte string per row."""
    unsigned = np.column_stack(parts).view(np.uint64) ^ np.uint64(2**63)
    return unsigned.astype(">u8").view(f"S{8 * len(parts)}").ravel()


def _assign_ranges_to_shards(
    spark: SparkSession, loads: pa.Table, shards: int
) -> DataFrame:
    """Assign each `range` to the `shard` containing its byte midpoint and compute its `first_slot` in that shard."""
    sizes = loads["bytes"].to_numpy()
    row_counts = loads["rows"].to_numpy()
    midpoints = (sizes.cumsum() - sizes / 2) / max(sizes.sum(), 1)
    shard_ids = np.minimum(midpoints * shards, shards - 1).astype(np.int32)
    row_offsets = row_counts.cumsum() - row_counts
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    return spark.createDataFrame(
        pa.table(
            {"range": loads["range"], "shard": shard_ids, "first_slot": first_slot}
        )
    )
