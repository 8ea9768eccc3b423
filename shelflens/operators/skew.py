"""Joins and aggregations that keep partitions balanced when keys are skewed."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.settings import ROWS_PER_KEY
from shelflens.sources.staging import (
    ROW_ID,
    Staged,
    estimate_size_bytes,
    as_dataframe,
    stage,
)

# Cap the number of keys that are split, to bound the broadcast size. No rows are lost: any
# remaining key holds at most 1 / MAX_SKEWED_KEYS of the rows and is processed in a single task.
MAX_SKEWED_KEYS = 65_536

# Wide rows can cause skew before a key reaches the row count threshold.
_BYTES_PER_KEY = 64 * 2**20
_MAX_PUSHDOWN_KEYS = 100
# Maximum Bloom filter size in rows of two longs (16 MiB), regardless of the number of keys.
_SIEVE_WORDS = 2**20


class SkewSplit(NamedTuple):
    """Rows with non-skewed keys (`calm`), rows with skewed keys (`busy`), and the skewed keys (`busy_keys`)."""

    calm: DataFrame
    busy: DataFrame
    busy_keys: Staged


def split_skewed_keys(rows: DataFrame, key: str) -> SkewSplit:
    """Separate the rows with a skewed `key`, so that only they need a more expensive plan.

    `rows` is read up to three times, so it should be a scan or staged. If no key is skewed, the optimizer
    prunes any plan built on `busy`.
    """
    skewed = stage(_find_skewed_keys(rows, key, ROWS_PER_KEY.get(rows.sparkSession)))
    keys = skewed.transform(lambda df: df.withColumnRenamed("_crowded", key))
    if not skewed.count:
        return SkewSplit(rows, rows.limit(0), keys)
    condition = F.col(key).eqNullSafe(F.col("_crowded"))
    return SkewSplit(
        *(
            rows.join(F.broadcast(skewed.rows), condition, how)
            for how in ("left_anti", "left_semi")
        ),
        keys,
    )


def skew_aware_join(
    rows: DataFrame | Staged, tables: dict[str, DataFrame | Staged], how: str = "left"
) -> DataFrame:
    """Join `rows` to each of `tables`, a mapping of join key to table; `how` is left or inner.

    `rows` may be arbitrarily skewed, but each table should have few rows per key. Small tables are broadcast.
    Large tables are prefiltered by join key before the shuffle, and the skewed keys of `rows` are salted.
    """
    broadcast_keys = {key for key, table in tables.items() if is_broadcastable(table)}
    if broadcast_keys != tables.keys():
        rows = stage(rows)
    joined = rows.numbered if isinstance(rows, Staged) else rows
    for key, table in tables.items():
        if key in broadcast_keys:
            joined = joined.join(
                table.for_join if isinstance(table, Staged) else table, key, how
            )
        else:
            joined = _salted_join(
                joined,
                prefilter_by_keys(as_dataframe(table), key, rows),
                key,
                rows,
                how,
            )
    return joined.drop(ROW_ID)


def prefilter_by_keys(table: DataFrame, key: str, key_source: Staged) -> DataFrame:
    """Drop most rows whose `key` is not in `key_source`, without shuffling `table`. Matching rows are always kept.

    A few keys are pushed down to the scan as a predicate, and larger sets are broadcast. Sets too large to
    broadcast use a fixed-size Bloom filter, which allows false positives and is skipped if it would saturate.
    """
    keys = key_source.rows.select(key)
    if key_source.fits_broadcast and key_source.count <= _MAX_PUSHDOWN_KEYS:
        return table.filter(F.col(key).isin([row[key] for row in keys.collect()]))
    if key_source.fits_broadcast:
        return table.join(F.broadcast(keys), key, "left_semi")
    if key_source.count > 64 * _SIEVE_WORDS:
        return table
    word = F.expr(f"pmod(shiftright(xxhash64(`{key}`), 6), {_SIEVE_WORDS})")
    bit = F.expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    keys = keys.withColumn(key, F.col(key).try_cast(table.schema[key].dataType))
    bloom = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return table.join(
        F.broadcast(bloom),
        (word == bloom["_word"]) & (bit.bitwiseAND(bloom["_bits"]) != 0),
        "left_semi",
    )


def skew_aware_semi_join(rows: DataFrame, key: str, key_source: Staged) -> DataFrame:
    """Return exactly the `rows` whose `key` occurs in `key_source`. Both sides may be skewed."""
    candidates = prefilter_by_keys(rows, key, key_source)
    if key_source.fits_broadcast:
        return candidates
    return skew_aware_join(
        candidates, {key: stage(key_source.rows.select(key).distinct())}, "inner"
    )


def is_broadcastable(table: DataFrame | Staged) -> bool:
    """Check whether `table` can be broadcast, using its measured size if staged and Spark's threshold otherwise."""
    if isinstance(table, Staged):
        return table.fits_broadcast
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_latest_per_key(
    rows: DataFrame, keys: list[str], order_by: list[str], *aggs: Column
) -> DataFrame:
    """Return the full row with the highest `order_by` per key (nulls lowest), plus the extra aggregates `aggs`.

    Uses an aggregation rather than a window, so each task partially aggregates its rows before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest"), *aggs
    )
    agg_names = latest.columns[len(keys) + 1 :]
    return latest.select(
        *keys,
        *(f"_latest.{name}" for name in value_columns if name not in agg_names),
        *agg_names,
    )


def _find_skewed_keys(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the values of `key` with more than `limit` rows, and the number of salt buckets each needs."""
    salt_counts = rows.groupBy(F.col(key).alias("_crowded")).agg(
        F.ceil(F.count("*") / limit).cast("int").alias("_parts")
    )
    return (
        salt_counts.filter("_parts > 1")
        .orderBy(F.desc("_parts"), "_crowded")
        .limit(MAX_SKEWED_KEYS)
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, key: str, staged: Staged, how: str
) -> DataFrame:
    """Join `rows` to `table`, salting keys that are skewed in `staged` and replicating their `table` rows per salt."""
    limit = min(
        ROWS_PER_KEY.get(rows.sparkSession),
        _BYTES_PER_KEY * staged.count // max(1, staged.size) + 1,
    )
    if (
        staged.count <= limit
        or not (skewed := stage(_find_skewed_keys(staged.rows, key, limit))).count
    ):
        return rows.join(table, key, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.join(
            F.broadcast(skewed.rows), F.col(key).eqNullSafe(F.col("_crowded")), "left"
        )
        return joined.drop("_crowded").fillna({"_parts": 1})

    salted = with_salt_count(rows).withColumn("_salt", F.pmod(F.hash(ROW_ID), "_parts"))
    replicated = with_salt_count(table).withColumn(
        "_salt", F.explode(F.expr("sequence(0, _parts - 1)"))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [key, "_salt"], how)
        .drop("_salt")
    )
