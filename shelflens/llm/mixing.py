"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

1. Each source gets a target word count: its weighted share of the budget, capped by the repeat limit.
2. The budget is split into fixed-size blocks of words, allocated to the highest quotients target / 1, 3, 5, ...,
   so every shard gets an integer number of blocks from each source.
3. A seed shuffles each source's documents into a ring of blocks and selects the starting block. Shards consume their
   quotas in order, so nothing is repeated until the source is exhausted, and few documents are split.

Documents are never partitioned by source. Only one aggregate row per source is sent to a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.llm.rows import replicate_records, exclusive_running_sum, with_offsets
from shelflens.llm.text import WORD_PATTERN, text_or_empty, split_words
from shelflens.operators.skew import skew_aware_join
from shelflens.sources.staging import ROW_ID, stage


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` maps sources to weights; unlisted sources are excluded. A sequence of weights is instead cycled over
    the sources in code point order, null last. The mix has `budget` times the corpus word count and uses each source
    at most `max_repeats` times. Blocks are counted but never materialized, so a small block size adds no overhead.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_repeats: float = 2
    block_words: int = 16
    shards: int = 16
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget) < 0
            or min(self.max_repeats, self.block_words, self.shards) <= 0
        ):
            raise ValueError(f"not a possible mix: {self}")


def compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `source_no` (in name order), `source_size` and `target` from `source` and `size` rows.

    This is water-filling: repeatedly redistributing the excess of capped sources converges to one level of words per
    unit weight. That level is the maximum of those obtained by removing sources one by one in order of saturation.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    sources = sources.withColumns(
        {
            "weight": _source_weight(config),
            "room": F.col("source_size") * config.max_repeats,
        }
    )

    saturation_window = Window.orderBy(F.try_divide("room", "weight"), "source_no")
    global_window = Window.partitionBy()
    remaining_words = config.budget * F.sum("source_size").over(
        global_window
    ) - exclusive_running_sum("room", saturation_window)
    remaining_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide("room", "weight").desc(), F.desc("source_no"))
    )
    weighted = sources.withColumn(
        "room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0)
    )
    levels = weighted.withColumn(
        "level", F.coalesce(F.try_divide(remaining_words, remaining_weight), F.lit(0.0))
    )
    target = F.least(
        F.col("room").cast("double"),
        F.col("weight") * F.max("level").over(global_window),
    )
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def compute_shard_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `blocks` (the quota) and `blocks_before` (the total in earlier shards) per `shard` and `targets` row.

    For any k, the first k shards contain exactly the blocks with the highest quotients, with ties going to the
    lower `source_no`. With n sources, the cutoff quotient lies between those of allocations n/2 blocks smaller
    and n/2 blocks larger, so only about 2n quotients per shard need to be ranked.
    """
    global_window = Window.partitionBy()
    total = F.sum("target").over(global_window)
    shares = targets.select(
        "*",
        F.coalesce(F.try_divide("target", total), F.lit(0.0)).alias("share"),
        F.round(total / config.block_words).cast("long").alias("all_blocks"),
        (F.count("*").over(global_window) / 2 + 1).alias("margin"),
    )
    shares = shares.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(config.shards - 1)))
    )
    shares = shares.withColumn(
        "house", F.expr(f"all_blocks * (shard + 1) DIV {config.shards}")
    )
    shares = shares.withColumn(
        "safe", F.expr("greatest(floor(share * (house - margin)), 0)")
    )
    candidates = shares.withColumn(
        "held", F.explode(F.expr("sequence(safe, ceil(share * (house + margin)))"))
    )

    shard_window = Window.partitionBy("shard")
    rank = F.row_number().over(
        shard_window.orderBy(
            F.expr("target / (2 * held + 1)").desc(), "source_no", "held"
        )
    )
    candidates = candidates.withColumn(
        "won",
        rank
        <= F.col("house")
        - F.sum(F.expr("if(held = safe, safe, 0)")).over(shard_window),
    )
    allocations = candidates.groupBy(*targets.columns, "shard").agg(
        (F.min("safe") + F.count_if("won")).alias("so_far")
    )
    blocks_before = F.lag("so_far", default=0).over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    quotas = allocations.withColumn("blocks_before", blocks_before)
    return quotas.withColumn("blocks", F.col("so_far") - F.col("blocks_before")).drop(
        "so_far"
    )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the sampling plan, with one row per row of `docs`.

    Each row has `doc_id`, `source`, `text_hash`, `size`, `source_size` and `target`. In addition, `pieces` lists the
    `shard`, `first_word` and number of `words` of each sampled span, and `taken` is their total word count.
    `copies` rounds that to whole documents by counting how often the middle word is sampled.

    A null source is treated as a separate source. Null or empty text has size 0 and is never sampled. Rows with null
    or duplicate ids are treated as regular documents, extra columns are ignored, and empty input returns no rows.
    The result does not depend on the order or partitioning of `docs`.
    """
    return _build_plan(docs, config).select(
        "record.*", "size", "source_size", "target", "taken", "copies", "pieces"
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mix as whole documents, replicating each row of `docs` by its `copies` count from `plan_mix`.

    The copy count changes at most twice around a ring, so the plan reduces to a few hash ranges per source. If these
    are small enough to broadcast, documents are matched to their range without a shuffle. Only duplicate rows that
    straddle a range boundary are then joined with the full plan.
    """
    ring_columns = {
        "source_key": _source_key("record.source"),
        "draw": _ring_position(config),
    }
    plan = _build_plan(docs, config).filter("size > 0").withColumns(ring_columns)
    bounds = F.min("draw").alias("low"), F.max("draw").alias("high")
    hash_ranges = stage(
        plan.groupBy("source_key", "before_origin", "copies").agg(*bounds)
    )
    boundary_counts = (
        hash_ranges.rows.selectExpr("explode(array_distinct(array(low, high))) AS draw")
        .groupBy("draw")
        .count()
    )
    shared_boundaries = stage(boundary_counts.filter("count > 1").select("draw"))

    rows = docs.filter(text_or_empty().rlike(WORD_PATTERN)).select(
        _record_key().alias("record"), F.struct("*").alias("row")
    )
    rows = rows.withColumns(ring_columns).drop("record")
    unambiguous_rows = (
        rows.join(shared_boundaries.for_join, "draw", "left_anti")
        if shared_boundaries.count
        else rows
    )
    matched = skew_aware_join(
        unambiguous_rows, {"source_key": hash_ranges}, "inner"
    ).filter("copies > 0 AND draw BETWEEN low AND high")
    mixed = matched.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
    if not shared_boundaries.count:
        return mixed
    boundary_records = plan.join(
        shared_boundaries.for_join, "draw", "left_semi"
    ).groupBy("record")
    copy_counts = boundary_records.agg(
        F.sum("copies").alias("copies"), (F.count("*") > 1).alias("repeated")
    )
    return mixed.union(
        replicate_records(
            rows.join(shared_boundaries.for_join, "draw", "left_semi").select("row.*"),
            _record_key(),
            copy_counts,
        )
    )


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the `plan_mix` rows keyed by `record`. `before_origin` flags a middle word before the ring's origin."""
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = stage(
        docs.select(
            _record_key().alias("record"), _source_key().alias("source_key"), size
        )
    )
    targets = stage(
        compute_source_targets(doc_sizes.rows.select("record.source", "size"), config)
    ).rows
    sort_keys = ["source_key", _ring_position(config), "record"]
    doc_offsets = with_offsets(
        doc_sizes, sort_keys, "size", "offset"
    ).withColumnRenamed(ROW_ID, "row_no")
    doc_offsets = skew_aware_join(
        doc_offsets, {"source_key": stage(_compute_ring_origins(targets, config))}
    )

    # Emit each document once per epoch (pass over its ring), then join to the shard ranges in the buckets it overlaps.
    last_epoch = math.ceil(config.max_repeats)
    epoch_offsets = F.expr(
        f"transform(sequence(0, {last_epoch}), lap -> offset - origin + lap * source_size)"
    )
    occurrences = doc_offsets.withColumn(
        "at",
        F.explode_outer(
            F.filter(epoch_offsets, lambda offset: _is_within_capacity(offset, config))
        ),
    )
    occurrences = occurrences.withColumn(
        "stretch",
        _explode_range_buckets(F.greatest("at", F.lit(0)), F.expr("at + size"), config),
    )
    joined = skew_aware_join(
        occurrences,
        {
            "stretch": stage(
                _compute_shard_ranges(compute_shard_quotas(targets, config), config)
            )
        },
    )

    start = F.greatest("at", "run_start")
    end = F.least(F.expr("at + size"), "run_end")
    span = F.struct(
        "shard", (start - F.col("at")).alias("first_word"), (end - start).alias("words")
    )
    overlaps = F.col("shard").isNotNull() & (start < end)
    return joined.groupBy("row_no", "record", "size", "source_size", "target").agg(
        F.sum(F.when(overlaps, end - start).otherwise(0)).alias("taken"),
        F.count_if(overlaps & F.expr("at + size DIV 2").between(start, end - 1)).alias(
            "copies"
        ),
        F.sort_array(F.collect_list(F.when(overlaps, span))).alias("pieces"),
        F.bool_or(F.expr("offset + size DIV 2 < origin")).alias("before_origin"),
    )


def _ring_position(config: MixConfig) -> Column:
    """Return the seeded hash that positions a `record` on its source's ring."""
    return F.xxhash64(F.lit(config.seed), "record")


def _record_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))


def _source_key(source_col: str = "source") -> Column:
    """Return a non-null join key that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source_col), F.lit("1"))


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        )
        return F.coalesce(*weight_exprs, F.lit(0.0))
    return F.get(
        F.lit([float(weight) for weight in config.weights]),
        F.col("source_no") % len(config.weights),
    )


def _source_capacity(config: MixConfig) -> Column:
    """Return the maximum number of words a source can contribute."""
    return F.floor(F.col("source_size") * config.max_repeats)


def _is_within_capacity(offset: Column, config: MixConfig) -> Column:
    return F.greatest(offset, F.lit(0)) < F.least(
        offset + F.col("size"), _source_capacity(config)
    )


def _compute_ring_origins(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `origin`: the global word offset of the starting block selected by the seed."""
    n_blocks = F.greatest(F.expr(f"source_size DIV {config.block_words}"), F.lit(1))
    first_block = F.pmod(F.xxhash64(F.lit(config.seed), "source"), n_blocks)
    origin = (
        exclusive_running_sum("source_size", Window.orderBy("source_no"))
        + first_block * config.block_words
    )
    return targets.withColumns({"source_key": _source_key(), "origin": origin}).drop(
        "source"
    )


def _words_per_bucket(config: MixConfig) -> Column:
    return F.floor(_source_capacity(config) / config.shards) + 1


def _explode_range_buckets(start: Column, end: Column, config: MixConfig) -> Column:
    """Explode a word range into the source buckets it overlaps, or one null. Buckets partition the range join."""
    end = F.least(end, _source_capacity(config))
    first_bucket, last_bucket = (
        F.floor(offset / _words_per_bucket(config)) for offset in (start, end - 1)
    )
    base = F.col("source_no").cast("long") * config.shards
    return F.explode_outer(
        F.when(
            F.col("at").isNotNull() & (start < end),
            F.sequence(base + first_bucket, base + last_bucket),
        )
    )


def _compute_shard_ranges(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the word range [`run_start`, `run_end`) per `shard` and bucket (`stretch`), capped at source capacity."""
    ranges = quotas.withColumn("at", F.col("blocks_before") * config.block_words)
    end = F.col("at") + F.col("blocks") * config.block_words
    ranges = ranges.withColumn(
        "stretch", _explode_range_buckets(F.col("at"), end, config)
    ).filter("stretch IS NOT NULL")
    bucket_start = F.col("stretch") % config.shards * _words_per_bucket(config)
    return ranges.select(
        "stretch",
        "shard",
        F.greatest("at", bucket_start).alias("run_start"),
        F.least(
            end, bucket_start + _words_per_bucket(config), _source_capacity(config)
        ).alias("run_end"),
    )
