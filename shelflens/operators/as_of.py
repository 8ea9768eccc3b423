"""Point-in-time (as-of) joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.operators.skew import prefilter_by_keys, split_skewed_keys
from shelflens.sources.staging import stage


def as_of_join_max(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` to each probe row: the maximum `value` among its key's facts at or before its timestamp.

    Both DataFrames must have the `key` and `time_col` columns. Instead of joining them, this unions them and
    computes a running maximum per key. For skewed keys, facts are pre-aggregated per timestamp and rows are
    bucketed by minute, each bucket seeded with the maximum of all earlier ones. This spreads a hot key over many tasks.
    """
    payload_cols = [
        column for column in probes.columns if column not in (key, time_col)
    ]
    staged_probes = stage(
        probes.select(key, time_col, F.struct(*payload_cols).alias("_probe"))
    )
    filtered_facts = prefilter_by_keys(
        facts.filter(F.col(key).isNotNull()), key, staged_probes
    ).select(key, time_col, value.alias("_fact"))
    non_skewed, skewed, _ = split_skewed_keys(
        staged_probes.rows.unionByName(filtered_facts, allowMissingColumns=True), key
    )

    minute = (
        F.unix_date(F.to_date(time_col)).cast("bigint") * 24 + F.hour(time_col)
    ) * 60 + F.minute(time_col)
    max_by_time = (
        skewed.filter("_probe IS NULL")
        .groupBy(key, time_col)
        .agg(F.max("_fact").alias("_fact"))
    )
    skewed = (
        skewed.filter("_probe IS NOT NULL")
        .unionByName(max_by_time, allowMissingColumns=True)
        .withColumn("_minute", minute)
    )
    preceding_minutes = (
        Window.partitionBy(key)
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_by_minute = skewed.groupBy(key, "_minute").agg(F.max("_fact").alias("_fact"))
    # Carry the maximum of the preceding minutes into each bucket as a fact with a null timestamp, which sorts first.
    carryover = max_by_minute.withColumn(
        "_fact", F.max("_fact").over(preceding_minutes)
    )

    timeline = non_skewed.unionByName(skewed, allowMissingColumns=True).unionByName(
        carryover, allowMissingColumns=True
    )
    running_max = timeline.withColumn(
        output_col,
        F.max("_fact").over(Window.partitionBy(key, "_minute").orderBy(time_col)),
    )
    return running_max.filter(F.col("_probe").isNotNull()).select(
        key, time_col, "_probe.*", output_col
    )
