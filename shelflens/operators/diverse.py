"""Diversified top-k search that filters near-duplicate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.vectors import score
from shelflens.operators.nearest import nearest
from shelflens.operators.skew import skew_aware_join
from shelflens.sources.saved import appended
from shelflens.sources.staging import stage


def diversified_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    similarity_threshold: float,
    num_candidates: int = 16,
) -> DataFrame:
    """Greedily select paths in rank order, skipping any that reach `similarity_threshold` with a selected path.

    Takes queries (query_id, embedding) and distinct corpus rows (path, embedding), and returns query_id,
    rank, path and score. Nearly all queries find `k` paths among their initial candidates. The rest are retried,
    excluding rows similar to their selected paths, so the result is exact after at most k passes.
    """
    num_candidates = max(num_candidates, k)
    corpus = stage(corpus.select("path", "embedding")).rows
    queries = queries.select("query_id", "embedding")
    empty_hits = F.array().cast(
        "array<struct<place: int, path: string, score: double, embedding: array<float>>>"
    )
    hits = nearest(queries, corpus, num_candidates)
    pending = None
    completed = []

    def append_if_dissimilar(acc: Column, hit: Column) -> Column:
        is_similar = F.exists(
            acc,
            lambda x: (x.path == hit.path)
            | (score(x.embedding, hit.embedding) >= similarity_threshold),
        )
        return F.when((F.size(acc) >= k) | is_similar, acc).otherwise(
            F.array_append(acc, hit)
        )

    while True:
        hit = F.struct(F.col("rank").alias("place"), "path", "score", "embedding")
        candidates = (
            skew_aware_join(hits, {"path": corpus})
            .groupBy("query_id")
            .agg(F.sort_array(F.collect_list(hit)).alias("hits"))
        )
        candidates = (
            candidates.withColumn("kept", empty_hits)
            if pending is None
            else pending.join(candidates, "query_id", "left")
        )
        diversified = stage(
            candidates.select(
                "query_id",
                F.aggregate(
                    F.coalesce("hits", empty_hits), "kept", append_if_dissimilar
                ).alias("kept"),
                F.array_size("hits").eqNullSafe(num_candidates).alias("has_more"),
            )
        ).rows
        needs_retry = F.col("has_more") & (F.size("kept") < k)
        completed.append(diversified.filter(~needs_retry))
        pending = diversified.filter(needs_retry).select("query_id", "kept")
        if pending.isEmpty():
            break
        retry_queries = queries.join(pending, "query_id").selectExpr(
            "query_id", "embedding", "kept.embedding AS shown"
        )
        hits = nearest(
            retry_queries,
            corpus,
            num_candidates,
            unlike=("shown", similarity_threshold),
        )

    selected = appended(completed).select(
        "query_id", F.posexplode("kept").alias("position", "hit")
    )
    return selected.select(
        "query_id", (F.col("position") + 1).alias("rank"), "hit.path", "hit.score"
    )
