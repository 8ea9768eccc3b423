"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Exact duplicates are merged first. Each label's distinct vectors are hash-partitioned into shards of bounded size,
and each shard is indexed. Every vector then queries every shard of its label, one pair of shards per task. Before
a search, the beam width is tuned against brute force until the target recall is met. Candidates are verified in
double precision. A task emits only link counts and a spanning forest, so a large cluster of near-duplicates is
never materialized as pairs.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.matrices import chunk_slices, to_matrix, normalize_rows
from shelflens.llm.hnsw import HnswGraph
from shelflens.operators.components import connected_components, union_components
from shelflens.operators.skew import skew_aware_join
from shelflens.sources.staging import ROW_ID, Staged, stage

_INITIAL_BEAM_WIDTH = 16
_AUDIT_INTERVAL = 20
_NUM_PROBES = 256
# The graph uses single precision, so the search radius extends slightly beyond the threshold.
_ROUNDING_TOLERANCE = 1e-4
_ELEMENTS_PER_SHARD = 2**22


class _Shard(NamedTuple):
    """Deduplicated float64 unit vectors with their node ids, input row counts and HNSW graph."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: HnswGraph

    @classmethod
    def build(cls, table: pa.Table) -> Self:
        table = table.sort_by("digest")
        matrix = to_matrix(table["embedding"])
        vectors = normalize_rows(
            np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
        )
        return cls(
            table["node"].to_numpy(),
            table["copies"].to_numpy(),
            vectors,
            HnswGraph.build(vectors),
        )

    def to_bytes(self) -> bytes:
        np.savez(
            stream := io.BytesIO(),
            self.nodes,
            self.copies,
            self.vectors,
            *self.graph.layers,
        )
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        nodes, copies, vectors, *layers = np.load(io.BytesIO(data)).values()
        return cls(
            nodes, copies, vectors, HnswGraph(vectors.astype(np.float32), layers)
        )


def cluster_by_embedding(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.99,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Rows are linked if they share a `label` and the cosine similarity of their `embedding` is at least `threshold`.
    Each search is tuned to the target `recall`. `component_id` is the lowest id in the connected component, and the
    row with that id is kept.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows are linked to each other, and
    a null id is used only if its component has no other. Extra columns are ignored, and empty input returns no rows.
    """
    keyed_df = _with_digests(vectors_df)
    aggregations = F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    distinct = stage(
        keyed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "space", "embedding")
        .agg(*aggregations)
    )
    links_df = stage(
        _search_shard_pairs(_build_shards(distinct, shard_rows), threshold, recall)
    ).rows

    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = link_counts_df.join(
        connected_components(links_df.selectExpr("node AS a", "leader AS b")), "node"
    )
    nodes_df = distinct.numbered.withColumnRenamed(ROW_ID, "node").join(
        components_df, "node", "left"
    )
    member_exprs = (
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    members = stage(
        nodes_df.selectExpr("digest", "first_id", *member_exprs).filter("n_links > 0")
    )
    canonical_ids_df = members.rows.groupBy("component").agg(
        F.min("first_id").alias("leader")
    )
    clusters_df = skew_aware_join(
        members, {"component": stage(canonical_ids_df)}
    ).select("digest", "n_links", "leader")
    return skew_aware_join(
        keyed_df.select("vec_id", "digest"), {"digest": stage(clusters_df)}
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "coalesce(leader, vec_id) <=> vec_id AS kept",
    )


def tune_beam_width(
    graph: HnswGraph, queries: np.ndarray, threshold: float, recall: float
) -> int:
    """Double the beam width until both overall and mean per-query recall reach `recall`, and return that width.

    Recall is measured on every twentieth query. Since these may have few links, it is also measured on synthetic
    probes that lie just within the threshold of a node. Self-matches are excluded.
    """
    samples = [
        queries[::_AUDIT_INTERVAL].astype(np.float32),
        _generate_probes(graph.vectors, threshold),
    ]
    true_masks = [
        (cosines >= threshold) & (cosines < 1 - 1e-6)
        for cosines in (x @ graph.vectors.T for x in samples)
    ]

    def meets_recall(sample: np.ndarray, true_mask: np.ndarray) -> bool:
        sample = sample[true_mask.any(axis=1)]
        true_mask = true_mask[true_mask.any(axis=1)]
        n_expected = true_mask.sum(axis=1)
        n_found = np.zeros(len(sample))
        for rows, nodes in graph.within(
            sample, 1 - threshold + _ROUNDING_TOLERANCE, beam
        ):
            n_found += np.bincount(rows, true_mask[rows, nodes], len(sample))
        return n_found.sum() >= recall * n_expected.sum() and (
            n_found / n_expected
        ).sum() >= recall * len(sample)

    beam = _INITIAL_BEAM_WIDTH
    while beam < len(graph.vectors) and not all(map(meets_recall, samples, true_masks)):
        beam *= 2
    return beam


def _generate_probes(vectors: np.ndarray, threshold: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    anchors = vectors[rng.permutation(len(vectors))[:_NUM_PROBES]]
    noise = rng.standard_normal(anchors.shape)
    orthogonal = normalize_rows(noise - np.vecdot(noise, anchors)[:, None] * anchors)
    cosine = min(threshold + _ROUNDING_TOLERANCE, 1)
    return (cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal).astype(np.float32)


def _with_digests(vectors_df: DataFrame) -> DataFrame:
    """Add a `space` blocking key and a `digest` that identifies exact duplicates. Invalid rows get a null digest."""
    df = vectors_df.select("vec_id", "label", F.col("embedding").cast("array<double>"))
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.concat_ws(
        ":",
        *(F.hex(F.xxhash64(F.lit(seed), "label", "embedding")) for seed in range(2)),
    )
    return df.withColumns(
        {
            "space": F.concat_ws(":", F.size("embedding"), "label"),
            "digest": F.when(is_valid, digest),
        }
    )


def _build_shards(distinct: Staged, shard_rows: int) -> DataFrame:
    """Return one row per `space` and `shard`, with the space's `n_shards` and the serialized shard in `packed`."""

    def build_shard(table: pa.Table) -> pa.Table:
        serialized = pa.array([_Shard.build(table).to_bytes()])
        return (
            table.select(["space", "n_shards", "shard"])
            .slice(0, 1)
            .append_column("packed", serialized)
        )

    shard_fraction = F.greatest(
        F.lit(1 / shard_rows), F.size("embedding") / _ELEMENTS_PER_SHARD
    )
    shard_counts_df = distinct.rows.groupBy("space").agg(
        F.ceil(F.count("*") * F.max(shard_fraction)).alias("n_shards")
    )
    nodes = distinct.transform(lambda df: df.withColumn("node", F.col(ROW_ID)))
    sharded_df = skew_aware_join(
        nodes, {"space": stage(shard_counts_df.filter("n_shards > 1"))}
    ).fillna({"n_shards": 1})
    sharded_df = sharded_df.withColumn(
        "shard", F.pmod(F.xxhash64("digest"), "n_shards")
    )
    schema = "space string, n_shards long, shard long, packed binary"
    return stage(
        sharded_df.groupBy("space", "shard").applyInArrow(build_shard, schema)
    ).rows


def _search_shard_pairs(
    shards_df: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Search each shard pair, returning every linked `node` with its `n_links` and local component root (`leader`)."""

    def search_pair(pair: pa.Table) -> pa.Table:
        return _link_shards(
            [_Shard.from_bytes(serialized.as_py()) for serialized in pair["packed"]],
            threshold,
            recall,
        )

    replicated_df = shards_df.withColumn(
        "other", F.explode(F.expr("sequence(0, n_shards - 1)"))
    )
    pairs_df = replicated_df.selectExpr(
        "space",
        "least(shard, other) AS low",
        "greatest(shard, other) AS high",
        "packed",
    )
    return pairs_df.groupBy("space", "low", "high").applyInArrow(
        search_pair, "node long, n_links long, leader long"
    )


def _link_shards(shards: list[_Shard], threshold: float, recall: float) -> pa.Table:
    """Find the links within one shard or between two. A link found in both directions is counted once."""
    left, right = shards[0], shards[-1]
    nodes, copies = np.concatenate([s.nodes for s in shards]), np.concatenate(
        [s.copies for s in shards]
    )
    n_links, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    seen = np.zeros((len(left.nodes), len(right.nodes) // 8 + 1), np.uint8)

    def add_links(a: np.ndarray, b: np.ndarray) -> None:
        nonlocal labels
        bit = (1 << b % 8).astype(np.uint8)
        is_new = seen[a, b // 8] & bit == 0
        np.bitwise_or.at(seen.ravel(), a * seen.shape[1] + b // 8, bit)
        a, b = a[is_new], b[is_new] + len(nodes) - len(right.nodes)
        np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
        labels = union_components(labels, a, b)

    for a, b in _find_verified_links(left, right, threshold, recall):
        if left is right:
            add_links(a[a < b], b[a < b])
            add_links(b[b < a], a[b < a])
        else:
            add_links(a, b)
    if left is not right:
        for b, a in _find_verified_links(right, left, threshold, recall):
            add_links(a, b)
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "n_links": n_links[has_links],
            "leader": nodes[labels[has_links]],
        }
    )


def _find_verified_links(
    source: _Shard, target: _Shard, threshold: float, recall: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Query the `target` graph with the `source` vectors, yielding each verified link's indices in both shards."""
    beam = tune_beam_width(target.graph, source.vectors, threshold, recall)
    for rows, nodes in target.graph.within(
        source.vectors, 1 - threshold + _ROUNDING_TOLERANCE, beam, source is target
    ):
        for chunk in chunk_slices(
            len(rows), _ELEMENTS_PER_SHARD // target.vectors.shape[1] + 1
        ):
            is_match = (
                np.vecdot(source.vectors[rows[chunk]], target.vectors[nodes[chunk]])
                >= threshold
            )
            yield rows[chunk][is_match], nodes[chunk][is_match].astype(np.int64)
