"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the lowest hash among itself and its neighbours. The graph shrinks
by a constant factor per iteration regardless of topology, so long chains and large hubs both converge quickly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.operators.skew import skew_aware_join
from shelflens.settings import EDGES_PER_TASK
from shelflens.sources.staging import stage, stage_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` linked by the edges `a`, `b`, with a representative node as its `component` ID."""
    remaining_edges = stage(edges.select("a", "b").filter("a <> b"))
    mappings = []
    while remaining_edges.count > EDGES_PER_TASK.get(edges.sparkSession):
        mapping = stage(
            _choose_representatives(remaining_edges.rows, seed=len(mappings))
        ).rows
        mapped_edges = skew_aware_join(
            remaining_edges, {end: mapping.toDF(end, f"new_{end}") for end in "ab"}
        )
        contracted = mapped_edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        remaining_edges = stage_as_table(contracted.filter("a <> b").distinct())
        mappings.append(mapping)

    components = _local_connected_components(remaining_edges.rows)
    for mapping in reversed(mappings):
        joined = skew_aware_join(
            mapping, {"leader": components.toDF("leader", "component")}
        )
        components = stage_as_table(
            joined.selectExpr("node", "coalesce(component, leader) AS component")
        ).rows
    return components


def union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find over the node pairs in `a` and `b`. Each node's label is the lowest node ID in its component."""
    while (unmerged := labels[a] != labels[b]).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({seed}, {end}) AS draw, {end} AS leader)" for end in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({hashed_endpoints}) AS offer"
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.leader", "offer.draw").alias("leader")
    )


def _local_connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a graph that is known to fit in a single task."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            endpoints = pa.concat_arrays(
                [batch[end] for end in "ab" for batch in batches]
            )
            _, first_idx, node_ids = np.unique(
                endpoints.to_numpy(zero_copy_only=False),
                return_index=True,
                return_inverse=True,
            )
            labels = union_components(
                np.arange(len(first_idx)), *node_ids.reshape(2, -1)
            )
            yield pa.record_batch(
                {
                    "node": endpoints.take(first_idx),
                    "component": endpoints.take(first_idx[labels]),
                }
            )

    return edges.repartition(1).mapInArrow(
        label_components, edges.toDF("node", "component").schema
    )
