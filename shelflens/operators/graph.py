"""A layered neighbour graph based on HNSW (Malkov and Yashunin, 2018), built in bulk rather than incrementally.

Layer 0 contains every node, and each higher layer a sixteenth of the one below. A search starts at the entry node
on the top layer, greedily follows links towards the query, then descends one layer and repeats.

A layer's links come from two similarity joins: each node links to its nearest neighbours on the same layer and on
the layer above. The latter is sparse, so it provides the long-range links that incremental insertion would
create. Reverse links are then added, up to each node's maximum degree. A pseudo-random hash simulates insertion
order, and the reverse of each node's link to its nearest earlier node gets top priority. Those links form a
spanning tree, so a dense cluster whose members only link to each other is still reachable.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.vectors import fingerprint
from shelflens.operators.approximate import CellIndex
from shelflens.operators.skew import skew_aware_join
from shelflens.sources.saved import appended
from shelflens.sources.staging import Staged, run_concurrently, stage

_LAYER_SIZE_RATIO = 16
# Graph traversal reaches a missed neighbour through other links, so this recall is enough for the joins.
LINK_RECALL = 0.9


def build_graph_nodes(vectors: DataFrame) -> DataFrame:
    """Add `node` and `level` (the node's highest layer) to distinct (path, embedding) rows.

    Duplicate vectors share one node, identified by their lowest path. Otherwise a large set of duplicates would
    link only to each other.
    """
    fingerprinted = stage(vectors.withColumn("_vector", fingerprint("embedding")))
    nodes = fingerprinted.rows.groupBy("_vector").agg(F.min("path").alias("node"))
    level = F.floor(-F.log(float(_LAYER_SIZE_RATIO), _uniform_hash("node"))).cast("int")
    return skew_aware_join(fingerprinted, {"_vector": nodes}).select(
        "path", "node", level.alias("level"), "embedding"
    )


def get_entry_node(nodes: DataFrame) -> DataFrame:
    """Return the row of the first node in insertion order, which is on every layer."""
    return nodes.filter("path = node").orderBy(_uniform_hash("node")).limit(1)


def build_graph_links(
    nodes: DataFrame, max_degree: int, recall: float = LINK_RECALL
) -> DataFrame:
    """Return up to `max_degree` `neighbours`, nearest first, and their `scores` for each `layer` and node `path`."""
    layers = [stage(nodes.filter("path = node"))]
    while (
        next_layer := stage(layers[-1].rows.filter(F.col("level") >= len(layers)))
    ).count > 1:
        layers.append(next_layer)
    # The entry node acts as an extra layer above the top one, making it the root of the spanning tree.
    root = stage(get_entry_node(layers[-1].rows))
    members = [
        staged.rows.select(F.lit(layer).alias("layer"), "path", "embedding")
        for layer, staged in enumerate(layers)
    ]
    joins = [
        partial(
            _build_layer_links,
            appended(members[max(0, layer - 1) : layer + 1]),
            targets,
            max_degree // 4 or 1,
            recall,
        )
        for layer, targets in enumerate([*layers, root])
    ]
    knn_links = appended(run_concurrently(nodes.sparkSession, *joins))

    forward_links = knn_links.withColumn(
        "to_earlier", _uniform_hash("neighbour") < _uniform_hash("path")
    )
    earlier_first = Window.partitionBy("layer", "path").orderBy(
        F.desc("to_earlier"), F.desc("score"), "neighbour"
    )
    # `claim` is the link priority: 0 for reversed tree links, 1 for forward links, 2 or more for other reverse links.
    bidirectional_links = forward_links.withColumn(
        "claim", 2 * (F.row_number().over(earlier_first) - 1)
    ).selectExpr(
        "layer",
        "score",
        "inline(array(struct(path, neighbour, 1 AS claim), struct(neighbour AS path, path AS neighbour, claim)))",
    )
    links = bidirectional_links.groupBy("layer", "path", "neighbour").agg(
        F.max("score").alias("score"), F.min("claim").alias("claim")
    )
    # Spark also applies this limit before the shuffle, so nodes with a very high in-degree add no extra cost.
    priority_window = Window.partitionBy("layer", "path").orderBy(
        "claim", F.desc("score"), "neighbour"
    )
    top_links = links.withColumn("place", F.row_number().over(priority_window)).filter(
        F.col("place") <= max_degree
    )
    sorted_links = F.expr(
        "sort_array(collect_list(struct(-score, neighbour, score))) AS links"
    )
    adjacency_lists = top_links.groupBy("layer", "path").agg(sorted_links)
    return adjacency_lists.selectExpr(
        "layer", "path", "links.neighbour AS neighbours", "links.score AS scores"
    )


def _uniform_hash(node_col: str) -> Column:
    """Hash the node ID to (0, 1]. Lower values mean earlier insertion and membership in more layers."""
    return (F.shiftrightunsigned(F.xxhash64(node_col), 11) + 1) / 2.0**53


def _build_layer_links(
    members: DataFrame, targets: Staged, k: int, recall: float
) -> DataFrame:
    """Index one layer and query it with its own members and those of the layer below."""
    corpus = targets.transform(
        lambda df: df.drop("node", "level").withColumnRenamed("path", "neighbour")
    )
    index = CellIndex.build(corpus, "neighbour")
    hits = index.search(
        members, k + 1, recall, query_key=["layer", "path"], repeats=False
    )
    return hits.filter("path <> neighbour").select(
        "layer", "path", "neighbour", "score"
    )
