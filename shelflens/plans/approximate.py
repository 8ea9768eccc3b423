"""Approximate nearest neighbour (ANN) jobs for a corpus too large to search exhaustively or store uncompressed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.approximate import (
    DEFAULT_RECALL,
    CellIndex,
    SavedCellIndex,
    approximate_nearest,
)
from shelflens.operators.graph import (
    LINK_RECALL,
    get_entry_node,
    build_graph_links,
    build_graph_nodes,
)
from shelflens.operators.nearest import DEFAULT_K, nearest, knn_self_join
from shelflens.operators.quantizer import ProductQuantizer
from shelflens.operators.saved_vectors import (
    deduplicate_valid_vectors,
    filter_valid_queries,
)
from shelflens.settings import VECTOR_WIDTH
from shelflens.sources.saved import SavedTable, appended
from shelflens.sources.staging import run_concurrently, stage
from shelflens.sources.storage import new_release, resolve_output_folder
from shelflens.sources.tables import ShopData

# Target recall for each effort level in the recall report.
RECALL_BY_EFFORT = {"low": 0.8, "high": 0.99}


def approx_vector_search(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    recall: float = DEFAULT_RECALL,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the approximate top `k` hits per query, probing enough index cells to roughly reach the target `recall`.

    If `index_dir` is set, the index is built there once, and later calls read only the index and the queries.
    """
    shop = ShopData(spark, data_dir)
    if index_dir is None:
        index = CellIndex.build(deduplicate_valid_vectors(shop.image_vectors))
    else:
        saved = SavedCellIndex(spark, index_dir)
        index = (
            saved
            if saved.exists()
            else saved.build(deduplicate_valid_vectors(shop.image_vectors))
        ).load()
    return index.search(filter_valid_queries(shop.query_vectors), k, recall).select(
        "query_id", "rank", "path", "score"
    )


def approx_similar_images(
    spark: SparkSession, data_dir: str, *, k: int = 10, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return each image's approximate `k` nearest neighbours, excluding itself, without comparing all pairs."""
    corpus = deduplicate_valid_vectors(ShopData(spark, data_dir).image_vectors)
    return knn_self_join(
        corpus, k, "path", "similar_path", partial(approximate_nearest, recall=recall)
    )


def approx_index_update(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2025-06-01",
    k: int = DEFAULT_K,
    recall: float = DEFAULT_RECALL,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the saved ``cell_index``, then reload and search it.

    New and changed vectors are upserted, and paths with no file or no vector are deleted. If the index does not
    exist, it is first built without the images modified on or after `since`.
    """
    shop = ShopData(spark, data_dir)
    index = SavedCellIndex(spark, f"{resolve_output_folder(spark, out_dir)}/cell_index")
    files = shop.files.select(
        "path",
        (F.col("modified_at") >= F.lit(since).cast("timestamp_ntz")).alias("recent"),
    )
    vectors = stage(
        deduplicate_valid_vectors(shop.image_vectors).join(files, "path", "left")
    ).rows
    if not index.exists():
        index.build(vectors.filter("recent IS NOT TRUE"))
    index.update(vectors.filter("recent IS NOT NULL"))
    hits = index.load().search(filter_valid_queries(shop.query_vectors), k, recall)
    return hits.select("query_id", "rank", "path", "score")


def approx_recall_report(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """Report the per-query recall of approximate search against exact search, at low and high `effort`."""
    shop = ShopData(spark, data_dir)
    queries = filter_valid_queries(shop.query_vectors)
    corpus = stage(deduplicate_valid_vectors(shop.image_vectors))
    index = CellIndex.build(corpus)
    exact_hits, *approx_results = run_concurrently(
        spark,
        partial(nearest, queries, corpus, k),
        *(
            partial(index.search, queries, k, recall)
            for recall in RECALL_BY_EFFORT.values()
        ),
    )

    def collect_hits(hits: DataFrame, name: str) -> DataFrame:
        return hits.groupBy("query_id").agg(
            F.expr(f"sort_array(collect_list(struct(rank, path, score))) AS {name}")
        )

    approx_lists = [
        collect_hits(hits, "found").withColumn("effort", F.lit(effort))
        for effort, hits in zip(RECALL_BY_EFFORT, approx_results)
    ]
    comparison = appended(approx_lists).join(
        collect_hits(exact_hits, "best"), "query_id"
    )
    return comparison.selectExpr(
        "query_id",
        "effort",
        "best.path AS exact_paths",
        "found.path AS found_paths",
        "size(filter(found.score, score -> score >= array_min(best.score))) / size(best) AS recall",
    )


def compressed_vector_search(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    code_bytes: int = 32,
    out_dir: str | None = None,
) -> DataFrame:
    """Compress the corpus with product quantization, then search using only the compressed data.

    Writes ``compressed_corpus``, which holds the ``codes`` (`code_bytes` bytes each) and their ``codebook``.
    """
    shop = ShopData(spark, data_dir)
    corpus = stage(deduplicate_valid_vectors(shop.image_vectors))
    quantizer = ProductQuantizer.train(corpus, VECTOR_WIDTH.get(spark), code_bytes)
    with new_release(
        spark, f"{resolve_output_folder(spark, out_dir)}/compressed_corpus"
    ) as release_dir:
        codes = SavedTable(spark, f"{release_dir}/codes")
        run_concurrently(
            spark,
            lambda: quantizer.save(spark, f"{release_dir}/codebook"),
            lambda: codes.replace(
                corpus.rows.select("path", quantizer.code("embedding").alias("code"))
            ),
        )
    loaded_quantizer = ProductQuantizer.load(spark, f"{release_dir}/codebook")
    hits = loaded_quantizer.search(
        filter_valid_queries(shop.query_vectors), codes.read(), k
    )
    return hits.selectExpr("query_id", "rank", "path", "score AS estimate")


def navigable_graph_index(
    spark: SparkSession,
    data_dir: str,
    *,
    most_links: int = 32,
    recall: float = LINK_RECALL,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``graph_index``, a layered nearest neighbour graph that an online service can traverse per query.

    The ``nodes`` table maps each path to its vector and node; identical vectors share a node. The ``links`` table,
    which is returned, lists the neighbours of each node on each layer. The ``entry`` table holds the entry point.
    On every layer, `recall` is roughly the fraction of a node's selected links that go to its exact nearest neighbours.
    """
    vectors = deduplicate_valid_vectors(ShopData(spark, data_dir).image_vectors)
    with new_release(
        spark, f"{resolve_output_folder(spark, out_dir)}/graph_index"
    ) as release_dir:
        nodes = SavedTable(spark, f"{release_dir}/nodes").replace(
            build_graph_nodes(vectors)
        )
        SavedTable(spark, f"{release_dir}/entry").replace(
            get_entry_node(nodes.read()).select("node")
        )
        links = SavedTable(spark, f"{release_dir}/links").replace(
            build_graph_links(nodes.read(), most_links, recall)
        )
    return links.read()
