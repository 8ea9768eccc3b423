"""Jobs that evaluate search quality and the results shown to shoppers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.encoders import EncoderChoice, choose_encoder
from shelflens.functions.paths import image_path, product_id_from_path
from shelflens.functions.text import normalize_attribute, to_base64
from shelflens.functions.vectors import score
from shelflens.operators.as_of import as_of_join_max
from shelflens.operators.bundle import get_encoder_and_embeddings
from shelflens.operators.catalog import current_rows
from shelflens.operators.corpus import load_catalog_images, embed_images
from shelflens.operators.nearest import (
    DEFAULT_K,
    nearest,
    knn_self_join,
    compute_target_rank,
)
from shelflens.operators.requests import distinct_encoded, embed_requests
from shelflens.operators.responses import search_requests
from shelflens.operators.saved_vectors import (
    deduplicate_valid_vectors,
    get_searchable_vectors,
    filter_valid_vectors,
    filter_valid_queries,
)
from shelflens.operators.skew import skew_aware_join
from shelflens.plans import sql_terms as sql
from shelflens.sources.staging import run_concurrently, stage
from shelflens.sources.tables import ShopData

PERCENTILES = (1, 5, 25, 50, 75, 95)


def check_self_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    encoder: EncoderChoice = None,
) -> DataFrame:
    """Submit each corpus image as a base64 request and report its own rank among the top `k` hits.

    This tests the request path end to end. It detects images so small that they are misrouted as text queries.
    """
    shop = ShopData(spark, data_dir)
    model = choose_encoder(shop, encoder)
    images = embed_images(load_catalog_images(shop.files, shop.catalog), model).filter(
        "error IS NULL"
    )
    requests = images.select(
        "path", F.col("embedding").alias("stored"), to_base64("content").alias("text")
    )
    embedded = stage(embed_requests(requests, model)).rows

    corpus = embedded.selectExpr("path AS hit", "stored AS embedding")
    hits = nearest(
        embedded.select("path", "route", "embedding"),
        corpus,
        k,
        query_key="path",
        corpus_key="hit",
    )
    return hits.groupBy("path", "route").agg(
        F.expr("min_by(hit, rank) AS best_path"),
        F.expr("min(rank) FILTER (WHERE hit = path) AS own_rank"),
    )


def score_title_image_similarity(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: EncoderChoice = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score each catalog row's title against its own image. Low scores suggest an incorrect image or description."""
    shop = ShopData(spark, data_dir)
    model, corpus = get_encoder_and_embeddings(shop, encoder, bundle_dir)
    with_title = shop.catalog.filter("product_title IS NOT NULL")
    listings = with_title.select(
        "row_no", "product_id", "product_title", image_path("image").alias("path")
    )
    with_image = skew_aware_join(listings, {"path": corpus}, "inner")
    embedded = model.embed_texts(with_image, "product_title", "title_embedding")
    return embedded.select(
        "row_no",
        "product_id",
        "path",
        score("title_embedding", "embedding").alias("score"),
    )


def evaluate_title_retrieval(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: EncoderChoice = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Compute top-1 and top-3 hit counts and mean reciprocal rank of title-to-image retrieval per product type."""
    shop = ShopData(spark, data_dir)
    model, vectors = get_encoder_and_embeddings(shop, encoder, bundle_dir)
    corpus = stage(vectors)
    current = current_rows(
        shop.catalog, "product_type", "product_title", "image"
    ).filter("product_title IS NOT NULL")
    products = current.withColumns(
        {
            "product_type": normalize_attribute("product_type"),
            "target": image_path("image"),
        }
    )
    with_image = skew_aware_join(
        products, {"target": corpus.rows.toDF("target", "picture")}, "inner"
    )

    queries = model.embed_texts(with_image, "product_title", "embedding").select(
        "product_id",
        "product_type",
        "embedding",
        "target",
        score("embedding", "picture").alias("target_score"),
    )
    return (
        compute_target_rank(queries, corpus)
        .groupBy("product_type")
        .agg(
            F.expr("count(*) AS n_products"),
            F.expr("count_if(rank = 1) AS n_top1"),
            F.expr("count_if(rank <= 3) AS n_top3"),
            F.expr("avg(1 / rank) AS mrr"),
        )
    )


def encoder_neighbour_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    encoder: EncoderChoice = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Compare each image's `k` nearest neighbours under the encoder and the saved vectors, to assess a model change."""
    shop = ShopData(spark, data_dir)
    _, encoder_vectors = get_encoder_and_embeddings(shop, encoder, bundle_dir)
    paired = stage(
        encoder_vectors.toDF("path", "own").join(
            deduplicate_valid_vectors(shop.image_vectors).toDF("path", "saved"), "path"
        )
    ).rows

    def collect_neighbours(vector_col: str) -> DataFrame:
        neighbours = knn_self_join(
            paired.select("path", F.col(vector_col).alias("embedding")),
            k,
            "path",
            "other",
        )
        return neighbours.groupBy("path").agg(
            F.expr(
                f"sort_array(collect_list(struct(rank, other))).other AS {vector_col}"
            )
        )

    encoder_knn, saved_knn = run_concurrently(
        spark, lambda: collect_neighbours("own"), lambda: collect_neighbours("saved")
    )
    neighbour_lists = paired.select("path").join(
        encoder_knn.join(saved_knn, "path"), "path", "left"
    )
    return neighbour_lists.selectExpr(
        "path",
        "coalesce(array_size(own), 0) AS n_neighbours",
        "coalesce(array_size(array_intersect(own, saved)), 0) AS n_shared",
        "coalesce(own[0] = saved[0], false) AS same_best",
    )


def image_exposure(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """Count search hits per image in the saved corpus, to find images that dominate the results or never appear."""
    shop = ShopData(spark, data_dir)
    hits = nearest(
        filter_valid_queries(shop.query_vectors),
        get_searchable_vectors(shop.image_vectors),
        k,
    )
    with_all_paths = hits.unionByName(
        filter_valid_vectors(shop.image_vectors).select("path"),
        allowMissingColumns=True,
    )
    return with_all_paths.groupBy("path").agg(
        F.expr("count(rank) AS n_hits"),
        F.expr("count_if(rank = 1) AS n_first"),
        F.expr("max(score) AS best_score"),
    )


IMAGE_EXPOSURE_SQL = f"""
WITH {sql.SCORED}, hits AS (SELECT *, {sql.RANK} AS rank FROM scored QUALIFY rank <= 3)
SELECT path, count(rank) AS n_hits, count(*) FILTER (rank = 1) AS n_first, max(score) AS best_score
FROM corpus LEFT JOIN hits USING (path) GROUP BY path
"""


def out_of_stock_hit_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    encoder: EncoderChoice = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Count out-of-stock hits per day, based on the stock reports available at the time of each request."""
    shop = ShopData(spark, data_dir)
    hits = _search_valid_requests(shop, encoder, bundle_dir, k)
    hit_counts = hits.groupBy(
        product_id_from_path("path").alias("product_id"),
        F.col("received_at").alias("moment"),
    ).agg(F.expr("count(*) AS hits"), F.expr("count_if(rank = 1) AS requests"))
    reports = shop.status.withColumnRenamed("reported_at", "moment")
    with_status = as_of_join_max(
        hit_counts,
        reports,
        "product_id",
        "moment",
        F.struct("week_no", "report_no", "oos"),
        "latest",
    )
    return with_status.groupBy(F.to_date("moment").alias("day")).agg(
        F.expr("sum(requests) AS n_requests"),
        F.expr("sum(hits) AS n_hits"),
        F.expr("sum(IF(latest.oos = 1, hits, 0)) AS n_out"),
        F.expr("sum(IF(latest.oos IN (0, 1), 0, hits)) AS n_unknown"),
    )


def best_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: EncoderChoice = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Compute percentiles of the top hit's score for text and image requests, to choose a 'no match' threshold.

    The percentiles are approximated with mergeable sketches. Their rank error is at most 1/10,000 of a route's requests.
    """
    top_hits = _search_valid_requests(
        ShopData(spark, data_dir), encoder, bundle_dir, k=1
    )
    scores = F.percentile_approx(
        "score", [percentile / 100 for percentile in PERCENTILES], accuracy=10_000
    )
    route_stats = top_hits.groupBy("route").agg(
        F.count("*").alias("n_requests"), scores.alias("score")
    )
    with_percentiles = route_stats.withColumn("percentile", F.lit(list(PERCENTILES)))
    exploded = with_percentiles.select(
        "route", "n_requests", F.inline(F.arrays_zip("percentile", "score"))
    )
    return exploded.select("route", "percentile", "n_requests", "score")


def _search_valid_requests(
    shop: ShopData, encoder: EncoderChoice, bundle_dir: str | None, k: int
) -> DataFrame:
    model, corpus = get_encoder_and_embeddings(shop, encoder, bundle_dir)
    valid_requests = stage(
        distinct_encoded(shop.requests, model).filter("error IS NULL").drop("error")
    ).rows
    return search_requests(valid_requests, corpus, k)
