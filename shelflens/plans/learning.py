"""Clustering, tagging and lightweight model training jobs based on embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.encoders import EncoderChoice
from shelflens.functions.text import normalize_attribute, normalize_words
from shelflens.functions.vectors import cosine, is_zero, score
from shelflens.operators.bundle import get_encoder_and_embeddings
from shelflens.operators.clustering import cluster_assignment, fit_clusters
from shelflens.operators.label_centres import (
    compute_label_centroids,
    predict_nearest_label,
)
from shelflens.operators.nearest import DEFAULT_K, nearest
from shelflens.operators.projection import Projection
from shelflens.operators.requests import MAX_TEXT_QUERY_LENGTH
from shelflens.operators.saved_vectors import (
    deduplicate_valid_vectors,
    product_vectors,
    get_searchable_vectors,
)
from shelflens.operators.skew import skew_aware_join
from shelflens.operators.title_model import fit_title_model, predict_from_titles
from shelflens.plans import sql_terms as sql
from shelflens.settings import VECTOR_WIDTH
from shelflens.sources.models import save_matrices
from shelflens.sources.saved import SavedTable
from shelflens.sources.staging import stage
from shelflens.sources.storage import new_release, resolve_output_folder
from shelflens.sources.tables import ShopData

# Hold out every fifth product from training to measure how well a model generalises.
_HOLDOUT_EXPR = "product_id % 5 = 0 AS held_out"


def cluster_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 16,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster the saved corpus by visual similarity for browsing, and save the centroids as ``cluster_centres``."""
    vectors = _stage_nonzero_vectors(spark, data_dir)
    assignment_matrix, centroids = fit_clusters(vectors, "path", clusters)
    save_matrices(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/cluster_centres",
        centres=centroids,
        deciders=assignment_matrix,
    )
    return vectors.withColumn(
        "member", cluster_assignment(spark, assignment_matrix, centroids)
    ).select("path", "member.*")


def zero_shot_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: EncoderChoice = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Tag each corpus image with its best-matching product type and colour using zero-shot classification."""
    shop = ShopData(spark, data_dir)
    model, image_embeddings = get_encoder_and_embeddings(shop, encoder, bundle_dir)
    tags = shop.catalog.unpivot(
        [], ["product_type", "colour"], "attribute", "tag"
    ).withColumn("tag", normalize_attribute("tag"))
    tag_embeddings = model.embed_texts(
        tags.filter("tag IS NOT NULL").distinct(), "tag", "embedding"
    )
    top_tags = nearest(
        image_embeddings,
        stage(tag_embeddings),
        1,
        query_key="path",
        corpus_key="tag",
        per="attribute",
    )
    return top_tags.select("path", "attribute", "tag", "score")


def product_type_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products whose image embedding is closer to another product type's centroid than to their own."""
    labeled = _get_products_with_type(ShopData(spark, data_dir))
    products = stage(
        labeled.filter(F.col("product_type").isNotNull() & ~is_zero("embedding"))
    )
    centroids = stage(compute_label_centroids(products.rows, "product_type")).rows

    with_centroid = skew_aware_join(
        products, {"product_type": centroids.toDF("product_type", "centre")}
    )
    scored = with_centroid.withColumn("own_score", score("embedding", "centre")).drop(
        "centre"
    )
    return predict_nearest_label(
        scored, "product_id", centroids, "best_type"
    ).selectExpr(
        "product_id",
        "product_type",
        "own_score",
        "best_type",
        "score AS best_score",
        "score > own_score AS outlier",
    )


TYPE_OUTLIERS_SQL = f"""
WITH {sql.PRODUCTS},
typed AS (
    SELECT product_id, vector, length, {sql.normalize_text("product_type")} AS kind FROM products
    WHERE kind IS NOT NULL AND length > 0),
sums AS (SELECT kind, axis, sum(vector[axis] / length) AS x FROM typed, range(1, 129) axes(axis) GROUP BY ALL),
centres AS (SELECT kind, list(x ORDER BY axis) AS vector, sqrt(sum(x * x)) AS length FROM sums GROUP BY ALL),
scored AS (SELECT product_id, p.kind, c.kind AS centre, {sql.score("p", "c")} AS score FROM typed p, centres c)
SELECT product_id, kind AS product_type, max(score) FILTER (centre = kind) AS own_score,
       first(centre ORDER BY score DESC, centre) AS best_type, max(score) AS best_score,
       best_score > own_score AS outlier
FROM scored GROUP BY product_id, kind
"""


def train_product_type_classifier(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train a product type classifier on embeddings, save it as ``type_model``, and apply it to all products.

    This is a nearest-centroid classifier, so training takes a single aggregation for any number of types.
    """
    labeled = _get_products_with_type(ShopData(spark, data_dir))
    products = stage(
        labeled.selectExpr(
            "product_id", "product_type AS label", _HOLDOUT_EXPR, "embedding"
        )
    ).rows
    table = SavedTable(spark, f"{resolve_output_folder(spark, out_dir)}/type_model")
    model = table.replace(
        compute_label_centroids(products.filter("NOT held_out"), "label")
    ).read()
    if model.isEmpty():
        return products.drop("embedding").withColumn(
            "predicted", F.lit(None).cast("string")
        )
    return predict_nearest_label(products, "product_id", model, "predicted").drop(
        "score"
    )


def train_title_encoder(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train a model on catalog titles to map text into the saved embedding space, and save it as ``title_model``.

    This enables text search over a corpus whose original encoder is unavailable.
    """
    products = stage(_get_products_with_title(ShopData(spark, data_dir))).rows
    width = VECTOR_WIDTH.get(spark)
    table = SavedTable(spark, f"{resolve_output_folder(spark, out_dir)}/title_model")
    model = table.replace(
        fit_title_model(products.filter("NOT held_out"), width)
    ).read()
    predictions = predict_from_titles(model, width, products, "title", "predicted")
    return predictions.select(
        "product_id",
        "held_out",
        "predicted",
        cosine("predicted", "embedding").alias("score"),
    )


def search_saved_vectors_by_text(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    out_dir: str | None = None,
) -> DataFrame:
    """Embed each text request with ``title_model`` and search the external model's saved vectors.

    If `out_dir` has no ``title_model``, one is first trained on all products.
    """
    shop = ShopData(spark, data_dir)
    width = VECTOR_WIDTH.get(spark)
    table = SavedTable(spark, f"{resolve_output_folder(spark, out_dir)}/title_model")
    model = table.ensure(
        lambda: fit_title_model(_get_products_with_title(shop), width)
    ).read()
    text_requests = shop.requests.filter(F.length("text") <= MAX_TEXT_QUERY_LENGTH)
    normalized = stage(
        text_requests.select(
            "request_id", normalize_words("text").alias("words")
        ).distinct()
    )
    queries = predict_from_titles(
        model, width, normalized.rows.select("words").distinct(), "words", "embedding"
    )
    hits = nearest(
        queries, get_searchable_vectors(shop.image_vectors), k, query_key="words"
    )
    return skew_aware_join(normalized, {"words": hits}, "inner").select(
        "request_id", "rank", "path", "score"
    )


def reduce_vector_dimensions(
    spark: SparkSession, data_dir: str, *, width: int = 32, out_dir: str | None = None
) -> DataFrame:
    """Reduce the saved vectors to `width` dimensions, preserving most variance, and save ``reduced_corpus``.

    The ``vectors`` are published atomically with their ``projection``, which applies the same reduction to queries.
    """
    vectors = _stage_nonzero_vectors(spark, data_dir)
    projection = Projection.fit(vectors, VECTOR_WIDTH.get(spark), width)
    reduced = vectors.withColumn("projected", projection.apply("embedding")).select(
        "path", "projected.*"
    )
    with new_release(
        spark, f"{resolve_output_folder(spark, out_dir)}/reduced_corpus"
    ) as release_dir:
        projection.save(spark, f"{release_dir}/projection")
        table = SavedTable(spark, f"{release_dir}/vectors").replace(reduced)
    return table.read()


def _get_products_with_type(shop: ShopData) -> DataFrame:
    products = product_vectors(shop.catalog, shop.image_vectors, "product_type")
    return products.withColumn("product_type", normalize_attribute("product_type"))


def _get_products_with_title(shop: ShopData) -> DataFrame:
    vectors = product_vectors(shop.catalog, shop.image_vectors, "product_title").filter(
        ~is_zero("embedding")
    )
    products = vectors.selectExpr(
        "product_id", _HOLDOUT_EXPR, "product_title AS title", "embedding"
    )
    return products.filter("title IS NOT NULL")


def _stage_nonzero_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated, non-zero vectors, staged for reuse across multiple passes."""
    return stage(
        deduplicate_valid_vectors(
            ShopData(spark, data_dir).image_vectors.filter(~is_zero("embedding"))
        )
    ).rows
