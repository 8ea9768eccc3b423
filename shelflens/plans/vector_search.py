"""Exact vector search over the saved corpus using precomputed query embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.paths import file_name, product_id_from_path
from shelflens.functions.text import normalize_attribute, to_base64
from shelflens.operators.catalog import current_rows
from shelflens.operators.close_pairs import find_matches_above
from shelflens.operators.diverse import diversified_top_k
from shelflens.operators.nearest import DEFAULT_K, nearest, knn_self_join
from shelflens.operators.saved_vectors import (
    deduplicate_valid_vectors,
    get_searchable_vectors,
    filter_valid_vectors,
    filter_valid_queries,
    with_vector_error,
)
from shelflens.operators.skew import skew_aware_join
from shelflens.operators.status import latest_status
from shelflens.plans import sql_terms as sql
from shelflens.sources.saved import SavedTable
from shelflens.sources.staging import run_concurrently
from shelflens.sources.storage import resolve_output_folder
from shelflens.sources.tables import ShopData


def vector_search_top_k(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return the top hits for each query, limited by its top_k value (default 3).

    Queries and corpus rows with invalid vectors are quarantined in ``unusable_vectors``.
    """
    shop = ShopData(spark, data_dir)
    queries = shop.query_vectors
    corpus = shop.image_vectors
    validated = with_vector_error(
        queries.drop("top_k").unionByName(corpus, allowMissingColumns=True)
    )
    invalid = validated.filter("error IS NOT NULL").select("query_id", "path", "error")
    hits, _ = run_concurrently(
        spark,
        lambda: nearest(
            filter_valid_vectors(queries),
            get_searchable_vectors(corpus),
            F.coalesce("top_k", F.lit(DEFAULT_K)),
        ),
        lambda: SavedTable(
            spark, f"{resolve_output_folder(spark, out_dir)}/unusable_vectors"
        ).replace(invalid),
    )
    return hits.select("query_id", "rank", "path", "score")


TOP_K_SQL = f"""
WITH {sql.SCORED}
SELECT query_id, {sql.RANK} AS rank, path, score FROM scored QUALIFY rank <= coalesce(top_k, 3)
"""


def hits_with_products(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """Return each query's top `k` hits enriched with image, title and colour, which are looked up only for the hits."""
    shop = ShopData(spark, data_dir)
    hits = nearest(
        filter_valid_queries(shop.query_vectors),
        get_searchable_vectors(shop.image_vectors),
        k,
    )
    enriched = skew_aware_join(
        hits.withColumn("product_id", product_id_from_path("path")),
        {
            "product_id": current_rows(shop.catalog, "product_title", "colour"),
            "path": shop.files.select("path", "content"),
        },
    )
    return enriched.select(
        "query_id",
        "rank",
        file_name("path").alias("image_name"),
        "score",
        "product_id",
        "product_title",
        "colour",
        to_base64("content").alias("bs64"),
    )


HITS_WITH_PRODUCTS_SQL = f"""
WITH {sql.SCORED}, {sql.CURRENT_ROWS},
hits AS (SELECT *, {sql.RANK} AS rank, {sql.product_of_path("path")} AS product_id FROM scored QUALIFY rank <= 3)
SELECT query_id, rank, {sql.file_name("path")} AS image_name, score, product_id, product_title, colour,
       to_base64(content) AS bs64
FROM hits LEFT JOIN current_rows USING (product_id) LEFT JOIN image_files USING (path)
"""


def similar_images(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    out_dir: str | None = None,
) -> DataFrame:
    """Save ``similar_images``, the 'more like this' table: each image's `k` nearest neighbours, excluding itself."""
    neighbours = knn_self_join(
        deduplicate_valid_vectors(ShopData(spark, data_dir).image_vectors),
        k,
        "path",
        "similar_path",
    )
    return (
        SavedTable(spark, f"{resolve_output_folder(spark, out_dir)}/similar_images")
        .replace(neighbours)
        .read()
    )


SIMILAR_IMAGES_SQL = f"""
WITH {sql.CORPUS},
scored AS (SELECT a.path, b.path AS similar_path, {sql.score("a", "b")} AS score FROM corpus a, corpus b)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY score DESC, similar_path)::INTEGER AS rank,
       similar_path, score
FROM scored WHERE path <> similar_path QUALIFY rank <= 3
"""


def search_in_stock(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """Search only products whose latest status is in stock. Pre-filtering preserves `k` hits per query."""
    shop = ShopData(spark, data_dir)
    in_stock = (
        latest_status(shop.status)
        .filter("oos = 0")
        .select("product_id", "units_onhand")
    )
    hits = nearest(
        filter_valid_queries(shop.query_vectors),
        _join_product_vectors(in_stock, shop),
        k,
    )
    return hits.select("query_id", "rank", "path", "score", "units_onhand")


IN_STOCK_HITS_SQL = f"""
WITH {sql.SCORED}, {sql.LATEST_STATUS}
SELECT query_id, {sql.RANK} AS rank, path, score, units_onhand
FROM scored JOIN latest_status ON product_id = {sql.product_of_path("path")}
WHERE oos = 0 QUALIFY rank <= 3
"""


def search_per_category(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top `k` hits per query and category, for a results page grouped by category."""
    shop = ShopData(spark, data_dir)
    categories = current_rows(shop.catalog, "category").select(
        "product_id", normalize_attribute("category").alias("category")
    )
    corpus = _join_product_vectors(categories.filter("category IS NOT NULL"), shop)
    hits = nearest(filter_valid_queries(shop.query_vectors), corpus, k, per="category")
    return hits.select("query_id", "category", "rank", "path", "score")


CATEGORY_HITS_SQL = f"""
WITH {sql.SCORED}, {sql.CURRENT_ROWS},
categories AS (SELECT product_id, {sql.normalize_text("category")} AS category FROM current_rows)
SELECT query_id, category,
       row_number() OVER (PARTITION BY query_id, category ORDER BY score DESC, path)::INTEGER AS rank, path, score
FROM scored JOIN categories ON product_id = {sql.product_of_path("path")}
WHERE category IS NOT NULL QUALIFY rank <= 3
"""


def search_distinct_products(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """Return each query's top `k` products, each with its best-scoring image, so no product dominates the results."""
    shop = ShopData(spark, data_dir)
    hits = nearest(
        filter_valid_queries(shop.query_vectors),
        _get_product_vectors(shop),
        k,
        one_per="product_id",
    )
    return hits.select("query_id", "rank", "product_id", "path", "score")


DISTINCT_PRODUCT_HITS_SQL = f"""
WITH {sql.SCORED},
best_pictures AS (
    SELECT *, {sql.product_of_path("path")} AS product_id FROM scored WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id, product_id ORDER BY score DESC, path) = 1)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, product_id)::INTEGER AS rank,
       product_id, path, score
FROM best_pictures QUALIFY rank <= 3
"""


def search_within_threshold(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Return all images scoring at least `threshold` for a query, to check whether the shop sells that exact item."""
    shop = ShopData(spark, data_dir)
    return find_matches_above(
        filter_valid_queries(shop.query_vectors),
        deduplicate_valid_vectors(shop.image_vectors),
        threshold,
    )


CLOSE_MATCHES_SQL = (
    f"WITH {sql.SCORED} SELECT query_id, path, score FROM scored WHERE score >= 0.9"
)


def diverse_search_results(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K, alike_from: float = 0.9
) -> DataFrame:
    """Return each query's top `k` hits, skipping any with similarity >= `alike_from` to an already selected hit."""
    shop = ShopData(spark, data_dir)
    return diversified_top_k(
        filter_valid_queries(shop.query_vectors),
        deduplicate_valid_vectors(shop.image_vectors),
        k,
        alike_from,
    )


DIVERSE_HITS_SQL = f"""
WITH {sql.SCORED},
different AS (
    SELECT a.path AS shown, b.path FROM corpus a, corpus b WHERE a.path <> b.path AND {sql.score("a", "b")} < 0.9),
first_hits AS (SELECT * FROM scored QUALIFY {sql.RANK} = 1),
after_first AS (
    SELECT s.* FROM first_hits f JOIN different d ON d.shown = f.path
    JOIN scored s ON s.query_id = f.query_id AND s.path = d.path),
second_hits AS (SELECT * FROM after_first QUALIFY {sql.RANK} = 1),
after_second AS (
    SELECT s.* FROM second_hits f JOIN different d ON d.shown = f.path
    JOIN after_first s ON s.query_id = f.query_id AND s.path = d.path)
SELECT query_id, 1 AS rank, path, score FROM first_hits
UNION ALL SELECT query_id, 2, path, score FROM second_hits
UNION ALL SELECT query_id, 3, path, score FROM after_second QUALIFY {sql.RANK} = 1
"""


def _get_product_vectors(shop: ShopData) -> DataFrame:
    """Return the searchable vectors whose path contains a product ID."""
    vectors = get_searchable_vectors(shop.image_vectors).withColumn(
        "product_id", product_id_from_path("path")
    )
    return vectors.filter("product_id IS NOT NULL")


def _join_product_vectors(products: DataFrame, shop: ShopData) -> DataFrame:
    """Inner join the searchable vectors to `products` on product_id, then drop the join key."""
    return skew_aware_join(
        _get_product_vectors(shop), {"product_id": products}, "inner"
    ).drop("product_id")
