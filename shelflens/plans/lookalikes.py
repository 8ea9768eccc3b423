"""Jobs based on visual similarity between products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.text import normalize_attribute
from shelflens.functions.vectors import fingerprint, is_zero
from shelflens.operators.close_pairs import find_similar_pairs, find_spanning_edges
from shelflens.operators.components import connected_components
from shelflens.operators.nearest import DEFAULT_K, nearest
from shelflens.operators.saved_vectors import product_vectors
from shelflens.operators.skew import skew_aware_join
from shelflens.operators.status import latest_status, compute_weekly_sales_rates
from shelflens.plans import sql_terms as sql
from shelflens.sources.staging import stage
from shelflens.sources.tables import ShopData

LOOKALIKE_THRESHOLD = 0.95


def lookalike_product_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = LOOKALIKE_THRESHOLD
) -> DataFrame:
    """Return all product pairs with an image similarity of at least `threshold`, to detect duplicate listings."""
    shop = ShopData(spark, data_dir)
    pairs = find_similar_pairs(
        product_vectors(shop.catalog, shop.image_vectors), "product_id", threshold
    )
    return pairs.toDF("product_a", "product_b", "score")


LOOKALIKE_PAIRS_SQL = f"""
WITH {sql.PRODUCTS}
SELECT a.product_id AS product_a, b.product_id AS product_b, {sql.score("a", "b")} AS score
FROM products a, products b WHERE a.product_id < b.product_id AND score >= 0.95
"""


def approx_lookalike_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = LOOKALIKE_THRESHOLD,
    thoroughness: float = 0.35,
) -> DataFrame:
    """Find nearly all similar pairs, with no false positives, using about a third of the exact job's comparisons."""
    shop = ShopData(spark, data_dir)
    pairs = find_similar_pairs(
        product_vectors(shop.catalog, shop.image_vectors),
        "product_id",
        threshold,
        thoroughness,
    )
    return pairs.toDF("product_a", "product_b", "score")


def lookalike_families(
    spark: SparkSession, data_dir: str, *, threshold: float = LOOKALIKE_THRESHOLD
) -> DataFrame:
    """Group products into connected components by image similarity, so reissues of a design can be shown as one.

    Products with identical embeddings are first collapsed into one node, so a shared image is compared only once.
    """
    shop = ShopData(spark, data_dir)
    # Zero vectors match nothing, including other zero vectors, so each gets its own key.
    design_key = fingerprint(
        "embedding", F.when(is_zero("embedding"), F.col("product_id"))
    )
    products = stage(
        product_vectors(shop.catalog, shop.image_vectors).withColumn(
            "design", design_key
        )
    ).rows
    designs = stage(
        products.groupBy("design").agg(
            F.min("product_id").alias("node"),
            F.count("*").alias("size"),
            F.first("embedding").alias("embedding"),
        )
    ).rows

    components = connected_components(find_spanning_edges(designs, "node", threshold))
    assignments = designs.drop("embedding").join(components, "node", "left")
    assignments = stage(
        assignments.withColumn("component", F.coalesce("component", "node"))
    )
    families = assignments.rows.groupBy("component").agg(
        F.min("node").alias("family_id"), F.sum("size").alias("family_size")
    )
    family_lookup = skew_aware_join(assignments, {"component": families}).select(
        "design", "family_id", "family_size"
    )
    return skew_aware_join(
        products.select("product_id", "design"), {"design": family_lookup}
    ).drop("design")


LOOKALIKE_FAMILIES_SQL = f"""
WITH RECURSIVE {sql.PRODUCTS},
links AS MATERIALIZED (
    SELECT a.product_id AS one, b.product_id AS other FROM products a, products b WHERE {sql.score("a", "b")} >= 0.95),
reached(product_id, member) AS (
    SELECT product_id, product_id FROM products
    UNION SELECT product_id, other FROM reached JOIN links ON one = member)
SELECT product_id, min(member) AS family_id, count(*) AS family_size FROM reached GROUP BY product_id
"""


def out_of_stock_substitutes(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """Return the `k` most similar in-stock products of the same type for each out-of-stock product."""
    shop = ShopData(spark, data_dir)
    vectors = product_vectors(shop.catalog, shop.image_vectors, "product_type")
    stock = (
        latest_status(shop.status).filter("oos IN (0, 1)").select("product_id", "oos")
    )
    products = stage(
        vectors.withColumn("product_type", normalize_attribute("product_type")).join(
            stock, "product_id"
        )
    ).rows
    out_of_stock = products.filter("oos = 1").drop("oos")
    in_stock = (
        products.filter("oos = 0")
        .drop("oos")
        .withColumnRenamed("product_id", "substitute_id")
    )
    hits = nearest(
        out_of_stock,
        in_stock,
        k,
        query_key="product_id",
        corpus_key="substitute_id",
        within="product_type",
    )
    return hits.select("product_id", "rank", "substitute_id", "score")


SUBSTITUTES_SQL = f"""
WITH {sql.PRODUCTS}, {sql.LATEST_STATUS},
stocked AS (SELECT *, {sql.normalize_text("product_type")} AS kind FROM products JOIN latest_status USING (product_id)),
scored AS (
    SELECT a.product_id, b.product_id AS substitute_id, {sql.score("a", "b")} AS score
    FROM stocked a JOIN stocked b USING (kind) WHERE a.oos = 1 AND b.oos = 0)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, substitute_id)::INTEGER AS rank,
       substitute_id, score
FROM scored QUALIFY rank <= 3
"""


def fill_missing_attributes(
    spark: SparkSession, data_dir: str, *, voters: int = 5
) -> DataFrame:
    """Suggest a missing product type or colour by a k-nearest-neighbour vote among products that have one.

    Ties are broken in favour of the value with the nearest neighbour.
    """
    shop = ShopData(spark, data_dir)
    attributes = ["product_type", "colour"]
    products = stage(
        product_vectors(shop.catalog, shop.image_vectors, *attributes)
    ).rows
    unpivoted = products.unpivot(
        ["product_id", "embedding"], attributes, "attribute", "value"
    )
    unpivoted = unpivoted.withColumns(
        {"value": normalize_attribute("value"), "ballot": F.col("attribute")}
    )
    missing = unpivoted.filter("value IS NULL").drop("value")
    labeled = unpivoted.filter("value IS NOT NULL").selectExpr(
        "product_id AS voter", "embedding", "value", "ballot"
    )

    votes = nearest(
        missing,
        labeled,
        voters,
        query_key=["product_id", "attribute"],
        corpus_key="voter",
        within="ballot",
    )
    vote_counts = votes.groupBy("product_id", "attribute", "value").agg(
        F.expr("int(count(*)) AS n_votes"), F.min("rank").alias("nearest")
    )
    return vote_counts.groupBy("product_id", "attribute").agg(
        F.expr("max_by(value, struct(n_votes, -nearest)) AS suggestion"),
        F.max("n_votes").alias("n_votes"),
    )


ATTRIBUTE_SUGGESTIONS_SQL = f"""
WITH {sql.PRODUCTS},
attributes AS (
    SELECT product_id, vector, length, 'product_type' AS attribute, {sql.normalize_text("product_type")} AS value FROM products
    UNION ALL SELECT product_id, vector, length, 'colour', {sql.normalize_text("colour")} FROM products),
votes AS (
    SELECT a.product_id, attribute, b.value, row_number() OVER (
        PARTITION BY a.product_id, attribute ORDER BY {sql.score("a", "b")} DESC, b.product_id) AS place
    FROM attributes a JOIN attributes b USING (attribute)
    WHERE a.value IS NULL AND b.value IS NOT NULL QUALIFY place <= 5)
SELECT product_id, attribute, value AS suggestion, count(*)::INTEGER AS n_votes
FROM votes GROUP BY product_id, attribute, value
QUALIFY row_number() OVER (PARTITION BY product_id, attribute ORDER BY count(*) DESC, min(place)) = 1
"""


def demand_from_lookalikes(
    spark: SparkSession, data_dir: str, *, neighbours: int = 5
) -> DataFrame:
    """Estimate weekly sales for products with no sales history by averaging their nearest neighbours that have one."""
    shop = ShopData(spark, data_dir)
    vectors = product_vectors(shop.catalog, shop.image_vectors)
    products = stage(
        vectors.join(compute_weekly_sales_rates(shop.status), "product_id", "left")
    ).rows
    without_history = products.filter("rate IS NULL").drop("rate")
    with_history = products.filter("rate IS NOT NULL").withColumnRenamed(
        "product_id", "neighbour"
    )
    hits = nearest(
        without_history,
        with_history,
        neighbours,
        query_key="product_id",
        corpus_key="neighbour",
    )
    return hits.groupBy("product_id").agg(
        F.expr(
            "sort_array(collect_list(struct(rank, neighbour))).neighbour AS neighbour_ids"
        ),
        F.avg("rate").alias("weekly_units"),
    )


DEMAND_ESTIMATES_SQL = f"""
WITH {sql.PRODUCTS},
weeks AS (
    SELECT * FROM product_status WHERE week_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, week_no ORDER BY report_no DESC) = 1),
rated AS (
    SELECT * FROM products
    LEFT JOIN (SELECT product_id, avg(units_sold) AS rate FROM weeks GROUP BY product_id) USING (product_id)),
neighbours AS (
    SELECT a.product_id, b.product_id AS neighbour, b.rate, row_number() OVER (
        PARTITION BY a.product_id ORDER BY {sql.score("a", "b")} DESC, b.product_id) AS place
    FROM rated a, rated b WHERE a.rate IS NULL AND b.rate IS NOT NULL QUALIFY place <= 5)
SELECT product_id, list(neighbour ORDER BY place) AS neighbour_ids, avg(rate) AS weekly_units
FROM neighbours GROUP BY product_id
"""
