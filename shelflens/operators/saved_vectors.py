"""Validate precomputed embeddings from an external model and prepare them for search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.paths import image_path
from shelflens.functions.vectors import is_valid_vector
from shelflens.operators.catalog import current_rows
from shelflens.operators.skew import skew_aware_join
from shelflens.settings import VECTOR_WIDTH
from shelflens.sources.staging import repartition_small_scan


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows whose `embedding` has the expected dimension and only finite values."""
    return vectors.filter(
        is_valid_vector("embedding", VECTOR_WIDTH.get(vectors.sparkSession))
    )


def with_vector_error(vectors: DataFrame) -> DataFrame:
    """Add an `error` column: 'no_vector', 'wrong_width' or 'not_finite' for invalid rows, otherwise null."""
    width = VECTOR_WIDTH.get(vectors.sparkSession)
    error = (
        F.when(F.col("embedding").isNull(), "no_vector")
        .when(F.size("embedding") != width, "wrong_width")
        .when(~is_valid_vector("embedding", width), "not_finite")
    )
    return vectors.withColumn("error", error)


def filter_valid_queries(query_vectors: DataFrame) -> DataFrame:
    """Return the query_id and embedding of queries with a valid vector."""
    return filter_valid_vectors(query_vectors).select("query_id", "embedding")


def get_searchable_vectors(image_vectors: DataFrame) -> DataFrame:
    """Return valid rows, repartitioning only small scans. Duplicates are kept, as top-k search deduplicates them."""
    return repartition_small_scan(filter_valid_vectors(image_vectors))


def deduplicate_valid_vectors(image_vectors: DataFrame) -> DataFrame:
    """Return one row for each path that has a valid vector."""
    return filter_valid_vectors(image_vectors).dropDuplicates(["path"])


def product_vectors(
    catalog: DataFrame, image_vectors: DataFrame, *columns: str
) -> DataFrame:
    """Return the product_id, `columns` and embedding of each product whose current image has a valid vector."""
    current = current_rows(catalog, "image", *columns).filter("image IS NOT NULL")
    product_paths = current.select(
        "product_id", *columns, image_path("image").alias("path")
    )
    return skew_aware_join(
        product_paths, {"path": deduplicate_valid_vectors(image_vectors)}, "inner"
    ).drop("path")
