"""Pre-serving data quality checks for input records that would be dropped, distorted or displayed incorrectly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.paths import (
    file_name,
    is_top_level_image,
    is_image_name,
    image_path,
    product_id_from_name,
    product_id_from_path,
)
from shelflens.functions.vectors import is_zero
from shelflens.operators.catalog import INFORMATION_FIELDS
from shelflens.operators.corpus import CorpusError
from shelflens.operators.saved_vectors import with_vector_error
from shelflens.operators.skew import skew_aware_join
from shelflens.operators.status import STATUS_COLUMNS
from shelflens.operators.store import indexable
from shelflens.plans import sql_terms as sql
from shelflens.sources.staging import stage
from shelflens.sources.tables import ShopData


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalog row and `problem` that would drop it or attribute it to the wrong product."""
    catalog = ShopData(spark, data_dir).catalog
    image = F.col("image")
    product_id = F.col("product_id")
    has_image = image.isNotNull() & (image != "")
    checks = {
        "no_product_id": product_id.isNull(),
        "no_image": ~has_image,
        "bad_image_name": has_image & ~is_image_name(image),
        "image_id_mismatch": has_image
        & product_id.isNotNull()
        & ~product_id_from_name(image).eqNullSafe(product_id),
        "missing_attribute": F.expr(
            " OR ".join(
                f"coalesce(trim({name}), '') = ''" for name in INFORMATION_FIELDS
            )
        ),
    }
    failures = F.array_compact(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    products = catalog.groupBy("product_id").agg(
        F.max("row_no").alias("last_row_no"), F.count("*").alias("n_rows")
    )
    duplicates = products.filter("n_rows > 1")
    joined = skew_aware_join(
        catalog.select("row_no", "product_id", failures.alias("found")),
        {"product_id": duplicates},
    )
    problems = F.expr(
        "IF(row_no < last_row_no, array_append(found, 'superseded'), found)"
    )
    return joined.select("row_no", F.explode(problems).alias("problem"), "product_id")


CATALOG_PROBLEMS_SQL = f"""
WITH checked AS (
    SELECT row_no, product_id, [
        if(product_id IS NULL, 'no_product_id', NULL),
        if(product_id IS NOT NULL AND row_no < max(row_no) OVER (PARTITION BY product_id), 'superseded', NULL),
        if(coalesce(image, '') = '', 'no_image', NULL),
        if(image <> '' AND NOT {sql.is_indexable_path("'all_images/' || image")}, 'bad_image_name', NULL),
        if(image <> '' AND product_id IS NOT NULL AND {sql.product_of_name("image")} IS DISTINCT FROM product_id,
           'image_id_mismatch', NULL),
        if({" OR ".join(f"{sql.normalize_text(name)} IS NULL" for name in INFORMATION_FIELDS)}, 'missing_attribute', NULL)
    ] AS problems FROM product_catalog)
SELECT * FROM (SELECT row_no, unnest(problems) AS problem, product_id FROM checked) WHERE problem IS NOT NULL
"""


def validate_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues that would distort each product's status history: duplicates, recounts, nulls and row volume.

    Counts are rolled up by report, then week, then product, so no single task processes all rows of a hot key.
    """
    shop = ShopData(spark, data_dir)
    is_incomplete = F.expr(
        " OR ".join(f"{name} IS NULL" for name in STATUS_COLUMNS)
    ).alias("incomplete")
    report_counts = shop.status.groupBy(
        "product_id", "week_no", "report_no", is_incomplete
    ).count()
    weekly_counts = report_counts.groupBy("product_id", "week_no").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("reports"),
        F.count_if("incomplete").alias("incomplete"),
    )
    product_counts = weekly_counts.groupBy("product_id").agg(
        F.expr("sum(rows) AS n_rows"),
        F.expr("sum(rows - reports) AS n_resent"),
        F.expr("count(week_no) AS n_weeks"),
        F.expr("sum(IF(week_no IS NULL, 0, reports - 1)) AS n_recounts"),
        F.expr("sum(incomplete) AS n_incomplete"),
    )
    flagged = product_counts.join(
        _flag_distinct_products(shop.catalog, "in_catalog"), "product_id", "left"
    )
    return flagged.fillna({"in_catalog": False}).select(
        "product_id", "in_catalog", *product_counts.columns[1:]
    )


STATUS_FEED_REPORT_SQL = """
SELECT product_id, coalesce(product_id IN (SELECT product_id FROM product_catalog), false) AS in_catalog,
       count(*) AS n_rows, count(*) - count(DISTINCT report_no) AS n_resent, count(DISTINCT week_no) AS n_weeks,
       count(DISTINCT report_no) FILTER (week_no IS NOT NULL) - count(DISTINCT week_no) AS n_recounts,
       count(DISTINCT report_no) FILTER (
           week_no IS NULL OR units_sold IS NULL OR units_onhand IS NULL OR status IS NULL OR oos IS NULL
       ) AS n_incomplete
FROM product_status GROUP BY product_id
"""


def reconcile_catalog_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check in both directions that catalog rows and image files match one-to-one, returning a `state` per path."""
    shop = ShopData(spark, data_dir)
    catalog_paths = shop.catalog.groupBy(image_path("image").alias("path")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("product_id").alias("n_products")
    )
    joined = catalog_paths.join(
        shop.files.select("path", is_top_level_image("path").alias("listed")),
        "path",
        "full",
    )
    state = (
        F.when(F.col("path").isNull(), "no_image_name")
        .when(F.col("n_rows") == 0, "no_catalog_row")
        .when(F.col("listed").isNull(), "no_file")
        .when(~F.col("listed"), "not_listed")
        .when(F.col("n_rows") > 1, "repeated")
        .otherwise("matched")
    )
    relevant = joined.filter("n_rows IS NOT NULL OR listed").fillna(
        0, ["n_rows", "n_products"]
    )
    return relevant.select("path", state.alias("state"), "n_rows", "n_products")


CATALOG_FOLDER_MATCH_SQL = f"""
WITH named AS (
    SELECT 'all_images/' || image AS path, count(*) AS n_rows, count(DISTINCT product_id) AS n_products
    FROM product_catalog GROUP BY ALL)
SELECT coalesce(n.path, f.path) AS path,
       CASE WHEN n_rows IS NULL THEN 'no_catalog_row' WHEN n.path IS NULL THEN 'no_image_name'
            WHEN f.path IS NULL THEN 'no_file' WHEN NOT {sql.is_indexable_path("f.path")} THEN 'not_listed'
            WHEN n_rows > 1 THEN 'repeated' ELSE 'matched' END AS state,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_products, 0) AS n_products
FROM named n FULL JOIN image_files f ON n.path = f.path
WHERE n.n_rows IS NOT NULL OR {sql.is_indexable_path("f.path")}
"""


def validate_saved_corpus(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check that the saved corpus has one valid vector and one image per path, and return summary counts.

    With `strict`, raise `CorpusError` if the corpus is not `aligned`.
    """
    shop = ShopData(spark, data_dir)
    validated = with_vector_error(shop.image_vectors).select(
        "path",
        "error",
        F.array_size("embedding").alias("width"),
        is_zero("embedding").alias("zero"),
    )
    non_empty_files = shop.files.filter("octet_length(content) > 0").select(
        "path", F.lit(True).alias("has_file")
    )
    counts = (
        validated.groupBy(*validated.columns)
        .count()
        .join(non_empty_files, "path", "left")
        .selectExpr(
            "coalesce(sum(count), 0) AS n_rows",
            "count(*) AS n_paths",
            "count_if(error = 'no_vector') AS n_null",
            "count_if(error = 'wrong_width') AS n_wrong_width",
            "count_if(error = 'not_finite') AS n_not_finite",
            "count_if(error IS NULL) AS n_usable",
            "count_if(error IS NULL AND zero) AS n_zero",
            "count(has_file) AS n_with_file",
            "min(width) AS min_width",
            "max(width) AS max_width",
        )
    )
    report = counts.selectExpr(
        "*",
        "n_rows = n_paths AND n_paths = n_usable AND n_usable = n_with_file AS aligned",
    )
    if strict:
        report = stage(report).rows
        if not (summary := report.first()).aligned:
            raise CorpusError(f"the saved corpus is not aligned: {summary.asDict()}")
    return report


SAVED_CORPUS_REPORT_SQL = f"""
WITH paths AS (
    SELECT path, count(*) AS n, any_value(len(embedding)) AS width, bool_and({sql.IS_VALID_VECTOR}) AS usable,
           bool_and(list_max(embedding) = 0 AND list_min(embedding) = 0) AS zero,
           path IN (SELECT path FROM image_files WHERE content <> ''::BLOB) AS has_file
    FROM image_vectors GROUP BY path)
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_paths, count(*) FILTER (width IS NULL) AS n_null,
       count(*) FILTER (width <> 128) AS n_wrong_width, count(*) FILTER (width = 128 AND NOT usable) AS n_not_finite,
       count(*) FILTER (usable) AS n_usable, count(*) FILTER (usable AND zero) AS n_zero,
       count(*) FILTER (has_file) AS n_with_file, min(width)::INTEGER AS min_width, max(width)::INTEGER AS max_width,
       n_rows = n_paths AND n_paths = n_usable AND n_usable = n_with_file AS aligned
FROM paths
"""


def unresolved_corpus_entries(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the saved corpus entries whose product lookup would fail at search time, with the `reason`.

    With `strict`, raise `CorpusError` if any entry is unresolved.
    """
    shop = ShopData(spark, data_dir)
    paths = shop.image_vectors.select("path").distinct()
    entries = paths.select(
        "path",
        file_name("path").alias("image_name"),
        product_id_from_path("path").alias("product_id"),
    )
    reported_products = _flag_distinct_products(shop.status, "reported")
    product_flags = _flag_distinct_products(shop.catalog, "in_catalog").join(
        reported_products, "product_id", "left"
    )
    reason = (
        F.when(F.col("product_id").isNull(), "bad_name")
        .when(F.col("in_catalog").isNull(), "no_catalog_row")
        .when(F.col("reported").isNull(), "no_status")
    )
    validated = skew_aware_join(entries, {"product_id": product_flags}).select(
        *entries.columns, reason.alias("reason")
    )
    unresolved = validated.filter("reason IS NOT NULL")
    if strict and (example := unresolved.first()):
        raise CorpusError(
            f"the corpus entry {example.path} does not resolve: {example.reason}"
        )
    return unresolved


UNRESOLVED_ENTRIES_SQL = f"""
WITH entries AS (
    SELECT DISTINCT path, {sql.file_name("path")} AS image_name, {sql.product_of_path("path")} AS product_id
    FROM image_vectors),
judged AS (
    SELECT *, CASE WHEN product_id IS NULL THEN 'bad_name'
                   WHEN NOT EXISTS (FROM product_catalog c WHERE c.product_id = e.product_id) THEN 'no_catalog_row'
                   WHEN NOT EXISTS (FROM product_status s WHERE s.product_id = e.product_id) THEN 'no_status'
              END AS reason
    FROM entries e)
SELECT * FROM judged WHERE reason IS NOT NULL
"""


def saved_corpus_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `action` needed for each path to sync the saved corpus with the catalog and image folder."""
    shop = ShopData(spark, data_dir)
    expected = indexable(shop.files.select("path"), shop.catalog).withColumn(
        "wanted", F.lit(True)
    )
    validated = with_vector_error(shop.image_vectors)
    saved = validated.groupBy("path").agg(
        F.count("*").alias("n_saved"), F.count("error").alias("n_unusable")
    )
    action = (
        F.when(F.col("wanted").isNull(), "drop")
        .when(F.col("n_saved") == 0, "embed")
        .when(F.col("n_unusable") > 0, "redo")
        .otherwise("keep")
    )
    return (
        expected.join(saved, "path", "full")
        .fillna({"n_saved": 0})
        .select("path", action.alias("action"), "n_saved")
    )


SYNC_PLAN_SQL = f"""
WITH wanted AS (
    SELECT path, true AS wanted FROM image_files
    WHERE {sql.is_indexable_path("path")} AND path IN (SELECT 'all_images/' || image FROM product_catalog)),
saved AS (SELECT path, count(*) AS n, bool_and({sql.IS_VALID_VECTOR}) AS usable FROM image_vectors GROUP BY path)
SELECT path, CASE WHEN w.wanted IS NULL THEN 'drop' WHEN n IS NULL THEN 'embed' WHEN usable THEN 'keep'
                  ELSE 'redo' END AS action, coalesce(n, 0) AS n_saved
FROM wanted w FULL JOIN saved USING (path)
"""


def _flag_distinct_products(df: DataFrame, flag_column: str) -> DataFrame:
    return df.select("product_id").distinct().withColumn(flag_column, F.lit(True))
