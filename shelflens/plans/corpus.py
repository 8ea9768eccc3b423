"""Jobs that build and refresh the search corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.encoders import EncoderChoice, choose_encoder
from shelflens.functions.paths import IMAGE_FOLDER, is_top_level_image, image_path
from shelflens.functions.pictures import rgb_digest
from shelflens.functions.vectors import divide_vector, norm
from shelflens.operators.corpus import (
    load_catalog_images,
    corpus_entries,
    require_aligned,
    embed_catalog_images,
)
from shelflens.operators.numbering import add_row_numbers
from shelflens.operators.saved_vectors import deduplicate_valid_vectors
from shelflens.operators.skew import skew_aware_semi_join
from shelflens.operators.store import (
    get_delivered_images,
    existing_picture_paths,
    indexable,
    overlaid,
)
from shelflens.plans import sql_terms as sql
from shelflens.plans.saved_tables import open_upsert_table
from shelflens.sources.database import Database, TableExistsError
from shelflens.sources.folders import list_files, read_files
from shelflens.sources.saved import SavedTable, ScreenedTable
from shelflens.sources.staging import stage
from shelflens.sources.storage import resolve_output_folder, unique_name
from shelflens.sources.tables import ShopData


def build_image_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    overwrite: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the ``image_paths`` table: one path for each catalog row whose image file exists.

    The `database` is created if it does not exist, with a generated name if none is given. The job fails if the
    table already exists, unless `overwrite` is set.
    """
    shop = ShopData(spark, data_dir)
    paths = existing_picture_paths(shop.catalog, shop.files)
    return _open_database(spark, database, out_dir).save(
        paths, "image_paths", overwrite
    )


IMAGE_PATHS_SQL = f"""
SELECT path FROM product_catalog JOIN image_files ON path = 'all_images/' || image WHERE {sql.is_indexable_path("path")}
"""


def build_image_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: EncoderChoice = None,
    database: str | None = None,
    overwrite: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Embed each catalog image once and write the ``image_embeddings`` table.

    Unreadable files go to ``image_embeddings_quarantine``. See `build_image_paths` for `database` and
    `overwrite`.
    """
    shop = ShopData(spark, data_dir)
    db = _open_database(spark, database, out_dir)
    db.check_free("image_embeddings", overwrite)
    db.check_free("image_embeddings_quarantine", overwrite)
    embeddings = stage(
        embed_catalog_images(shop.files, shop.catalog, choose_encoder(shop, encoder))
    ).rows
    db.save(
        embeddings.filter("error IS NOT NULL").select("path", "error"),
        "image_embeddings_quarantine",
        overwrite,
    )
    return db.save(
        embeddings.filter("error IS NULL").select("path", "embedding"),
        "image_embeddings",
        overwrite,
    )


def build_search_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: EncoderChoice = None,
    most_unreadable: float = 1.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``search_corpus``, one row of path, embedding and base64 per image, then read it back and validate it.

    Unreadable files are quarantined. The job fails if the fraction of unreadable files exceeds `most_unreadable`.
    """
    shop = ShopData(spark, data_dir)
    entries = corpus_entries(
        load_catalog_images(shop.files, shop.catalog), choose_encoder(shop, encoder)
    )
    table = ScreenedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/search_corpus"
    ).replace(entries)
    require_aligned(table.read(), most_unreadable)
    return table.accepted()


def build_corpus_from_folder(
    spark: SparkSession,
    data_dir: str,
    store_root: str,
    *,
    encoder: EncoderChoice = None,
    most_unreadable: float = 1.0,
    overwrite: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``search_corpus`` directly from the image folder under `store_root`, without importing it first.

    Returns every catalog image found there with its `state`: saved, or quarantined if unreadable. The job fails if
    the corpus exists and `overwrite` is not set, or if the fraction of unreadable files exceeds `most_unreadable`.
    """
    shop = ShopData(spark, data_dir)
    table = ScreenedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/search_corpus"
    )
    if table.exists() and not overwrite:
        raise TableExistsError(
            f"the corpus {table.path} exists; pass overwrite=True to replace it"
        )
    images = read_files(
        indexable(list_files(spark, store_root, IMAGE_FOLDER), shop.catalog), store_root
    )
    entries = table.replace(
        corpus_entries(images.select("path", "content"), choose_encoder(shop, encoder))
    ).read()
    require_aligned(entries, most_unreadable)
    return entries.selectExpr(
        "path",
        "nvl2(error, 'quarantined', 'saved') AS state",
        "embedding",
        "nvl2(error, NULL, bs64) AS bs64",
    )


def refresh_corpus_from_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: EncoderChoice = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Sync ``delivered_corpus`` with the image store after applying the delivered archives.

    Returns the change that the deliveries made to each path. If the table does not exist, it is first built from the
    store. Only images whose content differs from the saved version are embedded and written, and paths no longer in
    the store or the catalog are marked with tombstones.
    """
    shop = ShopData(spark, data_dir)
    model = choose_encoder(shop, encoder)
    table = open_upsert_table(
        spark, resolve_output_folder(spark, out_dir), "delivered_corpus"
    )
    stored = load_catalog_images(shop.files, shop.catalog).withColumn(
        "sha256", F.sha2("content", 256)
    )
    delivered = stage(
        get_delivered_images(shop.archives, shop.catalog).withColumn(
            "sha256", F.sha2("content", 256)
        )
    ).rows
    existing = (
        table.ensure(lambda: corpus_entries(stored, model))
        .read()
        .filter("sha256 IS NOT NULL")
    )

    # Detect changes by hash so that only the content of changed images is shuffled.
    versions = stored.selectExpr("path", "sha256 AS before").join(
        delivered.select("path", "sha256"), "path", "full"
    )
    versions = stage(versions.withColumn("sha256", F.coalesce("sha256", "before"))).rows
    changed = stage(
        versions.select("path", "sha256").join(
            existing, ["path", "sha256"], "left_anti"
        )
    )
    images = overlaid(
        *(skew_aware_semi_join(df, "path", changed) for df in (stored, delivered)),
        "content",
        "sha256",
    )
    tombstones = existing.join(versions, "path", "left_anti").selectExpr(
        "path", "'removed' AS error"
    )
    table.upsert(
        corpus_entries(images.drop("archive_path"), model).unionByName(
            tombstones, allowMissingColumns=True
        )
    )

    affected_paths = stage(
        versions.filter("before IS DISTINCT FROM sha256").select("path")
    )
    originals = skew_aware_semi_join(stored, "path", affected_paths).withColumn(
        "was_served", rgb_digest("content").isNotNull()
    )
    prior_state = affected_paths.rows.join(
        originals.select("path", "was_served"), "path", "left"
    ).fillna({"was_served": False})
    change_expr = """
        CASE WHEN error IS NOT NULL THEN if(was_served, 'deleted', NULL) WHEN was_served IS NULL THEN 'unchanged'
             WHEN was_served THEN 'updated' ELSE 'inserted' END AS change
    """
    return (
        table.read()
        .join(prior_state, "path", "left")
        .selectExpr("path", change_expr, "embedding")
        .dropna(subset="change")
    )


def assign_corpus_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs from 0 to indexable files in catalog order, for clients that look up images by position."""
    shop = ShopData(spark, data_dir)
    catalog_paths = shop.catalog.groupBy(image_path("image").alias("path")).agg(
        F.min("row_no").alias("first_row_no")
    )
    images = catalog_paths.join(
        shop.files.filter(is_top_level_image("path")), "path", "left_semi"
    )
    return add_row_numbers(images, "first_row_no", "corpus_id")


CORPUS_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY min(row_no)) - 1 AS corpus_id, path, min(row_no) AS first_row_no
FROM product_catalog JOIN image_files ON path = 'all_images/' || image
WHERE {sql.is_indexable_path("path")} GROUP BY path
"""


def normalize_vectors(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each saved vector's norm and unit vector to ``unit_vectors``, so cosine similarity is a dot product."""
    with_norm = deduplicate_valid_vectors(
        ShopData(spark, data_dir).image_vectors
    ).withColumn("norm", norm("embedding"))
    normalized = with_norm.select(
        "path", "norm", divide_vector("embedding", F.col("norm")).alias("unit_vector")
    )
    return (
        SavedTable(spark, f"{resolve_output_folder(spark, out_dir)}/unit_vectors")
        .replace(normalized)
        .read()
    )


UNIT_VECTORS_SQL = f"""
WITH {sql.CORPUS}
SELECT path, length AS norm, list_transform(vector, lambda x: if(length > 0, x / length, 0)) AS unit_vector
FROM corpus
"""


def _open_database(
    spark: SparkSession, name: str | None, out_dir: str | None
) -> Database:
    name = name or unique_name("shelflens")
    return Database(spark, name, f"{resolve_output_folder(spark, out_dir)}/{name}")
