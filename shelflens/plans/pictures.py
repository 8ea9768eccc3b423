"""Jobs that process the image store and its incoming archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.paths import IMAGE_FOLDER, is_top_level_image
from shelflens.functions.pictures import JPEG_QUALITY, to_jpeg, rgb_digest
from shelflens.functions.text import to_base64
from shelflens.operators.corpus import UNREADABLE_IMAGE_ERROR, load_catalog_images
from shelflens.operators.store import (
    find_directory_conflicts,
    count_folder_files,
    get_latest_versions,
    overlaid,
    validate_archive_members,
    size_and_digest,
)
from shelflens.plans import sql_terms as sql
from shelflens.sources.archives import archive_members
from shelflens.sources.folders import list_files, read_files, write_files
from shelflens.sources.saved import SavedTable, ScreenedTable
from shelflens.sources.staging import repartition_small_scan, stage
from shelflens.sources.storage import resolve_output_folder
from shelflens.sources.tables import ShopData
from shelflens.sources.zip_files import read_zip_members


def folder_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the image folder's files (recursively), top-level entries and indexable images.

    Differences between the counts indicate subfolders or unexpected files.
    """
    return count_folder_files(ShopData(spark, data_dir).files)


FOLDER_COUNTS_SQL = f"""
SELECT count(*) AS n_files, count(DISTINCT split_part(path, '/', 2)) AS n_entries,
       count(*) FILTER ({sql.is_indexable_path("path")}) AS n_jpg
FROM image_files WHERE starts_with(path, 'all_images/')
"""


def count_stored_files(spark: SparkSession, store_root: str) -> DataFrame:
    """Compute `folder_file_counts` for the filesystem image folder under `store_root`, without opening any files."""
    return count_folder_files(
        list_files(spark, store_root, IMAGE_FOLDER, recursive=True)
    )


def scan_image_folder(spark: SparkSession, store_root: str) -> DataFrame:
    """Return the path, size and SHA-256 of each ``*.jpg`` file in the filesystem image folder under `store_root`.

    Paths are relative to the root, so they match catalog paths wherever the store is mounted.
    """
    image_files = list_files(spark, store_root, IMAGE_FOLDER).filter(
        is_top_level_image("path")
    )
    return read_files(image_files, store_root).select("path", *size_and_digest())


def list_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each delivered archive, including invalid ones, without extracting to the store."""
    members = archive_members(ShopData(spark, data_dir).archives)
    return members.select(
        "archive_path", "member_no", "name", "kind", *size_and_digest()
    )


def unpack_image_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    store_root: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract all valid archives into the store and return its file metadata. Later deliveries take precedence.

    Members are first deduplicated to the latest version per path, so each file is written once, by one task, to
    `store_root` (default ``<out_dir>/store``). Skipped members, such as a file whose path conflicts with a
    delivered directory, are recorded in ``archive_problems``.
    """
    shop = ShopData(spark, data_dir)
    extracted = _unpack_members(
        stage(archive_members(shop.archives)).rows, store_root, out_dir
    )
    return overlaid(shop.files, extracted, *size_and_digest())


def unpack_zip_folder(
    spark: SparkSession,
    zip_folder: str,
    *,
    store_root: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract the ``*.zip`` files in `zip_folder` and return metadata for the files written.

    Archives whose names sort later take precedence. Use this for archives too large for a binary column, as
    each is extracted by multiple tasks. Otherwise it behaves like `unpack_image_archives`.
    """
    archives = list_files(spark, zip_folder).filter(F.col("path").endswith(".zip"))
    extracted = _unpack_members(
        read_zip_members(archives, zip_folder), store_root, out_dir
    )
    return extracted.select("path", *size_and_digest(), "archive_path")


def decode_images_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and hash every stored file to identify readable images and pixel-identical duplicates."""
    files = repartition_small_scan(
        ShopData(spark, data_dir).files.select("path", "content")
    )
    return files.select("path", rgb_digest("content").alias("picture")).select(
        "path",
        F.col("picture").isNotNull().alias("readable"),
        "picture.width",
        "picture.height",
        F.lower(F.hex("picture.digest")).alias("rgb_sha256"),
    )


def reencode_corpus_jpeg(
    spark: SparkSession,
    data_dir: str,
    *,
    quality: int = JPEG_QUALITY,
    out_dir: str | None = None,
) -> DataFrame:
    """Save every corpus image as a base64-encoded RGB JPEG, so clients get one format regardless of the source."""
    shop = ShopData(spark, data_dir)
    converted = load_catalog_images(shop.files, shop.catalog).select(
        "path", to_jpeg("content", quality).alias("picture")
    )
    encoded = converted.select(
        "path",
        "picture.width",
        "picture.height",
        to_base64("picture.jpeg").alias("bs64"),
        F.when(F.col("picture").isNull(), UNREADABLE_IMAGE_ERROR)
        .when(F.col("picture.jpeg").isNull(), "too_large")
        .alias("error"),
    )
    return (
        ScreenedTable(spark, f"{resolve_output_folder(spark, out_dir)}/corpus_jpeg")
        .replace(encoded)
        .accepted()
    )


def _unpack_members(
    members: DataFrame, store_root: str | None, out_dir: str | None
) -> DataFrame:
    """Write the latest version of each file in the staged `members`, record errors, and return the written files.

    Deduplication and conflict detection use only metadata, so file contents are not shuffled if few members are dropped.
    """
    spark = members.sparkSession
    members = validate_archive_members(members)
    output_root = resolve_output_folder(spark, out_dir)
    valid_files = members.filter("error IS NULL")
    key_cols = ["archive_path", "member_no", "path"]
    metadata = stage(valid_files.select(*key_cols, "delivered_at")).rows
    latest = stage(get_latest_versions(metadata).select(key_cols)).rows
    conflicts = stage(find_directory_conflicts(latest))
    skipped = stage(
        metadata.join(
            latest.join(conflicts.for_join, "path", "left_anti"), key_cols, "left_anti"
        )
    )
    files_to_write = valid_files.join(skipped.for_join, key_cols, "left_anti")

    failed_writes = write_files(files_to_write, store_root or f"{output_root}/store")
    unwritable = latest.join(
        failed_writes.rows.union(conflicts.rows), "path"
    ).selectExpr(*key_cols, "'unwritable_name'")
    errors = (
        members.filter("error IS NOT NULL").select(*key_cols, "error").union(unwritable)
    )
    SavedTable(spark, f"{output_root}/archive_problems").replace(errors)
    return files_to_write.join(failed_writes.for_join, "path", "left_anti")
