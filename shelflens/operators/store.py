"""Select indexable files from the image store and apply updates from delivered archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.paths import (
    strip_image_folder,
    is_in_image_folder,
    is_top_level_image,
    image_path,
)
from shelflens.operators.skew import get_latest_per_key, skew_aware_join
from shelflens.sources.archives import archive_members


def get_catalog_paths(catalog: DataFrame) -> DataFrame:
    """Return the image `path` for each catalog row with a non-null image name."""
    return catalog.filter("image IS NOT NULL").select(image_path("image").alias("path"))


def indexable(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter `files` to top-level images referenced by the catalog. Repeated references don't duplicate rows."""
    return files.filter(is_top_level_image("path")).join(
        get_catalog_paths(catalog).distinct(), "path", "left_semi"
    )


def existing_picture_paths(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Return one `path` for each catalog row that references a top-level image in `files`."""
    return skew_aware_join(
        get_catalog_paths(catalog),
        {"path": files.filter(is_top_level_image("path")).select("path")},
        "inner",
    )


def count_folder_files(files: DataFrame) -> DataFrame:
    """Count the image folder's files at any depth (n_files), direct entries (n_entries) and top-level images (n_jpg)."""
    return files.filter(is_in_image_folder("path")).agg(
        F.count("*").alias("n_files"),
        F.count_distinct(F.substring_index(strip_image_folder("path"), "/", 1)).alias(
            "n_entries"
        ),
        F.count_if(is_top_level_image("path")).alias("n_jpg"),
    )


def screened_members(archives: DataFrame) -> DataFrame:
    """Return the files in `archives`, along with rows whose `error` is 'broken_archive' or 'unsafe_name'."""
    return validate_archive_members(archive_members(archives))


def validate_archive_members(members: DataFrame) -> DataFrame:
    """Convert archive members to file rows with a `path`, setting `error` on those that can't be extracted."""
    members = members.filter("kind IN ('file', 'broken', 'unsafe')")
    error = F.expr(
        "CASE kind WHEN 'broken' THEN 'broken_archive' WHEN 'unsafe' THEN 'unsafe_name' END"
    )
    return (
        members.withColumn("error", error)
        .drop("kind")
        .withColumnRenamed("name", "path")
    )


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return the latest delivered version of each path, by extraction order.

    `n_versions` counts all versions. For incremental updates, union the result with later files and call this again.
    """
    with_counts = (
        files
        if "n_versions" in files.columns
        else files.withColumn("n_versions", F.lit(1))
    )
    order_by = ["delivered_at", "archive_path", "member_no"]
    return get_latest_per_key(
        with_counts, ["path"], order_by, F.sum("n_versions").alias("n_versions")
    )


def newest_versions_and_problems(members: DataFrame) -> DataFrame:
    """Apply `get_latest_versions` to the valid members and union the result with all error rows."""
    errors = members.filter("error IS NOT NULL")
    return get_latest_versions(members.filter("error IS NULL")).unionByName(
        errors, allowMissingColumns=True
    )


def get_delivered_images(archives: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the path, content and archive_path of the latest delivered version of each indexable file."""
    members = indexable(screened_members(archives).filter("error IS NULL"), catalog)
    return get_latest_versions(members).select("path", "content", "archive_path")


def find_directory_conflicts(files: DataFrame) -> DataFrame:
    """Find file paths that are also directories of other files. A path can't be both; the directory takes precedence."""
    depths = "sequence(1, regexp_count(path, '/'))"
    parent_dirs = files.filter(F.col("path").contains("/")).selectExpr(
        "path", f"explode({depths}) AS depth"
    )
    parent_dirs = parent_dirs.selectExpr(
        "substring_index(path, '/', depth) AS path"
    ).distinct()
    return files.select("path").join(parent_dirs, "path", "left_semi")


def overlaid(files: DataFrame, updates: DataFrame, *columns: Column | str) -> DataFrame:
    """Upsert `updates` into `files` by path, returning path, `columns` and archive_path (null for unchanged files)."""
    unchanged = files.select("path", *columns).join(
        updates.select("path"), "path", "left_anti"
    )
    return updates.select("path", *columns, "archive_path").unionByName(
        unchanged, allowMissingColumns=True
    )


def size_and_digest() -> list[Column]:
    """Return `size` and `sha256` expressions for the `content` column."""
    return [
        F.octet_length("content").cast("bigint").alias("size"),
        F.sha2("content", 256).alias("sha256"),
    ]
