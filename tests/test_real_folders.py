"""Tests for jobs that read files from disk. All files, including corrupt ones, are synthetic."""

import zipfile
import zlib

from pyspark.sql import functions as F

from shelflens.plans import pictures
from shelflens.sources.folders import list_files
from shelflens.sources.saved import SavedTable
from shelflens.sources.zip_files import read_zip_members
from tests.support.checks import (
    assert_matches_sql,
    assert_dataframe_rows,
    read_files_recursively,
)
from tests.support.made_up import START_TIME, make_archive, write_shop_tables
from tests.support.plain import is_corpus_image, read_archive_members, sha256


def write_file_tree(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_folder_scan_and_counts_match_table_source(spark, awkward, tmp_path):
    root = write_file_tree(tmp_path / "the [store] 100%", awkward.files)
    assert_dataframe_rows(
        pictures.scan_image_folder(spark, root),
        "path string, size bigint, sha256 string",
        [
            (path, len(content), sha256(content))
            for path, content in awkward.files.items()
            if is_corpus_image(path)
        ],
    )
    assert_matches_sql(
        pictures.count_stored_files(spark, root), awkward, pictures.FOLDER_COUNTS_SQL
    )


def test_missing_folder_is_treated_as_empty(spark, tmp_path):
    assert pictures.scan_image_folder(spark, str(tmp_path)).count() == 0
    assert_dataframe_rows(
        pictures.count_stored_files(spark, str(tmp_path)), None, [(0, 0, 0)]
    )


def test_unpack_zip_folder_matches_table_source(spark, shop, tmp_path):
    sorted_archives = sorted(
        shop.rows("image_archives"),
        key=lambda row: (row.delivered_at, row.archive_path),
    )
    zip_names = {
        row.archive_path: f"{i:05d}.zip" for i, row in enumerate(sorted_archives)
    }
    input_dir = write_file_tree(
        tmp_path / "inbox",
        {zip_names[row.archive_path]: row.content for row in sorted_archives}
        | {"note.txt": b"x"},
    )

    result = pictures.unpack_zip_folder(spark, input_dir, out_dir=str(tmp_path))

    latest_versions = {path: versions[-1] for path, versions in shop.deliveries.items()}
    assert_dataframe_rows(
        result,
        "path string, size bigint, sha256 string, archive_path string",
        [
            (path, len(content), sha256(content), zip_names[source])
            for path, (source, content) in latest_versions.items()
        ],
    )
    assert read_files_recursively(tmp_path / "store") == {
        path: content for path, (_, content) in latest_versions.items()
    }
    broken_df = (
        SavedTable(spark, f"{tmp_path}/archive_problems")
        .read()
        .filter("error = 'broken_archive'")
    )
    expected = [
        (zip_names[row.archive_path],)
        for row in sorted_archives
        if read_archive_members(row.content) is None
    ]
    assert_dataframe_rows(broken_df.select("archive_path"), None, expected)


def test_unpack_reports_only_written_files_and_prefers_directories_on_conflict(
    spark, tmp_path
):
    members = [
        ("a", b"file"),
        ("a/b.jpg", b"kept"),
        ("c/d/e", b"kept"),
        ("c/d", b"file"),
        ("x" * 300, b"too long"),
    ]
    input_dir = write_file_tree(tmp_path / "inbox", {"1.zip": make_archive(*members)})
    result = pictures.unpack_zip_folder(spark, input_dir, out_dir=str(tmp_path))
    assert (
        {row.path for row in result.collect()}
        == read_files_recursively(tmp_path / "store").keys()
        == {"a/b.jpg", "c/d/e"}
    )
    errors_df = SavedTable(spark, f"{tmp_path}/archive_problems").read()
    assert_dataframe_rows(
        errors_df.select("path", "error"),
        None,
        [(name, "unwritable_name") for name in ("a", "c/d", "x" * 300)],
    )


def test_single_zip_file_is_split_across_partitions(spark, tmp_path):
    files = [(f"all_images/{i}.jpg", str(i).encode() * 50) for i in range(400)]
    root = write_file_tree(
        tmp_path, {"all.zip": make_archive(*files, compression=zipfile.ZIP_BZIP2)}
    )
    members_df = read_zip_members(list_files(spark, root), root)
    assert_dataframe_rows(members_df.select("name", "content"), None, files)
    assert (
        members_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 150
    )


def test_archive_larger_than_batch_is_read_atomically(spark, tmp_path):
    padding_members = [(f"{i}.bin", bytes(3 * 2**20)) for i in range(4)]
    valid_archive = make_archive(*padding_members, ("last.txt", b"last"))
    checksum = zlib.crc32(b"last").to_bytes(4, "little")
    rows = [
        ("sound.zip", START_TIME, valid_archive),
        ("damaged.zip", START_TIME, valid_archive.replace(checksum, bytes(4))),
    ]
    members_df = pictures.list_archive_members(
        spark, write_shop_tables(tmp_path, image_archives=rows)
    )
    kind_counts_df = members_df.groupBy("archive_path", "kind").count()
    assert_dataframe_rows(
        kind_counts_df, None, [("sound.zip", "file", 5), ("damaged.zip", "broken", 1)]
    )
