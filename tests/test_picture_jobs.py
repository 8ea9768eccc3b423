import base64

import numpy as np

from shelflens.plans import pictures
from shelflens.sources.saved import SavedTable, ScreenedTable
from tests.support.checks import (
    assert_dataframe_rows,
    assert_rows_equal,
    decode_in_jvm,
    read_files_recursively,
    collect_rows,
)
from tests.support.made_up import (
    START_TIME,
    make_archive,
    make_catalog_row,
    png,
    write_shop_tables,
)
from tests.support.plain import read_archive_members, pixels_of, sha256


def test_decoded_pixels_match_reference_decoder(spark, shop):
    def expected_metadata(content):
        pixels = pixels_of(content)
        return (
            (False, None, None, None)
            if pixels is None
            else (True, *pixels.shape[1::-1], sha256(pixels.tobytes()))
        )

    assert_dataframe_rows(
        pictures.decode_images_rgb(spark, shop.folder),
        "path string, readable boolean, width int, height int, rgb_sha256 string",
        [(path, *expected_metadata(content)) for path, content in shop.files.items()],
    )


def test_archive_listing_includes_all_members_and_broken_or_empty_archives(spark, shop):
    expected = []
    for row in shop.rows("image_archives"):
        members = read_archive_members(row.content)
        if not members:
            expected.append(
                (
                    row.archive_path,
                    0,
                    None,
                    "broken" if members is None else "empty",
                    None,
                    None,
                )
            )
        for member_no, (name, kind, content) in enumerate(members or [], start=1):
            expected.append(
                (row.archive_path, member_no, name, kind, len(content), sha256(content))
            )
    schema = "archive_path string, member_no int, name string, kind string, size bigint, sha256 string"
    assert_dataframe_rows(
        pictures.list_archive_members(spark, shop.folder), schema, expected
    )


def test_unpack_keeps_latest_version_of_each_path(spark, shop, tmp_path):
    archive_by_path = {
        path: versions[-1][0] for path, versions in shop.deliveries.items()
    }
    assert_dataframe_rows(
        pictures.unpack_image_archives(spark, shop.folder, out_dir=str(tmp_path)),
        "path string, size bigint, sha256 string, archive_path string",
        [
            (path, len(content), sha256(content), archive_by_path.get(path))
            for path, content in shop.unpacked_files.items()
        ],
    )
    assert read_files_recursively(tmp_path / "store") == {
        path: shop.unpacked_files[path] for path in archive_by_path
    }


def test_unpack_overwrites_partial_files_and_rejects_path_traversal(
    spark, awkward, tmp_path
):
    root = tmp_path / "mount" / "store"
    out_dir = str(tmp_path / "out")
    (root / "all_images").mkdir(parents=True)
    (root / "all_images" / "4.jpg").write_bytes(b"half written" * 1000)

    pictures.unpack_image_archives(
        spark, awkward.folder, store_root=str(root), out_dir=out_dir
    )

    expected_files = {
        f"store/{path}": versions[-1][1]
        for path, versions in awkward.deliveries.items()
    }
    assert read_files_recursively(tmp_path / "mount") == expected_files
    error_counts_df = (
        SavedTable(spark, f"{out_dir}/archive_problems").read().groupBy("error").count()
    )
    assert_dataframe_rows(
        error_counts_df, None, [("broken_archive", 3), ("unsafe_name", 5)]
    )


def test_unpack_records_unwritable_names(spark, tmp_path):
    long_name = "x" * 300
    archive = make_archive(
        (long_name, b"too long"),
        ("link/escape.txt", b"through a link"),
        ("fine.txt", b"fine"),
    )
    shop_dir = write_shop_tables(
        tmp_path / "shop", image_archives=[("a.zip", START_TIME, archive)]
    )
    (tmp_path / "elsewhere").mkdir()
    (tmp_path / "store").mkdir()
    (tmp_path / "store" / "link").symlink_to(tmp_path / "elsewhere")

    pictures.unpack_image_archives(spark, shop_dir, out_dir=str(tmp_path))

    assert read_files_recursively(tmp_path / "store") == {"fine.txt": b"fine"}
    assert read_files_recursively(tmp_path / "elsewhere") == {}
    errors_df = (
        SavedTable(spark, f"{tmp_path}/archive_problems").read().select("path", "error")
    )
    assert_dataframe_rows(
        errors_df,
        None,
        [(long_name, "unwritable_name"), ("link/escape.txt", "unwritable_name")],
    )


def compute_jpeg_errors(spark, shop, out_dir):
    """Return each JPEG's mean absolute error against the source pixels, using the JVM decoder."""
    result = pictures.reencode_corpus_jpeg(spark, shop.folder, out_dir=str(out_dir))
    rows = collect_rows(result, "path string, width int, height int, bs64 string")
    source_pixels = {
        path: pixels_of(shop.files[path]).astype(int) for path in shop.corpus.names
    }
    assert_rows_equal(
        [row[:3] for row in rows],
        [(path, *pixels.shape[1::-1]) for path, pixels in source_pixels.items()],
    )
    decoded = decode_in_jvm(
        spark,
        out_dir / "jpegs",
        [base64.b64decode(row[3], validate=True) for row in rows],
    )
    return [
        np.abs(pixels - source_pixels[row[0]]).mean()
        for row, pixels in zip(rows, decoded, strict=True)
    ]


def test_catalog_jpeg_error_is_within_tolerance(spark, open_shop, tmp_path):
    errors = compute_jpeg_errors(spark, open_shop("sf0.01"), tmp_path)
    assert np.mean(errors) <= 10 and max(errors) <= 20


def test_jpeg_encoding_handles_noise_and_quarantines_unreadable_files(
    spark, awkward, tmp_path
):
    assert max(compute_jpeg_errors(spark, awkward, tmp_path)) <= 25
    quarantined_df = (
        ScreenedTable(spark, f"{tmp_path}/corpus_jpeg").quarantined().select("path")
    )
    assert_dataframe_rows(quarantined_df, None, zip(awkward.unreadable))


def test_image_exceeding_max_jpeg_width_is_quarantined(spark, tmp_path):
    wide_image = "all_images/1.jpg", START_TIME, png(np.zeros((1, 2**16, 3), int))
    shop_dir = write_shop_tables(
        tmp_path,
        product_catalog=[make_catalog_row(1, 1, "1.jpg")],
        image_files=[wide_image],
    )
    assert pictures.reencode_corpus_jpeg(spark, shop_dir, out_dir=shop_dir).count() == 0
    assert_dataframe_rows(
        ScreenedTable(spark, f"{shop_dir}/corpus_jpeg").quarantined().select("error"),
        None,
        [("too_large",)],
    )
