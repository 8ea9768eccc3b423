"""Test input schema validation and the import of a shop's exports into the declared schemas."""

import csv
import io
import re
from datetime import datetime

import numpy as np
import pytest

from shelflens.functions.jpeg import encode_jpegs
from shelflens.plans import catalog, imports, validation
from shelflens.schemas import SchemaError, enforce_schema
from shelflens.sources.saved import SavedTable
from shelflens.sources.storage import unique_name
from tests.support.checks import (
    assert_dataframe_rows,
    decode_in_jvm,
    collect_rows,
    settings,
)
from tests.support.made_up import GREY, RGBA, png, write_shop_tables
from tests.support.plain import pixels_of

# A synthetic export with a duplicate product ID.
CATALOG_CSV = """\
ProductId,Gender,Category,SubCategory,ProductType,Colour,Usage,ProductTitle,Image,ImageURL
7,Girls,Apparel,Topwear,Tops,White,Casual,Old title,7.jpg,
3,Men,Footwear,Shoes,Boots,Black,Formal,"12"" boot,
two lines",3.jpg,https://shop.example/3.jpg
7,Girls,Apparel,Topwear,Tops,Red,Casual,New title,7.jpg,
"""


def test_schema_error_lists_every_mismatch(spark, awkward, tmp_path):
    df = spark.read.parquet(f"{awkward.folder}/product_catalog.parquet").drop("colour")
    df.withColumn("product_id", df.product_id.cast("string")).write.parquet(
        f"{tmp_path}/product_catalog.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="column product_id is string, expected bigint; column colour is missing",
    ):
        validation.validate_catalog(spark, str(tmp_path))


def test_schema_accepts_narrower_integers_tz_aware_timestamps_and_extra_columns(spark):
    df = spark.sql(
        "SELECT 1 AS Request_ID, TIMESTAMP '2025-03-01 23:30:00Z' AS received_at, 'a' AS text, 0 AS extra"
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        schema = "request_id bigint, received_at timestamp_ntz, text string"
        assert_dataframe_rows(
            enforce_schema(df, "search_requests"),
            schema,
            [(1, datetime(2025, 3, 1, 23, 30), "a")],
        )


@pytest.mark.parametrize("in_database", [False, True], ids=["folder", "database"])
def test_exports_are_enriched_in_source_row_order(spark, tmp_path, in_database):
    database = unique_name("shop")
    data_dir = f"database:{database}" if in_database else str(tmp_path)
    spark.sql(f"CREATE DATABASE {database}")
    (tmp_path / "catalog.csv").write_text(CATALOG_CSV)
    reports = [
        (7, 2, 5, 0, "sold out", 1),
        (3, 1, None, 4, "in stock", 0),
        (7, 1, 9, 5, "in stock" * 500, 0),
    ]
    export_df = spark.createDataFrame(
        reports, ["ProductId", "Week", "units_sold", "units_onhand", "status", "OOS"]
    )
    export_df.write.saveAsTable(f"{database}.stock")

    imports.import_catalog(spark, str(tmp_path / "catalog.csv"), data_dir)
    imports.import_status(spark, f"database:{database}.stock", data_dir)

    products_df = catalog.load_product_lookup(spark, data_dir)
    assert_dataframe_rows(
        products_df.select(
            "product_id",
            "information.ProductTitle",
            "information.Usage",
            "week_no",
            "units_sold",
        ),
        None,
        [
            (7, "New title", "Casual", [2, 1], [5, 9]),
            (3, '12" boot,\ntwo lines', "Formal", [1], [None]),
        ],
    )


def test_csv_import_preserves_order_and_edge_cases_and_quarantines_malformed_rows(
    spark, tmp_path
):
    header = CATALOG_CSV.splitlines()[0]
    long_field = '""x' * 50_000
    first_csv = f'\ufeff{header}\r\n007,NA,null, a ,"",,\\,"say ""é"",\r\nok\n","{long_field}",\r\n\r\n""\r\n1,2\r\n'
    second_csv = f'"ImageURL",{header.removesuffix(",ImageURL")}\n\nurl,{"9" * 19},,,,,,,,\n{"," * 10}\n,"5\n",,,,,,,,end'
    folder = write_shop_tables(
        tmp_path,
        catalog_exports=[
            (10, second_csv.encode()),
            (3, header.encode()),
            (-2, first_csv.encode()),
        ],
    )
    assert sorted(
        collect_rows(
            imports.import_catalog_exports(spark, folder, out_dir=f"{tmp_path}/out")
        )
    ) == [
        (
            1,
            7,
            "NA",
            "null",
            " a ",
            "",
            None,
            "\\",
            'say "é",\r\nok\n',
            '"x' * 50_000,
            None,
        ),
        (2, *[None] * 9, "url"),
        (3, *[None] * 8, "end", None),
    ]
    quarantine_df = SavedTable(
        spark, f"{tmp_path}/out/catalog_export_quarantine"
    ).read()
    assert_dataframe_rows(
        quarantine_df.drop("error"),
        None,
        [(-2, 2, '""'), (-2, 3, "1,2"), (10, 2, "," * 10)],
    )


def test_sample_export_parsing_matches_stdlib_csv_reader(spark, open_shop):
    shop = open_shop("sf0.01")
    files = [
        content.as_py().decode("utf-8-sig")
        for content in shop.arrow("catalog_exports").sort_by("file_no")["content"]
    ]
    records = [
        row
        for file in files
        for row in list(csv.reader(io.StringIO(file, newline="")))[1:]
        if len(row) == 10
    ]
    expected = [
        (int(key) if re.fullmatch("[0-9]{1,18}", key) else None, *rest)
        for key, *rest in records
    ]
    rows = sorted(
        collect_rows(imports.import_catalog_exports(spark, shop.folder).fillna(""))
    )
    assert rows == [(row_no, *record) for row_no, record in enumerate(expected, 1)]


def test_csv_import_accepts_empty_input_but_rejects_missing_header_columns(
    spark, open_shop, tmp_path
):
    assert imports.import_catalog_exports(spark, open_shop("empty").folder).count() == 0
    header = CATALOG_CSV.splitlines()[0].replace("Colour", "Shade")
    with pytest.raises(
        SchemaError, match="the header of file 4 lacks the columns Colour"
    ):
        imports.import_catalog_exports(
            spark, write_shop_tables(tmp_path, catalog_exports=[(4, header.encode())])
        )


def test_request_import_reads_text_from_first_column(spark, tmp_path):
    spark.createDataFrame(
        [("red shoes", 1), (None, 2)], "question string, text int"
    ).createOrReplaceTempView("asked")
    requests_df = imports.import_requests(spark, "database:asked", str(tmp_path))
    assert_dataframe_rows(
        requests_df.filter("received_at IS NOT NULL").drop("received_at"),
        None,
        [(1, "red shoes"), (2, None)],
    )


def test_image_folder_import_preserves_decoded_pixels(spark, tmp_path):
    pixels = np.random.default_rng(0).integers(0, 256, (9, 14, 4), np.uint8)
    (jpeg,) = encode_jpegs(pixels[None, ..., :3], 90)
    files = {
        "1 + é%20.jpg": jpeg,
        "2.jpg": png(pixels[..., :1], GREY),
        "3.jpg": png(pixels, RGBA),
        "4.jpg": b"junk",
    }
    files |= {"5.jpg": b"", "_6.jpg": files["3.jpg"]}
    (tmp_path / "all_images" / "sub").mkdir(parents=True)
    for name, content in (files | {"sub/5.jpg": jpeg}).items():
        (tmp_path / "all_images" / name).write_bytes(content)

    converted_df = imports.import_image_folder(
        spark, str(tmp_path), str(tmp_path / "converted"), as_png=True
    )
    paths, contents = zip(*sorted(collect_rows(converted_df.select("path", "content"))))
    assert list(paths) == [f"all_images/{name}" for name in files]
    expected = [
        *decode_in_jvm(spark, tmp_path / "jvm", [jpeg]),
        pixels[..., [0, 0, 0]],
        pixels[..., :3],
        None,
    ]
    expected += [None, pixels[..., :3]]
    assert all(map(np.array_equal, map(pixels_of, contents), expected))

    raw_df = imports.import_image_folder(
        spark, str(tmp_path), str(tmp_path / "unchanged")
    )
    expected_raw = [
        (f"all_images/{name}", content)
        for name, content in (files | {"sub/5.jpg": jpeg}).items()
    ]
    assert_dataframe_rows(raw_df.select("path", "content"), None, expected_raw)
