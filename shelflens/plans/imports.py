"""Jobs that ingest a shop's table exports and image folder into the input tables in `data_dir`.

A `source` is ``database:<name>.<table>``, a ``.csv`` file or folder with a header, or Parquet. Each job fails
if its table already exists, and otherwise returns the written table. Rows are numbered from 1 in source order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.paths import IMAGE_FOLDER
from shelflens.operators.numbering import add_row_numbers
from shelflens.sources.csv_exports import parse_csv_records
from shelflens.sources.exports import POSITION, read_export, rename_and_cast_columns
from shelflens.sources.folders import list_files, read_files, read_images_as_png
from shelflens.sources.saved import SavedTable
from shelflens.sources.storage import resolve_output_folder
from shelflens.sources.tables import create_table, read_table

# Expected columns of a catalog CSV export.
_CATALOG_CSV_COLUMNS = "ProductId,Gender,Category,SubCategory,ProductType,Colour,Usage,ProductTitle,Image,ImageURL".split(
    ","
)


def import_catalog(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Import a catalog with columns such as ProductId, SubCategory and ImageURL, numbering its rows in order."""
    catalog = rename_and_cast_columns(read_export(spark, source), "product_catalog")
    return create_table(
        _ensure_row_numbers(catalog, "row_no"), data_dir, "product_catalog"
    )


def import_catalog_exports(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the CSV files in the ``catalog_exports`` table into a new ``product_catalog`` in `out_dir`, keeping order.

    Product IDs that are not 1 to 18 digits are set to null. Records with the wrong number of fields are written to
    ``catalog_export_quarantine`` along with their file number.
    """
    output_path = resolve_output_folder(spark, out_dir)
    records = parse_csv_records(
        read_table(spark, data_dir, "catalog_exports"), _CATALOG_CSV_COLUMNS
    )
    malformed = records.filter("error IS NOT NULL").select(
        "file_no", "record_no", "line", "error"
    )
    SavedTable(spark, f"{output_path}/catalog_export_quarantine").replace(malformed)
    valid = records.filter("error IS NULL").select(
        *_CATALOG_CSV_COLUMNS, F.struct("file_no", "record_no").alias(POSITION)
    )
    valid = valid.withColumn(
        "ProductId",
        F.when(F.col("ProductId").rlike(r"\A[0-9]{1,18}\z"), F.col("ProductId")),
    )
    return create_table(
        _ensure_row_numbers(
            rename_and_cast_columns(valid, "product_catalog"), "row_no"
        ),
        output_path,
        "product_catalog",
    )


def import_status(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Import stock reports with columns such as ProductId, Week and OOS.

    If the source has no `reported_at` column, it defaults to the current timestamp.
    """
    reports = rename_and_cast_columns(read_export(spark, source), "product_status")
    timestamped = _with_default_column(reports, "reported_at", F.current_timestamp())
    return create_table(
        _ensure_row_numbers(timestamped, "report_no"), data_dir, "product_status"
    )


def import_requests(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Import search requests from the first column of a payload, regardless of its name.

    If the source has no `received_at` column, it defaults to the current timestamp.
    """
    payload = read_export(spark, source)
    requests = payload.select(
        payload[0].alias("text"),
        POSITION,
        *({"received_at"} & set(payload.columns[1:])),
    )
    timestamped = _with_default_column(
        rename_and_cast_columns(requests, "search_requests"),
        "received_at",
        F.current_timestamp(),
    )
    return create_table(
        _ensure_row_numbers(timestamped, "request_id"), data_dir, "search_requests"
    )


def import_image_folder(
    spark: SparkSession, store_root: str, data_dir: str, *, as_png: bool = False
) -> DataFrame:
    """Load the image folder under `store_root` into ``image_files``, which is much faster to read than small files.

    If `as_png` is set, top-level images are converted to PNG during import, so a JPEG store can be searched
    without Pillow. The converted images are several times larger.
    """
    if as_png:
        files = read_images_as_png(spark, store_root, IMAGE_FOLDER)
    else:
        files = read_files(
            list_files(spark, store_root, IMAGE_FOLDER, recursive=True), store_root
        )
    return create_table(files, data_dir, "image_files")


def _ensure_row_numbers(df: DataFrame, name: str) -> DataFrame:
    return (
        df
        if name in df.columns
        else add_row_numbers(df, POSITION, name).withColumn(name, F.col(name) + 1)
    )


def _with_default_column(df: DataFrame, name: str, default: Column) -> DataFrame:
    return df if name in df.columns else df.withColumn(name, default)
