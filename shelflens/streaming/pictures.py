"""Streaming ingestion of image archives, image files and embedding vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.encoders import EncoderChoice, choose_encoder
from shelflens.functions.paths import IMAGE_FOLDER, is_top_level_image
from shelflens.operators.corpus import corpus_entries, filter_catalog_images
from shelflens.operators.nearest import DEFAULT_K, nearest
from shelflens.operators.saved_vectors import (
    get_searchable_vectors,
    filter_valid_queries,
)
from shelflens.operators.store import (
    indexable,
    newest_versions_and_problems,
    screened_members,
    size_and_digest,
)
from shelflens.plans import sql_terms as sql
from shelflens.plans.saved_tables import open_upsert_table
from shelflens.sources.folders import list_files, read_files
from shelflens.sources.saved import ScreenedTable
from shelflens.sources.staging import stage
from shelflens.sources.storage import resolve_output_folder
from shelflens.sources.tables import ShopData
from shelflens.streaming.runner import Pace, poll_into_table, stream_into_table


def stream_unpack_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = Pace(),
    out_dir: str | None = None,
) -> DataFrame:
    """Extract incoming archives into ``delivered_files``, keeping the latest version of each file.

    Versions are ordered by delivery time, not processing time. Corrupt archives and unsafe members are quarantined.
    """
    table = open_upsert_table(
        spark, resolve_output_folder(spark, out_dir), "delivered_files"
    )
    archives_df = pace.read(spark, data_dir, "image_archives")
    stream_into_table(
        table,
        archives_df,
        lambda batch_df: newest_versions_and_problems(
            stage(screened_members(batch_df)).rows
        ),
        pace,
    )
    return table.accepted().select(
        "path", "archive_path", *size_and_digest(), "n_versions"
    )


def stream_embed_new_images(
    spark: SparkSession,
    data_dir: str,
    *,
    store_root: str | None = None,
    encoder: EncoderChoice = None,
    pace: Pace = Pace(),
    out_dir: str | None = None,
) -> DataFrame:
    """Embed incoming catalog images and append them to ``streamed_corpus``, once per path.

    The source is the image_files table, or the image folder under `store_root` if given. The folder is polled
    and anti-joined against the corpus because Spark's file stream source skips some file names. Unreadable
    files are quarantined.
    """
    shop = ShopData(spark, data_dir)
    model = choose_encoder(shop, encoder)
    catalog_df = shop.catalog
    table = ScreenedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/streamed_corpus"
    )

    def embed_new_files() -> DataFrame:
        paths_df = indexable(list_files(spark, store_root, IMAGE_FOLDER), catalog_df)
        new_paths_df = (
            paths_df.join(table.read(), "path", "left_anti")
            if table.exists()
            else paths_df
        )
        return corpus_entries(
            read_files(new_paths_df, store_root).select("path", "content"), model
        )

    if store_root:
        poll_into_table(table, embed_new_files, pace)
    else:
        files_df = (
            pace.read(spark, data_dir, "image_files")
            .filter(is_top_level_image("path"))
            .select("path", "content")
        )
        stream_into_table(
            table,
            files_df,
            lambda batch_df: corpus_entries(
                filter_catalog_images(batch_df, catalog_df), model
            ),
            pace,
        )
    return table.accepted().select("path", "image_name", "embedding", "bs64")


def stream_standing_queries(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    pace: Pace = Pace(),
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the top `k` hits for each saved query in ``standing_hits`` as vectors are added to the corpus.

    Only new vectors are searched, since the global top-k is a subset of the saved top-k and the new batch's top-k.
    """
    queries = stage(
        filter_valid_queries(ShopData(spark, data_dir).query_vectors).withColumn(
            "k", F.lit(k)
        )
    )
    table = open_upsert_table(
        spark, resolve_output_folder(spark, out_dir), "standing_hits"
    )
    stream_into_table(
        table,
        pace.read(spark, data_dir, "image_vectors"),
        lambda batch_df: nearest(queries, get_searchable_vectors(batch_df), k),
        pace,
    )
    return table.read().select("query_id", "rank", "path", "score")


STANDING_HITS_SQL = f"WITH {sql.SCORED} SELECT query_id, {sql.RANK} AS rank, path, score FROM scored QUALIFY rank <= 3"
