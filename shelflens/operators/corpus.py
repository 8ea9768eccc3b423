"""Build the search corpus: catalog images with their embeddings and a base64 copy for display."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.encoders.base import Encoder
from shelflens.functions.paths import (
    file_name,
    is_top_level_image,
    product_id_from_path,
)
from shelflens.functions.pictures import to_jpeg
from shelflens.functions.text import to_base64
from shelflens.operators.skew import is_broadcastable
from shelflens.operators.store import indexable, get_catalog_paths
from shelflens.sources.staging import repartition_small_scan, stage

UNREADABLE_IMAGE_ERROR = "unreadable_picture"
CORPUS_COLUMNS = ["path", "image_name", "product_id", "embedding", "bs64"]


class CorpusError(RuntimeError):
    """Raised when a corpus fails validation and cannot be served."""


def load_catalog_images(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the path and content of the indexable files, repartitioned for parallel image processing."""
    return filter_catalog_images(
        repartition_small_scan(files.select("path", "content")), catalog
    )


def filter_catalog_images(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter to the indexable `files`, avoiding a shuffle of their content where possible.

    A small catalog is broadcast. A large one is first anti-joined on paths alone, and if only a few files are
    unreferenced, their paths are broadcast instead. Otherwise, the files are shuffled once.
    """
    if not is_broadcastable(catalog.select("image")):
        image_files = files.filter(is_top_level_image("path"))
        unmatched = stage(
            image_files.select("path").join(
                get_catalog_paths(catalog).distinct(), "path", "left_anti"
            )
        )
        if unmatched.fits_broadcast:
            return image_files.join(F.broadcast(unmatched.rows), "path", "left_anti")
    return indexable(files, catalog)


def embed_images(images: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the `embedding` of each row's `content`, and an `error` if the image is unreadable."""
    vectors = encoder.embed_pictures(images, "content", "embedding")
    return vectors.withColumn(
        "error", F.when(F.col("embedding").isNull(), UNREADABLE_IMAGE_ERROR)
    )


def embed_catalog_images(
    files: DataFrame, catalog: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return the path, embedding and error of every indexable file.

    Joining files to a large catalog requires a shuffle, so in that case the join runs after embedding.
    This embeds a few unreferenced files unnecessarily but avoids shuffling the image bytes.
    """
    if is_broadcastable(catalog.select("image")):
        return embed_images(load_catalog_images(files, catalog), encoder).drop(
            "content"
        )
    image_files = repartition_small_scan(
        files.select("path", "content").filter(is_top_level_image("path"))
    )
    return indexable(embed_images(image_files, encoder).drop("content"), catalog)


def build_corpus_vectors(
    files: DataFrame, catalog: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return the path and embedding of every indexable file that is a readable image."""
    return (
        embed_catalog_images(files, catalog, encoder)
        .filter("error IS NULL")
        .drop("error")
    )


def corpus_entries(
    images: DataFrame, encoder: Encoder, jpeg_quality: int | None = None
) -> DataFrame:
    """Derive the corpus columns and an `error` from path and content, passing through any extra columns.

    All data for an image is in one row, so paths, embeddings and images cannot get out of sync. `bs64`
    holds the original bytes, or the image re-encoded as an RGB JPEG if `jpeg_quality` is set.
    """
    extra_cols = [name for name in images.columns if name not in ("path", "content")]
    display_image = (
        "content"
        if jpeg_quality is None
        else F.coalesce(to_jpeg("content", jpeg_quality)["jpeg"], "content")
    )
    derived_cols = {
        "image_name": file_name("path"),
        "product_id": product_id_from_path("path"),
        "bs64": to_base64(display_image),
    }
    return (
        embed_images(images, encoder)
        .withColumns(derived_cols)
        .select(*CORPUS_COLUMNS, *extra_cols, "error")
    )


def require_aligned(entries: DataFrame, max_error_rate: float = 1.0) -> None:
    """Validate that entries without an `error` each have a unique path, an image and an embedding of the same size.

    Raises CorpusError if not, or if the fraction of entries with an error exceeds `max_error_rate`. Tolerated errors
    are counted and logged.
    """
    valid_exprs = (
        f"if(error IS NULL, {name}, NULL) AS {name}"
        for name in ("path", "embedding", "bs64")
    )
    agg_exprs = (
        "count_if(error IS NULL) AS rows",
        "count(DISTINCT path) AS paths",
        "count(embedding) AS embeddings",
        "count(bs64) AS pictures",
        "min(array_size(embedding)) AS min_width",
        "max(array_size(embedding)) AS max_width",
        "count(error) AS unreadable",
    )
    counts = entries.selectExpr("error", *valid_exprs).selectExpr(*agg_exprs).first()
    if len(set(counts[:4])) > 1 or counts.min_width != counts.max_width:
        raise CorpusError(f"the corpus is not aligned: {counts.asDict()}")
    if counts.unreadable:
        message = f"{counts.unreadable} of {counts.unreadable + counts.rows} catalog pictures are unreadable"
        if counts.unreadable > max_error_rate * (counts.unreadable + counts.rows):
            raise CorpusError(message)
        logging.getLogger(__name__).log(
            logging.INFO if counts.rows else logging.WARNING, message
        )
