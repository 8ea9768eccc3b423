"""Semantic search with a pre-trained neural model. See `shelflens.encoders.neural` for the model directory."""

from pyspark.sql import DataFrame, SparkSession

from shelflens.encoders import Encoder, NeuralEncoder
from shelflens.operators.corpus import embed_catalog_images
from shelflens.operators.nearest import DEFAULT_K
from shelflens.operators.responses import search_requests
from shelflens.plans.request_search import save_encoded_requests
from shelflens.sources.saved import ScreenedTable
from shelflens.sources.storage import (
    get_current_release,
    new_release,
    resolve_output_folder,
)
from shelflens.sources.tables import ShopData


def neural_image_embeddings(
    spark: SparkSession, data_dir: str, model_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Embed every catalog image with the model in `model_dir`, and save the embeddings as ``neural_corpus``.

    The model is saved alongside the embeddings so that requests are always encoded with the same model.
    Unreadable files are quarantined.
    """
    shop = ShopData(spark, data_dir)
    model = NeuralEncoder(spark, model_dir)
    with new_release(
        spark, f"{resolve_output_folder(spark, out_dir)}/neural_corpus"
    ) as release_dir:
        model.save(spark, f"{release_dir}/encoder")
        table = ScreenedTable(spark, f"{release_dir}/vectors").replace(
            embed_catalog_images(shop.files, shop.catalog, model)
        )
    return table.accepted()


def neural_request_search(
    spark: SparkSession, data_dir: str, out_dir: str, *, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top `k` images for each valid request from the ``neural_corpus`` saved in `out_dir`.

    Invalid requests are written to the ``encoded_requests`` quarantine with their error.
    """
    release_dir = get_current_release(spark, f"{out_dir}/neural_corpus")
    valid_requests = save_encoded_requests(
        ShopData(spark, data_dir),
        Encoder.load(spark, f"{release_dir}/encoder"),
        out_dir,
    )
    hits = search_requests(
        valid_requests, ScreenedTable(spark, f"{release_dir}/vectors").accepted(), k
    )
    return hits.select("request_id", "rank", "path", "score")
