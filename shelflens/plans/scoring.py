"""Jobs that publish search bundles and use them to batch-score requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelflens.encoders import EncoderChoice, choose_encoder
from shelflens.functions.paths import file_name, product_id_from_path
from shelflens.operators.bundle import SearchBundle
from shelflens.operators.catalog import enriched
from shelflens.operators.corpus import corpus_entries
from shelflens.operators.nearest import DEFAULT_K
from shelflens.operators.requests import distinct_encoded
from shelflens.operators.responses import search_distinct_queries
from shelflens.operators.skew import get_latest_per_key, skew_aware_join
from shelflens.operators.store import (
    existing_picture_paths,
    get_latest_versions,
    overlaid,
    screened_members,
)
from shelflens.sources.saved import SavedTable, ScreenedTable, appended
from shelflens.sources.staging import run_concurrently, repartition_small_scan
from shelflens.sources.storage import (
    resolve_output_folder,
    read_manifest,
    write_manifest,
)
from shelflens.sources.tables import ShopData


def publish_search_bundle(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: EncoderChoice = None,
    indexed: bool = False,
    jpeg_quality: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the encoder, corpus and product lookup as ``bundle``, then reload it and return summary statistics.

    The counts and totals make it easy to compare two releases. If `indexed` is set, the bundle includes an index
    for approximate scoring. If `jpeg_quality` is set, responses contain JPEGs regardless of the stored format.
    """
    shop = ShopData(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/bundle"
    SearchBundle.publish(
        shop, choose_encoder(shop, encoder), path, indexed, jpeg_quality
    )
    bundle = SearchBundle.load(spark, path)

    def summarize(
        artifact: str, df: DataFrame, count_expr: str, size_expr: str, array_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{artifact}' AS artifact",
            f"count({count_expr}) AS n_rows",
            f"coalesce(sum({size_expr}), 0) AS n_values",
            f"coalesce(sum(aggregate({array_col}, 0L, (sum, x) -> sum + coalesce(bigint(x), 0))), 0) AS total",
        )

    return appended(
        [
            summarize(
                "encoder",
                bundle.encoder.weight_rows(spark),
                "*",
                "size(weights)",
                "weights",
            ),
            summarize("corpus", bundle.corpus, "*", "octet_length(bs64)", "embedding"),
            summarize(
                "products",
                bundle.products,
                "DISTINCT product_id",
                "size(units_sold)",
                "units_sold",
            ),
        ]
    )


def open_bundle(shop: ShopData, bundle_dir: str | None, out_dir: str) -> SearchBundle:
    """Load the bundle from `bundle_dir` if given. Otherwise use ``<out_dir>/bundle``, publishing it if missing."""
    path = bundle_dir or f"{out_dir}/bundle"
    if not bundle_dir and not SearchBundle.exists(shop.spark, path):
        SearchBundle.publish(shop, choose_encoder(shop, None), path)
    return SearchBundle.load(shop.spark, path)


def score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    info: str = "all",
    strict: bool = False,
    recall: float | None = None,
    bundle_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Save each distinct request's top `k` images and their product records as JSON in ``responses``.

    Scoring uses a saved bundle; see `open_bundle`. Invalid requests get an `error` instead of a response.
    If `strict` is set, a hit without a product record fails the job. If `recall` is set, the search is
    approximate and finds about that fraction of the exact hits.
    """
    shop = ShopData(spark, data_dir)
    output_root = resolve_output_folder(spark, out_dir)
    responses = open_bundle(shop, bundle_dir, output_root).score(
        shop.requests, k, info, strict, recall
    )
    return SavedTable(spark, f"{output_root}/responses").replace(responses).read()


def score_requests_last_info(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    bundle_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score requests for clients that expect only the last hit's product record."""
    return score_requests(
        spark, data_dir, k=k, info="last", bundle_dir=bundle_dir, out_dir=out_dir
    )


def rebuild_and_score(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    encoder: EncoderChoice = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline from the raw tables: extract, match, embed, enrich and score all requests.

    Each stage is checkpointed under ``rebuild``, and invalid rows are quarantined. To resume an interrupted
    run, rerun the job with the same `out_dir`; completed stages are skipped.
    """
    shop = ShopData(spark, data_dir)
    rebuild_dir = f"{resolve_output_folder(spark, out_dir)}/rebuild"
    archives = shop.archives
    files = shop.files
    catalog = shop.catalog
    status = shop.status
    requests = shop.requests
    model = choose_encoder(shop, encoder)
    _ensure_matching_run_inputs(
        spark, rebuild_dir, {"data_dir": data_dir, "k": k, "encoder": model.kind}
    )

    def checkpoint(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return SavedTable(spark, f"{rebuild_dir}/{name}").ensure(build).read()

    def checkpoint_with_quarantine(
        name: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        return ScreenedTable(spark, f"{rebuild_dir}/{name}").ensure(build).accepted()

    def run_image_stages() -> DataFrame:
        members = checkpoint_with_quarantine(
            "archive_members", lambda: screened_members(archives)
        )
        store = checkpoint(
            "unpacked_store",
            lambda: overlaid(files, get_latest_versions(members), "content"),
        )
        paths = checkpoint(
            "image_paths", lambda: existing_picture_paths(catalog, store)
        )
        images = repartition_small_scan(store.select("path", "content")).join(
            paths.distinct(), "path", "left_semi"
        )
        return checkpoint_with_quarantine(
            "search_corpus", lambda: corpus_entries(images, model)
        )

    corpus, enriched_catalog, encoded_requests = run_concurrently(
        spark,
        run_image_stages,
        lambda: checkpoint("enriched_catalog", lambda: enriched(catalog, status)),
        lambda: checkpoint_with_quarantine(
            "encoded_requests", lambda: distinct_encoded(requests, model)
        ),
    )
    return checkpoint(
        "hits",
        lambda: _get_enriched_hits(encoded_requests, corpus, enriched_catalog, k),
    )


def _get_enriched_hits(
    requests: DataFrame, corpus: DataFrame, records: DataFrame, k: int
) -> DataFrame:
    product_exprs = (
        "information.ProductTitle AS product_title",
        "bigint(size(week_no)) AS n_reports",
    )
    products = get_latest_per_key(
        records.selectExpr("product_id", "row_no", *product_exprs),
        ["product_id"],
        ["row_no"],
    )
    derived_cols = {
        "product_id": product_id_from_path("path"),
        "image_name": file_name("path"),
    }
    query_hits = skew_aware_join(
        search_distinct_queries(requests, corpus, k).withColumns(derived_cols),
        {"product_id": products},
    )
    request_hits = skew_aware_join(
        requests.select("request_id", "question"), {"question": query_hits}, "inner"
    )
    return request_hits.select(
        "request_id", "rank", "image_name", "score", "product_title", "n_reports"
    )


def _ensure_matching_run_inputs(spark: SparkSession, folder: str, run: dict) -> None:
    """Prevent a run from resuming from checkpoints built with different inputs."""
    manifest = read_manifest(spark, folder)
    if manifest is None:
        write_manifest(spark, folder, {"run": run}, after=None)
    elif manifest["run"] != run:
        raise ValueError(
            f"{folder} holds the stages of another run, {manifest['run']}; choose a new out_dir"
        )
