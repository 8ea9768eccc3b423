"""Jobs that search catalog images using text or image queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.encoders import Encoder, EncoderChoice, choose_encoder
from shelflens.functions.text import normalize_words, to_base64
from shelflens.operators.approximate import DEFAULT_RECALL, CellIndex
from shelflens.operators.bundle import SearchBundle, get_encoder_and_embeddings
from shelflens.operators.corpus import build_corpus_vectors, embed_images
from shelflens.operators.nearest import DEFAULT_K, nearest
from shelflens.operators.requests import (
    MAX_TEXT_QUERY_LENGTH,
    validate_requests,
    distinct_encoded,
    embed_requests,
)
from shelflens.operators.responses import search_requests
from shelflens.operators.skew import skew_aware_join
from shelflens.operators.store import get_delivered_images, indexable
from shelflens.plans.corpus import build_search_corpus
from shelflens.sources.saved import SavedTable, ScreenedTable
from shelflens.sources.staging import run_concurrently, repartition_small_scan, stage
from shelflens.sources.storage import resolve_output_folder
from shelflens.sources.tables import DATABASE_PREFIX, ShopData


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct request as a text or image query, and set `error` for invalid requests."""
    requests = validate_requests(
        repartition_small_scan(
            ShopData(spark, data_dir).requests.select("request_id", "text")
        )
    )
    return requests.select(
        "request_id",
        "route",
        F.length("text").alias("n_chars"),
        "error",
        F.octet_length("picture").cast("bigint").alias("n_bytes"),
        F.sha2("picture", 256).alias("sha256"),
    ).distinct()


def encode_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: EncoderChoice = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Embed text and image requests in the corpus vector space as ``encoded_requests``, quarantining invalid ones."""
    shop = ShopData(spark, data_dir)
    valid_requests = save_encoded_requests(shop, choose_encoder(shop, encoder), out_dir)
    return valid_requests.select("request_id", "route", "embedding")


def search_by_text_or_image(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    encoder: EncoderChoice = None,
    bundle_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the paths of the `k` most similar catalog images for each valid request.

    Invalid requests are written to the ``encoded_requests`` quarantine with their error.
    """
    shop = ShopData(spark, data_dir)
    model, corpus = get_encoder_and_embeddings(shop, encoder, bundle_dir)
    hits = search_requests(save_encoded_requests(shop, model, out_dir), corpus, k)
    return hits.select("request_id", "rank", "path", "score")


def search_saved_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    corpus: str | None = None,
    encoder: EncoderChoice = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the top `k` images per valid request from a saved corpus, without reading the store, catalog or stock.

    `corpus` is a saved table's directory or ``database:<name>.<table>``. If it contains only paths and embeddings,
    `bs64` is null in the results. It defaults to ``<out_dir>/search_corpus``, which is built first if missing.
    Invalid requests are written to the ``encoded_requests`` quarantine with their error.
    """
    shop = ShopData(spark, data_dir)
    output_root = resolve_output_folder(spark, out_dir)
    model = choose_encoder(shop, encoder)
    location = corpus or f"{output_root}/search_corpus"
    if not corpus and not SavedTable(spark, location).exists():
        build_search_corpus(spark, data_dir, encoder=model, out_dir=output_root)
    if location.startswith(DATABASE_PREFIX):
        corpus_df = spark.table(location.removeprefix(DATABASE_PREFIX))
    else:
        corpus_df = SavedTable(spark, location).read()

    vectors = repartition_small_scan(
        corpus_df.select("path", "embedding").filter("embedding IS NOT NULL")
    )
    hits = search_requests(save_encoded_requests(shop, model, output_root), vectors, k)
    if "bs64" not in corpus_df.columns:
        return hits.selectExpr(
            "request_id", "rank", "path", "score", "string(NULL) AS bs64"
        )
    return skew_aware_join(hits, {"path": corpus_df.select("path", "bs64")}).select(
        "request_id", "rank", "path", "score", "bs64"
    )


def replay_requests_before_release(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    encoder: EncoderChoice = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Report how each valid request's top `k` hits would `change` if the delivered images were released.

    The store and saved corpora are not modified. Images unaffected by a delivery (nearly all of them)
    are embedded and searched only once for both the old and new corpus.
    """
    shop = ShopData(spark, data_dir)
    model = choose_encoder(shop, encoder)
    valid_requests, delivered = run_concurrently(
        spark,
        lambda: save_encoded_requests(shop, model, out_dir),
        lambda: stage(
            embed_images(
                get_delivered_images(shop.archives, shop.catalog), model
            ).select("path", "embedding")
        ),
    )
    replaced_paths = delivered.transform(
        lambda df: df.selectExpr("path", "'old' AS shelf")
    ).for_join
    existing = (
        build_corpus_vectors(shop.files, shop.catalog, model)
        .join(replaced_paths, "path", "left")
        .fillna({"shelf": "both"})
    )
    combined_corpus = existing.unionByName(
        delivered.rows.dropna().withColumn("shelf", F.lit("new"))
    )
    queries = valid_requests.select("question", "embedding").dropDuplicates(
        ["question"]
    )
    hits = nearest(queries, combined_corpus, k, query_key="question", per="shelf")
    sorted_hits_expr = F.expr(
        "sort_array(collect_list(struct(-score, path, score, shelf))) AS hits"
    )
    ranked_hits = hits.groupBy("question").agg(sorted_hits_expr)

    def build_top_k_expr(version: str) -> str:
        return f"slice(filter(coalesce(hits, array()), hit -> hit.shelf IN ('both', '{version}')), 1, {k}) AS {version}"

    change_expr = """
        CASE WHEN old.path = new.path THEN 'same' WHEN sort_array(old.path) = sort_array(new.path) THEN 'reordered'
             ELSE 'different' END AS change
    """
    request_hits = skew_aware_join(
        valid_requests.select("request_id", "question"), {"question": ranked_hits}
    )
    return request_hits.selectExpr(
        "request_id", build_top_k_expr("old"), build_top_k_expr("new")
    ).selectExpr(
        "request_id",
        change_expr,
        *(f"{version}.path AS {version}_paths" for version in ("old", "new")),
        *(f"get({version}.score, 0) AS {version}_score" for version in ("old", "new")),
    )


def approx_request_search(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    recall: float = DEFAULT_RECALL,
    encoder: EncoderChoice = None,
    bundle_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run an approximate nearest-neighbour search for each valid request by probing a few index cells.

    Use this when the request table and corpus are both too large for exact search. `recall` is the target
    fraction of exact hits to find. The bundle's index is reused if it has one.
    """
    shop = ShopData(spark, data_dir)
    if bundle_dir and encoder is None:
        bundle = SearchBundle.load(spark, bundle_dir)
        model, get_index = bundle.encoder, bundle.cell_index
    else:
        model, corpus = get_encoder_and_embeddings(shop, encoder, bundle_dir)
        get_index = partial(CellIndex.build, corpus)
    valid_requests, index = run_concurrently(
        spark, lambda: save_encoded_requests(shop, model, out_dir), get_index
    )
    return search_requests(valid_requests, index, k, recall).select(
        "request_id", "rank", "path", "score"
    )


def search_one_text(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str | bytes = "Kid's shoes",
    k: int = DEFAULT_K,
    encoder: EncoderChoice = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Run a single query against the full corpus and return the top `k` images, base64-encoded for display.

    `query` can be text, raw image bytes, or a base64-encoded image as sent by a client.
    """
    shop = ShopData(spark, data_dir)
    model, corpus = get_encoder_and_embeddings(shop, encoder, bundle_dir)
    query_df = spark.range(1, numPartitions=1).toDF("query_id")
    if isinstance(query, str):
        encoded_query = embed_requests(query_df.withColumn("text", F.lit(query)), model)
    else:
        encoded_query = embed_images(
            query_df.withColumn("content", F.lit(query)), model
        )
    error_expr = F.raise_error(
        F.concat(F.lit("the query cannot be searched with: "), "error")
    )
    query_vector = encoded_query.select(
        "query_id", F.coalesce("embedding", error_expr).alias("embedding")
    )
    hits = nearest(query_vector, corpus, k)
    if bundle_dir:
        results = skew_aware_join(
            hits,
            {
                "path": SearchBundle.load(spark, bundle_dir).corpus.select(
                    "path", "bs64"
                )
            },
        )
    else:
        results = skew_aware_join(
            hits, {"path": shop.files.select("path", "content")}
        ).withColumn("bs64", to_base64("content"))
    return results.select("rank", "path", "score", "bs64")


def precompute_frequent_query_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    n_texts: int = 100,
    k: int = DEFAULT_K,
    encoder: EncoderChoice = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Precompute hits for the `n_texts` most frequent text queries so they can be served from a cache."""
    shop = ShopData(spark, data_dir)
    model, corpus = get_encoder_and_embeddings(shop, encoder, bundle_dir)
    text_requests = shop.requests.filter(F.length("text") <= MAX_TEXT_QUERY_LENGTH)
    normalized = (
        text_requests.select("request_id", normalize_words("text").alias("query_text"))
        .filter("query_text <> ''")
        .distinct()
    )
    query_counts = normalized.groupBy("query_text").agg(
        F.count("*").alias("n_requests")
    )
    top_queries = query_counts.orderBy(F.desc("n_requests"), "query_text").limit(
        n_texts
    )
    queries = model.embed_texts(top_queries, "query_text", "embedding")
    hits = nearest(queries, corpus, k, query_key="query_text")
    return hits.select("query_text", "rank", "n_requests", "path", "score")


def match_unindexed_images(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    encoder: EncoderChoice = None,
) -> DataFrame:
    """Suggest matching catalog items for each readable image that is in the store but not in the corpus."""
    shop = ShopData(spark, data_dir)
    images = embed_images(
        repartition_small_scan(shop.files.select("path", "content")),
        choose_encoder(shop, encoder),
    )
    vectors = images.filter("error IS NULL").select(
        "path", "embedding", F.sha2("content", 256).alias("digest")
    )
    corpus_paths = indexable(shop.files.select("path"), shop.catalog).withColumn(
        "in_corpus", F.lit(True)
    )
    flagged = stage(vectors.join(corpus_paths, "path", "left")).rows

    unindexed = flagged.filter("in_corpus IS NULL").selectExpr(
        "path AS stray_path", "embedding", "digest AS stray_digest"
    )
    hits = nearest(
        unindexed,
        flagged.filter("in_corpus").drop("in_corpus"),
        k,
        query_key="stray_path",
    )
    return hits.selectExpr(
        "stray_path", "rank", "path", "score", "digest = stray_digest AS same_bytes"
    )


def save_encoded_requests(
    shop: ShopData, encoder: Encoder, out_dir: str | None
) -> DataFrame:
    """Write ``encoded_requests``, quarantining invalid rows, and return the valid requests read back from it."""
    table = ScreenedTable(
        shop.spark, f"{resolve_output_folder(shop.spark, out_dir)}/encoded_requests"
    )
    return table.replace(
        distinct_encoded(shop.requests.select("request_id", "text"), encoder)
    ).accepted()
