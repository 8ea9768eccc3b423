"""Search encoded requests and build the JSON responses returned to clients.

Duplicate queries are common, so each distinct query (keyed by `question`) is searched and serialized once,
and the result is then joined back to all matching requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.paths import file_name, product_id_from_path
from shelflens.operators.approximate import DEFAULT_RECALL, CellIndex
from shelflens.operators.catalog import merge_paged_records
from shelflens.operators.nearest import DEFAULT_K, nearest
from shelflens.operators.skew import skew_aware_join, skew_aware_semi_join
from shelflens.sources.staging import Staged, stage

# Maps product record columns to their field names in the response.
_INFO_FIELDS = {
    "information": "Information",
    "image": "Image",
    "week_no": "Week",
    "units_sold": "units_sold",
    "units_onhand": "units_onhand",
    "status": "status",
    "oos": "OOS",
}
_INFO_MODES = {"all": "hits.info", "last": "slice(hits.info, -1, 1)"}
_EMPTY_RESPONSE_JSON = '{"images":[],"bs64_images":[],"info":[]}'


def search_distinct_queries(
    valid_requests: DataFrame,
    corpus: DataFrame | CellIndex,
    k: int = DEFAULT_K,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Return the question, path, score and rank of the top `k` images for each distinct query.

    A DataFrame corpus uses exact search; an index uses approximate search at the target `recall`.
    """
    queries = valid_requests.select("question", "embedding").dropDuplicates(
        ["question"]
    )
    if isinstance(corpus, CellIndex):
        return corpus.search(queries, k, recall, query_key="question")
    return nearest(queries, corpus.select("path", "embedding"), k, query_key="question")


def search_requests(
    valid_requests: DataFrame,
    corpus: DataFrame | CellIndex,
    k: int = DEFAULT_K,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Join each request to its search hits. The requests are read twice, so save or stage them first."""
    hits = search_distinct_queries(valid_requests, corpus, k, recall)
    return skew_aware_join(
        valid_requests.drop("embedding"), {"question": hits}, "inner"
    ).drop("question")


def responses(
    requests: Staged,
    hits: DataFrame,
    images: DataFrame,
    products: DataFrame,
    info: str = "all",
    strict: bool = False,
) -> DataFrame:
    """Return the request_id, error and JSON `response` for each encoded request, built from its query's `hits`.

    :param images: path and bs64 columns. Only images that appear in `hits` are fetched.
    :param products: output of `build_paged_records`. Pages are merged only for products that appear in `hits`.
    :param info: 'all' for one product record per hit, or 'last' for only the last hit's record.
    :param strict: fail on a hit without a product record, instead of writing null for it.
    """
    if info not in _INFO_MODES:
        raise ValueError(f"info must be one of {sorted(_INFO_MODES)}, got {info!r}")
    fields = ", ".join(f"{column} AS {field}" for column, field in _INFO_FIELDS.items())
    staged_hits = stage(
        hits.select(
            "question", "rank", "path", product_id_from_path("path").alias("product_id")
        )
    )
    records = merge_paged_records(
        skew_aware_semi_join(products, "product_id", staged_hits)
    )
    product_info = records.selectExpr("product_id", f"struct({fields}) AS info")
    enriched_hits = skew_aware_join(
        staged_hits, {"product_id": product_info, "path": images.select("path", "bs64")}
    )
    if strict:
        enriched_hits = enriched_hits.withColumn(
            "info", F.coalesce("info", _missing_record_error())
        )

    hit = F.struct("rank", file_name("path").alias("name"), "bs64", "info")
    body = F.expr(
        f"struct(hits.name AS images, hits.bs64 AS bs64_images, {_INFO_MODES[info]} AS info)"
    )
    query_responses = (
        enriched_hits.groupBy("question")
        .agg(F.sort_array(F.collect_list(hit)).alias("hits"))
        .select(
            "question", F.to_json(body, {"ignoreNullFields": "false"}).alias("response")
        )
    )
    joined = skew_aware_join(
        requests.transform(lambda df: df.drop("embedding")),
        {"question": query_responses},
    )
    response = F.when(
        F.col("error").isNull(), F.coalesce("response", F.lit(_EMPTY_RESPONSE_JSON))
    )
    return joined.select("request_id", "error", response.alias("response"))


def _missing_record_error() -> Column:
    return F.raise_error(F.concat(F.lit("no product record for the hit "), "path"))
