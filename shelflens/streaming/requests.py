"""Streaming jobs for search requests. Each is counted once, no matter how late it or a duplicate arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.nearest import DEFAULT_K
from shelflens.operators.requests import validate_requests
from shelflens.operators.skew import prefilter_by_keys
from shelflens.plans.saved_tables import open_upsert_table
from shelflens.plans.scoring import open_bundle
from shelflens.sources.saved import SavedTable
from shelflens.sources.staging import stage
from shelflens.sources.storage import resolve_output_folder
from shelflens.sources.tables import ShopData
from shelflens.streaming.runner import Pace, deduplicate_stream, stream_into_table

_TRAFFIC_AGGREGATES = {
    "n_requests": "count(*)",
    "n_text": "count_if(route = 'text')",
    "n_image": "count_if(route = 'image')",
    "n_errors": "count(error)",
}


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    info: str = "all",
    bundle_dir: str | None = None,
    pace: Pace = Pace(),
    out_dir: str | None = None,
) -> DataFrame:
    """Append a JSON response or an error to ``streamed_responses`` for each incoming request.

    Responses match the batch scorer's and use the same saved bundle. Requests are encoded map-side and
    deduplicated against the saved responses, so the stream is stateless and never shuffles image data.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    bundle = open_bundle(ShopData(spark, data_dir), bundle_dir, output_folder)
    table = SavedTable(spark, f"{output_folder}/streamed_responses")

    def score_batch(requests_df: DataFrame) -> DataFrame:
        encoded_requests = bundle.encode(requests_df)
        if table.exists():
            min_id, max_id = encoded_requests.rows.agg(
                F.min("request_id"), F.max("request_id")
            ).first()
            existing_ids_df = (
                table.read()
                .select("request_id")
                .filter(F.col("request_id").between(min_id, max_id))
            )
            encoded_requests = stage(
                encoded_requests.rows.join(
                    prefilter_by_keys(existing_ids_df, "request_id", encoded_requests),
                    "request_id",
                    "left_anti",
                )
            )
        return bundle.respond(encoded_requests, k, info)

    stream_into_table(
        table, pace.read(spark, data_dir, "search_requests"), score_batch, pace
    )
    return table.read()


def stream_request_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: Pace = Pace(),
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain daily counts of text, image and failed requests in ``request_traffic``, including late arrivals.

    Requests are validated map-side, so the deduplication shuffle carries no image data.
    """

    def aggregate_daily_counts(requests_df: DataFrame) -> DataFrame:
        grouped_by_day = requests_df.groupBy(F.to_date("received_at").alias("day"))
        return grouped_by_day.agg(
            *(F.expr(expr).alias(name) for name, expr in _TRAFFIC_AGGREGATES.items())
        )

    table = open_upsert_table(
        spark, resolve_output_folder(spark, out_dir), "request_traffic"
    )
    validated_df = validate_requests(
        pace.read(spark, data_dir, "search_requests")
    ).drop("text", "picture")
    stream_into_table(
        table,
        deduplicate_stream(validated_df, "request_id"),
        aggregate_daily_counts,
        pace,
        stateful=True,
    )
    return table.read()
