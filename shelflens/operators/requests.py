"""Routing, validation and embedding of text and base64 image search requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.encoders.base import Encoder
from shelflens.functions.pictures import rgb_digest
from shelflens.functions.text import clean_base64, from_base64
from shelflens.sources.staging import repartition_small_scan

# Requests with more characters than this are treated as base64-encoded images.
MAX_TEXT_QUERY_LENGTH = 512


def with_route(requests: DataFrame) -> DataFrame:
    """Add a `route` for each `text` and, for image requests, the decoded bytes as `picture`."""
    route = F.when(F.length("text") > MAX_TEXT_QUERY_LENGTH, "image").when(
        F.col("text").isNotNull(), "text"
    )
    routed = requests.withColumns(
        {"route": route, "_digits": F.when(route == "image", clean_base64("text"))}
    )
    return routed.withColumn("picture", from_base64("_digits")).drop("_digits")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Route the requests and add an `error` column: 'no_text', 'bad_base64', 'bad_image' or null."""
    return with_route(requests).withColumn(
        "error", _request_error(rgb_digest("picture"))
    )


def embed_requests(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace `text` with `route`, `error` and `embedding`. The embedding is null if there is an error."""
    routed = with_route(requests).withColumn(
        "text", F.when(F.col("route") == "text", F.col("text"))
    )
    image_embedded = encoder.embed_pictures(routed, "picture", "_seen").withColumn(
        "error", _request_error(F.col("_seen"))
    )
    embedded = encoder.embed_texts(image_embedded.drop("picture"), "text", "_read")
    return embedded.withColumn("embedding", F.coalesce("_seen", "_read")).drop(
        "text", "_seen", "_read"
    )


def distinct_encoded(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed the requests and deduplicate by request_id, adding a SHA-256 digest of the text as `question`.

    Deduplication runs after encoding so that only vectors are shuffled, never the images.
    """
    with_digest = repartition_small_scan(requests).withColumn(
        "question", F.unhex(F.sha2("text", 256))
    )
    return embed_requests(with_digest, encoder).dropDuplicates(["request_id"])


def _request_error(decoded_image: Column) -> Column:
    return (
        F.when(F.col("route").isNull(), "no_text")
        .when(F.col("route") == "text", None)
        .when(F.col("picture").isNull(), "bad_base64")
        .when(decoded_image.isNull(), "bad_image")
    )
