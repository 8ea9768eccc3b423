from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from shelflens.plans import request_search
from shelflens.sources.saved import ScreenedTable
from tests.support.checks import assert_dataframe_rows
from tests.support.plain import b64, pixels_of, sha256, tokenize


def test_routes_requests_by_length_and_flags_errors(spark, shop):
    def expected_row(request):
        image_metadata = (
            (None, None)
            if request.picture is None
            else (len(request.picture), sha256(request.picture))
        )
        length = None if request.text is None else len(request.text)
        return request.request_id, request.route, length, request.error, *image_metadata

    assert_dataframe_rows(
        request_search.route_requests(spark, shop.folder),
        "request_id bigint, route string, n_chars int, error string, n_bytes bigint, sha256 string",
        map(expected_row, shop.requests),
    )


def test_encodes_valid_requests_and_quarantines_invalid_requests(spark, shop, tmp_path):
    assert_dataframe_rows(
        request_search.encode_requests(spark, shop.folder, out_dir=str(tmp_path)),
        "request_id bigint, route string, embedding array<float>",
        [
            (request.request_id, request.route, request.vector)
            for request in shop.valid_requests
        ],
    )
    quarantined_df = (
        ScreenedTable(spark, f"{tmp_path}/encoded_requests")
        .quarantined()
        .select("request_id", "error")
    )
    assert_dataframe_rows(
        quarantined_df,
        None,
        [
            (request.request_id, request.error)
            for request in shop.requests
            if request.error
        ],
    )


def test_search_returns_top_k_images_for_each_valid_request(spark, shop):
    assert_dataframe_rows(
        request_search.search_by_text_or_image(spark, shop.folder),
        "request_id bigint, rank int, path string, score double",
        [
            (request.request_id, *hit)
            for request in shop.valid_requests
            for hit in shop.corpus.ranking(request.vector, 3)
        ],
    )


def test_single_text_query_returns_base64_images(spark, shop):
    assert_dataframe_rows(
        request_search.search_one_text(spark, shop.folder),
        "rank int, path string, score double, bs64 string",
        [
            (*hit, b64(shop.files[hit[1]]))
            for hit in shop.corpus.ranking(shop.encode("Kid's shoes"), 3)
        ],
    )


@pytest.mark.parametrize("as_sent", [bytes, b64])
def test_single_image_query_respects_custom_k(spark, awkward, as_sent):
    image = awkward.files["all_images/2.jpg"]
    hits_df = request_search.search_one_text(
        spark, awkward.folder, query=as_sent(image), k=7
    )
    assert_dataframe_rows(
        hits_df.drop("bs64"), None, awkward.corpus.ranking(awkward.encode(image), 7)
    )


def test_unreadable_image_query_raises_with_error_code(spark, awkward):
    with pytest.raises(SparkRuntimeException, match="unreadable_picture"):
        request_search.search_one_text(
            spark, awkward.folder, query=b"no picture"
        ).collect()


def test_precomputes_hits_for_most_frequent_text_queries(spark, shop):
    counts = Counter(
        " ".join(tokenize(request.text))
        for request in shop.requests
        if request.route == "text"
    )
    top_queries = sorted(filter(None, counts), key=lambda text: (-counts[text], text))[
        :100
    ]
    assert_dataframe_rows(
        request_search.precompute_frequent_query_hits(spark, shop.folder),
        "query_text string, rank int, n_requests bigint, path string, score double",
        [
            (text, rank, counts[text], path, score)
            for text in top_queries
            for rank, path, score in shop.corpus.ranking(shop.encode(text), 3)
        ],
    )


def test_matches_unindexed_images_against_corpus(spark, shop):
    assert_dataframe_rows(
        request_search.match_unindexed_images(spark, shop.folder),
        "stray_path string, rank int, path string, score double, same_bytes boolean",
        [
            (unindexed_path, rank, path, score, shop.files[path] == content)
            for unindexed_path, content in shop.files.items()
            if unindexed_path not in shop.corpus.vectors
            and pixels_of(content) is not None
            for rank, path, score in shop.corpus.ranking(shop.encode(content), 3)
        ],
    )
