import shutil

import pytest
from pyspark.errors import SparkRuntimeException

from shelflens.operators import bundle
from shelflens.operators.bundle import SearchBundle
from shelflens.plans import pictures, request_search, scoring
from shelflens.sources.saved import SavedTable, ScreenedTable
from tests.support.checks import assert_dataframe_rows, collect_rows, stop_here
from tests.support.plain import b64, get_filename, parse_product_id

RESPONSES_SCHEMA = "request_id bigint, error string, response string"


@pytest.fixture(scope="module")
def awkward_bundle(spark, open_shop, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("published")
    scoring.publish_search_bundle(
        spark, open_shop("awkward").folder, out_dir=str(out_dir)
    )
    return f"{out_dir}/bundle"


def test_publish_summarizes_reloaded_bundle_artifacts(spark, shop, tmp_path):
    reports = [
        report for product in shop.current for report in shop.reports.get(product, [])
    ]
    base64_images = [b64(shop.files[path]) for path in shop.corpus.names]
    product_count = len(shop.current.keys() & shop.reports.keys())
    assert_dataframe_rows(
        scoring.publish_search_bundle(spark, shop.folder, out_dir=str(tmp_path)),
        "artifact string, n_rows bigint, n_values bigint, total bigint",
        [
            (
                "encoder",
                len(shop.weights),
                64 * len(shop.weights),
                int(sum(map(sum, shop.weights.values()))),
            ),
            (
                "corpus",
                len(base64_images),
                sum(map(len, base64_images)),
                int(sum(map(sum, shop.corpus.vectors.values()))),
            ),
            (
                "products",
                product_count,
                len(reports),
                sum(report.units_sold or 0 for report in reports),
            ),
        ],
    )
    assert_dataframe_rows(
        SearchBundle.load(spark, f"{tmp_path}/bundle").example_request,
        "text string",
        zip(base64_images[:1]),
    )


def test_bundle_can_store_images_as_jpeg(spark, open_shop, tmp_path):
    shop = open_shop("lone")
    scoring.publish_search_bundle(
        spark, shop.folder, jpeg_quality=75, out_dir=str(tmp_path)
    )
    corpus_df = SearchBundle.load(spark, f"{tmp_path}/bundle").corpus
    assert_dataframe_rows(
        corpus_df.select("path", "embedding"), None, shop.corpus.vectors.items()
    )
    assert_dataframe_rows(
        corpus_df.select("bs64"),
        None,
        collect_rows(pictures.reencode_corpus_jpeg(spark, shop.folder).select("bs64")),
    )


def test_interrupted_release_is_never_loaded(
    spark, awkward, open_shop, tmp_path, monkeypatch
):
    def run_interrupted_publish():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(bundle, "require_aligned", stop_here)
            scoring.publish_search_bundle(spark, awkward.folder, out_dir=str(tmp_path))

    run_interrupted_publish()
    with pytest.raises(FileNotFoundError):
        SearchBundle.load(spark, f"{tmp_path}/bundle")
    scoring.publish_search_bundle(
        spark, open_shop("lone").folder, out_dir=str(tmp_path)
    )
    run_interrupted_publish()
    assert SearchBundle.load(spark, f"{tmp_path}/bundle").products.count() == 1


def test_responses_include_image_and_product_record_for_each_hit(spark, shop):
    assert_dataframe_rows(
        scoring.score_requests(spark, shop.folder),
        RESPONSES_SCHEMA,
        shop.responses(),
        parse=["response"],
    )


def test_last_info_scoring_from_bundle_returns_only_last_record(
    spark, awkward, awkward_bundle, tmp_path
):
    shutil.copy(f"{awkward.folder}/search_requests.parquet", tmp_path)
    result = scoring.score_requests_last_info(
        spark, str(tmp_path), bundle_dir=awkward_bundle
    )
    assert_dataframe_rows(
        result,
        RESPONSES_SCHEMA,
        awkward.responses(records=slice(-1, None)),
        parse=["response"],
    )


def test_searches_run_from_bundle_without_source_tables(
    spark, awkward, awkward_bundle, tmp_path
):
    shutil.copy(f"{awkward.folder}/search_requests.parquet", tmp_path)
    assert_dataframe_rows(
        request_search.search_by_text_or_image(
            spark, str(tmp_path), bundle_dir=awkward_bundle
        ),
        None,
        [
            (request.request_id, *hit)
            for request in awkward.valid_requests
            for hit in awkward.corpus.ranking(request.vector, 3)
        ],
    )
    assert_dataframe_rows(
        request_search.search_one_text(
            spark, str(tmp_path), query="red dress", bundle_dir=awkward_bundle
        ),
        None,
        [
            (*hit, b64(awkward.files[hit[1]]))
            for hit in awkward.corpus.ranking(awkward.encode("red dress"), 3)
        ],
    )
    with pytest.raises(ValueError, match="its own encoder"):
        request_search.search_one_text(
            spark, str(tmp_path), encoder="another", bundle_dir=awkward_bundle
        )


def test_indexed_bundle_matches_exact_search_for_most_requests(
    spark, open_shop, tmp_path, monkeypatch
):
    shop = open_shop("sf0.01")
    scoring.publish_search_bundle(
        spark, shop.folder, indexed=True, out_dir=str(tmp_path)
    )
    monkeypatch.setattr(bundle.CellIndex, "build", stop_here)
    result = scoring.score_requests(
        spark, shop.folder, recall=0.98, out_dir=str(tmp_path)
    )
    pairs = list(
        zip(
            sorted(collect_rows(result, RESPONSES_SCHEMA, parse=["response"])),
            sorted(shop.responses()),
            strict=True,
        )
    )
    assert all(actual[:2] == expected[:2] for actual, expected in pairs)
    assert sum(actual == expected for actual, expected in pairs) >= 0.8 * len(pairs)


def test_strict_scoring_fails_only_on_missing_product_record(
    spark, awkward, awkward_bundle, open_shop
):
    with pytest.raises(
        SparkRuntimeException, match="no product record for the hit all_images/"
    ):
        scoring.score_requests(
            spark, awkward.folder, bundle_dir=awkward_bundle, strict=True
        )
    valid_shop = open_shop("lone")
    assert_dataframe_rows(
        scoring.score_requests(spark, valid_shop.folder, strict=True),
        None,
        valid_shop.responses(),
        parse=["response"],
    )


def test_empty_corpus_returns_empty_responses(spark, awkward_bundle):
    full_bundle = SearchBundle.load(spark, awkward_bundle)
    empty_bundle = SearchBundle(
        full_bundle.encoder,
        full_bundle.corpus.limit(0),
        full_bundle.products,
        full_bundle.example_request,
    )
    result = empty_bundle.score(
        spark.createDataFrame([(1, "tee")], "request_id long, text string")
    )
    assert_dataframe_rows(
        result,
        RESPONSES_SCHEMA,
        [(1, None, {"images": [], "bs64_images": [], "info": []})],
        parse=["response"],
    )


def expected_hits_after_rebuild(shop):
    corpus = shop.corpus_of(shop.unpacked_files)
    for request in shop.valid_requests:
        for rank, path, score in corpus.ranking(request.vector, 3):
            record = shop.record(shop.current.get(parse_product_id(path)))
            product_fields = (
                (record["Information"]["ProductTitle"], len(record["Week"]))
                if record
                else (None, None)
            )
            yield request.request_id, rank, get_filename(path), score, *product_fields


def test_rebuild_searches_unpacked_images(spark, shop):
    schema = "request_id bigint, rank int, image_name string, score double, product_title string, n_reports bigint"
    assert_dataframe_rows(
        scoring.rebuild_and_score(spark, shop.folder),
        schema,
        expected_hits_after_rebuild(shop),
    )


def test_interrupted_rebuild_resumes_and_skips_completed_stages(
    spark, awkward, tmp_path, monkeypatch
):
    def rebuild(**options):
        return scoring.rebuild_and_score(
            spark, awkward.folder, out_dir=str(tmp_path), **options
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scoring, "corpus_entries", stop_here)
        rebuild()
    assert not SavedTable(spark, f"{tmp_path}/rebuild/search_corpus").exists()

    for completed_step in (
        "screened_members",
        "overlaid",
        "existing_picture_paths",
        "enriched",
        "distinct_encoded",
    ):
        monkeypatch.setattr(scoring, completed_step, stop_here)
    assert_dataframe_rows(rebuild(), None, expected_hits_after_rebuild(awkward))
    for stage in ("archive_members", "search_corpus", "encoded_requests"):
        assert (
            not ScreenedTable(spark, f"{tmp_path}/rebuild/{stage}")
            .quarantined()
            .isEmpty()
        )
    with pytest.raises(ValueError, match="another run"):
        rebuild(k=5)
