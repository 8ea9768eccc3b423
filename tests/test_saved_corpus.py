"""Tests for persisting a corpus or index and searching it without a rebuild."""

import shutil

import pytest

from shelflens.operators.approximate import CellIndex
from shelflens.operators.corpus import CorpusError
from shelflens.plans import approximate, corpus, request_search, scoring
from shelflens.sources.database import TableExistsError
from shelflens.sources.storage import unique_name
from tests.support.checks import assert_dataframe_rows, collect_rows, stop_here
from tests.support.plain import b64
from tests.test_approximate_jobs import assert_mostly_exact
from tests.test_real_folders import write_file_tree

HITS_SCHEMA = "request_id bigint, rank int, path string, score double, bs64 string"


def expected_hits_with_images(shop):
    hits = [
        (request.request_id, *hit)
        for request in shop.valid_requests
        for hit in shop.corpus.ranking(request.vector, 3)
    ]
    return [(*hit, b64(shop.files[hit[2]])) for hit in hits]


@pytest.fixture
def without_store(awkward, tmp_path) -> str:
    """Return a dataset directory containing only the search inputs and the encoder."""
    ignored = shutil.ignore_patterns("image_*", "product_*")
    return str(shutil.copytree(awkward.folder, tmp_path / "asked", ignore=ignored))


def test_saved_corpus_search_returns_hits_with_images(spark, shop):
    assert_dataframe_rows(
        request_search.search_saved_corpus(spark, shop.folder),
        HITS_SCHEMA,
        expected_hits_with_images(shop),
    )


def test_build_corpus_from_folder_saves_or_quarantines_every_catalog_image(
    spark, awkward, without_store, tmp_path
):
    root = write_file_tree(tmp_path / "the [store] 100%", awkward.files)
    out_dir = str(tmp_path / "out")
    expected_saved = [
        (path, "saved", vector, b64(awkward.files[path]))
        for path, vector in awkward.corpus.vectors.items()
    ]
    assert_dataframe_rows(
        corpus.build_corpus_from_folder(spark, awkward.folder, root, out_dir=out_dir),
        "path string, state string, embedding array<float>, bs64 string",
        expected_saved
        + [(path, "quarantined", None, None) for path in awkward.unreadable],
    )
    assert_dataframe_rows(
        request_search.search_saved_corpus(spark, without_store, out_dir=out_dir),
        HITS_SCHEMA,
        expected_hits_with_images(awkward),
    )
    with pytest.raises(TableExistsError):
        corpus.build_corpus_from_folder(spark, awkward.folder, root, out_dir=out_dir)
    with pytest.raises(CorpusError, match="3 of 65 catalog pictures are unreadable"):
        corpus.build_corpus_from_folder(
            spark,
            awkward.folder,
            root,
            overwrite=True,
            most_unreadable=0,
            out_dir=out_dir,
        )


def test_embeddings_only_table_returns_hits_without_images(
    spark, awkward, without_store
):
    database = unique_name("shop")
    corpus.build_image_embeddings(spark, awkward.folder, database=database)
    result = request_search.search_saved_corpus(
        spark, without_store, corpus=f"database:{database}.image_embeddings"
    )
    assert_dataframe_rows(
        result,
        HITS_SCHEMA,
        [(*hit[:-1], None) for hit in expected_hits_with_images(awkward)],
    )


def test_search_reuses_saved_indexes_without_rebuilding(
    spark, awkward, without_store, tmp_path, monkeypatch
):
    initial_hits = collect_rows(
        approximate.approx_vector_search(
            spark, awkward.folder, index_dir=f"{tmp_path}/index"
        )
    )
    scoring.publish_search_bundle(
        spark, awkward.folder, indexed=True, out_dir=str(tmp_path)
    )
    monkeypatch.setattr(CellIndex, "build", stop_here)
    assert_dataframe_rows(
        approximate.approx_vector_search(
            spark, without_store, index_dir=f"{tmp_path}/index"
        ),
        None,
        initial_hits,
    )
    hits_df = request_search.approx_request_search(
        spark, without_store, bundle_dir=f"{tmp_path}/bundle"
    )
    query_vectors = {
        request.request_id: request.vector for request in awkward.valid_requests
    }
    assert_mostly_exact(collect_rows(hits_df), query_vectors, awkward.corpus, 3)


def test_replay_matches_searches_of_old_and_new_corpora(spark, shop):
    expected = []
    corpora = (shop.corpus, shop.corpus_of(shop.unpacked_files))
    for request in shop.valid_requests:
        rankings = [snapshot.ranking(request.vector, 3) for snapshot in corpora]
        old_paths, new_paths = ([path for _, path, _ in hits] for hits in rankings)
        change = (
            "same"
            if old_paths == new_paths
            else "reordered" if set(old_paths) == set(new_paths) else "different"
        )
        expected.append(
            (
                request.request_id,
                change,
                old_paths,
                new_paths,
                *(hits[0][2] if hits else None for hits in rankings),
            )
        )
    path_fields = "old_paths array<string>, new_paths array<string>"
    schema = f"request_id bigint, change string, {path_fields}, old_score double, new_score double"
    assert_dataframe_rows(
        request_search.replay_requests_before_release(spark, shop.folder),
        schema,
        expected,
    )
