from collections import defaultdict

import numpy as np
import pytest

from shelflens.operators import title_model
from shelflens.operators.clustering import fit_clusters
from shelflens.operators.projection import Projection
from shelflens.plans import learning
from shelflens.sources.models import load_matrices
from shelflens.sources.saved import SavedTable
from shelflens.sources.storage import get_current_release
from tests.support.checks import (
    assert_dataframe_rows,
    assert_rows_equal,
    collect_rows,
    settings,
)
from tests.support.made_up import make_catalog_row, write_shop_tables
from tests.support.plain import PlainShop, Space, normalize_text, l2_normalize, tokenize


def directions(vectors):
    return {
        name: l2_normalize(vector)
        for name, vector in sorted(vectors.items())
        if vector.any()
    }


def sum_vectors_by_label(labelled_vectors):
    sums = defaultdict(float)
    for label, vector in labelled_vectors:
        sums[label] = sums[label] + l2_normalize(vector)
    return sums


def test_clustering_converges_and_is_no_worse_than_baseline(spark, shop, tmp_path):
    result = learning.cluster_corpus(spark, shop.folder, out_dir=str(tmp_path))
    rows = collect_rows(result, "path string, cluster int, score double")
    unit_vectors = directions(shop.saved.vectors)
    assert sorted(path for path, _, _ in rows) == list(unit_vectors)

    centroids = {
        cluster: l2_normalize(total)
        for cluster, total in sum_vectors_by_label(
            (row[1], unit_vectors[row[0]]) for row in rows
        ).items()
    }
    assert centroids.keys() <= set(range(16))
    (saved_centroids,) = load_matrices(spark, f"{tmp_path}/cluster_centres", "centres")
    assert all(
        np.allclose(saved_centroids[cluster], centroid)
        for cluster, centroid in centroids.items()
    )
    assert_rows_equal(
        rows,
        [
            (path, cluster, float(unit_vectors[path] @ centroids[cluster]))
            for path, cluster, _ in rows
        ],
    )
    n_converged = sum(
        all(
            unit_vectors[path] @ centroid <= score + 1e-6
            for centroid in centroids.values()
        )
        for path, _, score in rows
    )
    assert n_converged >= 0.95 * len(rows)

    seeds = np.array(list(unit_vectors.values())[:16])
    baseline_sums = sum_vectors_by_label(
        ((seeds @ vector).argmax(), vector) for vector in unit_vectors.values()
    )
    assert (
        sum(score for _, _, score in rows)
        >= sum(map(np.linalg.norm, baseline_sums.values())) - 1e-9
    )


def test_clustering_is_independent_of_partitioning(spark, open_shop):
    folder = open_shop("sf0.01").folder
    expected = collect_rows(learning.cluster_corpus(spark, folder))
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        assert_dataframe_rows(learning.cluster_corpus(spark, folder), None, expected)


def test_clustering_raises_when_not_converged(spark):
    rows = enumerate(np.random.default_rng(0).normal(size=(500, 4)).tolist())
    with pytest.raises(RuntimeError, match="still unsettled"):
        fit_clusters(
            spark.createDataFrame(rows, "id long, embedding array<float>"),
            "id",
            16,
            0,
            most_passes=1,
        )


def test_zero_shot_tagging_assigns_most_similar_tag(spark, shop):
    expected = []
    for attribute in ("product_type", "colour"):
        tags = {normalize_text(getattr(row, attribute)) for row in shop.catalog} - {
            None
        }
        tag_index = Space({tag: shop.encode(tag) for tag in tags})
        for path, vector in shop.corpus.vectors.items():
            expected += [
                (path, attribute, tag, score)
                for _, tag, score in tag_index.ranking(vector, 1)
            ]
    schema = "path string, attribute string, tag string, score double"
    assert_dataframe_rows(learning.zero_shot_tags(spark, shop.folder), schema, expected)


def test_product_type_classifier_is_fit_on_training_set_only(spark, shop):
    vectors = shop.product_vectors
    labels = {
        product: normalize_text(shop.current[product].product_type)
        for product in vectors
    }
    model = Space(
        sum_vectors_by_label(
            (labels[product], vectors[product])
            for product in vectors
            if product % 5 and labels[product]
        )
    )
    assert_dataframe_rows(
        learning.train_product_type_classifier(spark, shop.folder),
        "product_id bigint, label string, held_out boolean, predicted string",
        [
            (
                product,
                labels[product],
                product % 5 == 0,
                model.ranking(vector, 1)[0][1] if model.names else None,
            )
            for product, vector in vectors.items()
        ],
    )


def ridge_predictions(shop):
    """Predict unit vectors from title words using ridge regression on centred data, with an unpenalized intercept."""
    targets = {
        p: v
        for p, v in directions(shop.product_vectors).items()
        if shop.current[p].product_title is not None
    }
    title_tokens = {
        product: set(tokenize(shop.current[product].product_title))
        for product in targets
    }
    train_ids = [product for product in targets if product % 5]
    if not train_ids:
        return targets, {product: np.zeros(128) for product in targets}
    vocabulary = sorted(set().union(*(title_tokens[product] for product in train_ids)))
    features = {
        product: np.array([word in tokens for word in vocabulary], float)
        for product, tokens in title_tokens.items()
    }
    x = np.array([features[product] for product in train_ids])
    y = np.array([targets[product] for product in train_ids])
    x_mean, y_mean = x.mean(axis=0), y.mean(axis=0)
    weights = np.linalg.solve(
        (x - x_mean).T @ (x - x_mean) + np.eye(len(vocabulary)),
        (x - x_mean).T @ (y - y_mean),
    )
    return targets, {
        product: (features[product] - x_mean) @ weights + y_mean for product in targets
    }


def test_title_encoder_matches_ridge_regression_fit_on_training_set(spark, shop):
    targets, predicted = ridge_predictions(shop)
    assert_dataframe_rows(
        learning.train_title_encoder(spark, shop.folder),
        "product_id bigint, held_out boolean, predicted array<double>, score double",
        [
            (
                p,
                p % 5 == 0,
                predicted[p].tolist(),
                float(l2_normalize(predicted[p]) @ targets[p]),
            )
            for p in targets
        ],
    )


def test_title_encoder_matches_ridge_regression_with_large_vocabulary(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), 8)) for _ in range(1600)]
    titles = [
        [*rng.integers(20, size=2), *rng.integers(1600, size=2)] for _ in range(1200)
    ]
    word_vectors = rng.normal(size=(1600, 128))
    catalog_rows = [
        make_catalog_row(n, n, f"{n}.jpg", " ".join(vocabulary[i] for i in word_ids))
        for n, word_ids in enumerate(titles)
    ]
    vectors = [
        (f"all_images/{n}.jpg", word_vectors[word_ids].sum(axis=0).tolist())
        for n, word_ids in enumerate(titles)
    ]
    shop = PlainShop(
        write_shop_tables(tmp_path, product_catalog=catalog_rows, image_vectors=vectors)
    )

    monkeypatch.setattr(title_model, "_WEIGHTS_PER_PASS", 100_000)
    result = learning.train_title_encoder(
        spark, shop.folder, out_dir=str(tmp_path)
    ).collect()
    assert SavedTable(spark, f"{tmp_path}/title_model").read().count() > 1024
    _, predicted = ridge_predictions(shop)
    assert all(
        np.allclose(row.predicted, predicted[row.product_id], atol=1e-4)
        for row in result
    )


def test_text_requests_search_saved_vectors_using_title_model(spark, shop, tmp_path):
    result = learning.search_saved_vectors_by_text(
        spark, shop.folder, out_dir=str(tmp_path)
    )
    weights = dict(collect_rows(SavedTable(spark, f"{tmp_path}/title_model").read()))

    def expected_hits(text):
        vector = sum(
            (
                np.array(weights[word])
                for word in {"*", *tokenize(text)} & weights.keys()
            ),
            np.zeros(128),
        )
        return shop.saved.ranking(vector, 3)

    assert_dataframe_rows(
        result,
        "request_id bigint, rank int, path string, score double",
        [
            (request.request_id, *hit)
            for request in shop.requests
            if request.route == "text"
            for hit in expected_hits(request.text)
        ],
    )


def test_dimensionality_reduction_maximizes_explained_variance(spark, shop, tmp_path):
    result = learning.reduce_vector_dimensions(
        spark, shop.folder, out_dir=str(tmp_path)
    )
    rows = sorted(
        collect_rows(result, "path string, reduced array<double>, residual double")
    )
    folder = get_current_release(spark, f"{tmp_path}/reduced_corpus")
    unit_vectors = directions(shop.saved.vectors)
    projection = Projection.load(spark, f"{folder}/projection")
    assert [path for path, _, _ in rows] == list(unit_vectors)
    assert np.allclose(projection.directions @ projection.directions.T, np.eye(32))

    matrix = np.array(list(unit_vectors.values())).reshape(-1, 128)
    centred = matrix - matrix.sum(axis=0) / max(1, len(matrix))
    reduced = np.array([row[1] for row in rows]).reshape(-1, 32)
    assert np.allclose(reduced, centred @ projection.directions.T)
    assert np.allclose(
        (reduced**2).sum(axis=1) + [row[2] for row in rows], (centred**2).sum(axis=1)
    )
    assert (reduced**2).sum() == pytest.approx(
        np.linalg.eigvalsh(centred.T @ centred)[-32:].sum()
    )
    assert len(np.unique(np.hstack([matrix, reduced]), axis=0)) == len(
        np.unique(matrix, axis=0)
    )
