"""Test the neural jobs using a tiny model with synthetic weights whose outputs can be computed directly."""

import json
import re

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

from shelflens.encoders import NeuralEncoder
from shelflens.encoders.neural import preprocess_images
from shelflens.plans import neural
from shelflens.sources.saved import ScreenedTable
from shelflens.sources.storage import get_current_release
from tests.support.checks import assert_dataframe_rows, collect_rows
from tests.support.onnx_chain import build_sequential_onnx_model
from tests.support.plain import Space, pixels_of

RNG = np.random.default_rng(0)
PREPROCESSOR_CONFIG = {
    "crop_size": {"height": 4, "width": 4},
    "image_mean": [0.4, 0.5, 0.6],
    "image_std": [0.2, 0.3, 0.4],
}
TOKENS = [
    "<unknown>",
    "<start>",
    "black",
    "tee",
    "shoes",
    "dress",
    "boots",
    "red",
    "blue",
]
TOKEN_VECTORS = np.float32(RNG.normal(size=(len(TOKENS), 8)))
LAYER = np.float32(RNG.normal(0, 0.1, (48, 8)))


def expected_image_embedding(content):
    return np.tanh(
        preprocess_images(pixels_of(content)[None], PREPROCESSOR_CONFIG).ravel() @ LAYER
    )


def read(words):
    return TOKEN_VECTORS[
        [TOKENS.index(word) if word in TOKENS else 0 for word in ["<start>", *words]]
    ].sum(axis=0)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("model")
    vision_ops = [("Flatten",), ("MatMul", LAYER), ("Tanh",)]
    text_ops = [("Gather", TOKEN_VECTORS), ("ReduceSum", np.array([1])), ("Flatten",)]
    (folder / "vision_model.onnx").write_bytes(
        build_sequential_onnx_model(
            "pixel_values", np.float32, vision_ops, "image_embeds"
        )
    )
    (folder / "text_model.onnx").write_bytes(
        build_sequential_onnx_model("input_ids", np.int64, text_ops, "text_embeds")
    )
    (folder / "preprocessor_config.json").write_text(json.dumps(PREPROCESSOR_CONFIG))

    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(TOKENS)}, "<unknown>"
        )
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        normalizers.Lowercase(),
        pre_tokenizers.WhitespaceSplit(),
    )
    tokenizer.post_processor = processors.TemplateProcessing(
        "<start> $A", special_tokens=[("<start>", 1)]
    )
    tokenizer.enable_padding()
    tokenizer.save(str(folder / "tokenizer.json"))
    return str(folder)


def test_images_and_requests_are_embedded_with_same_saved_model(
    spark, shop, model_dir, tmp_path
):
    embeddings_df = neural.neural_image_embeddings(
        spark, shop.folder, model_dir, out_dir=str(tmp_path)
    )
    vectors = dict(collect_rows(embeddings_df, "path string, embedding array<float>"))
    assert sorted(vectors) == shop.corpus.names
    assert all(
        np.allclose(vector, expected_image_embedding(shop.files[path]), atol=1e-4)
        for path, vector in vectors.items()
    )
    vectors_table = ScreenedTable(
        spark, get_current_release(spark, f"{tmp_path}/neural_corpus") + "/vectors"
    )
    assert_dataframe_rows(
        vectors_table.quarantined().select("path"), None, zip(shop.unreadable)
    )

    hits_df = neural.neural_request_search(spark, shop.folder, str(tmp_path))
    encoded_df = ScreenedTable(spark, f"{tmp_path}/encoded_requests").accepted()
    request_vectors = dict(collect_rows(encoded_df.select("request_id", "embedding")))
    exact_index = Space(vectors)
    assert request_vectors.keys() == {
        request.request_id for request in shop.valid_requests
    }
    for request in shop.valid_requests:
        if request.picture or re.fullmatch("[A-Za-z ]{0,100}", request.text):
            expected = (
                expected_image_embedding(request.picture)
                if request.picture
                else read(request.text.lower().split())
            )
            assert np.allclose(request_vectors[request.request_id], expected, atol=1e-4)
    assert_dataframe_rows(
        hits_df,
        "request_id bigint, rank int, path string, score double",
        [
            (request_id, *hit)
            for request_id, vector in request_vectors.items()
            for hit in exact_index.ranking(vector, 3)
        ],
    )


def test_text_exceeding_context_length_is_chunked_not_truncated(spark, model_dir):
    df = spark.createDataFrame(
        [(0, "Black tee shoes dress boots"), (1, None), (2, "")], "id int, text string"
    )
    encoder = NeuralEncoder(spark, model_dir, context_length=4)
    vectors = dict(collect_rows(encoder.embed_texts(df, "text", "vector").drop("text")))
    assert np.allclose(
        vectors[0],
        (4 * read(["black", "tee", "shoes"]) + 3 * read(["dress", "boots"])) / 7,
        atol=1e-5,
    )
    assert vectors[1] is None and np.allclose(vectors[2], read([]))


def test_rejects_model_too_large_to_broadcast(spark, model_dir):
    with pytest.raises(ValueError, match="more than the 100 to be broadcast"):
        NeuralEncoder(spark, model_dir, most_bytes=100)


def test_preprocessing_centre_crops_and_standardizes_each_channel():
    pixels = RNG.integers(0, 256, (2, 4, 10, 3), np.uint8)
    expected = (
        pixels[:, :, 3:7] / 255 - PREPROCESSOR_CONFIG["image_mean"]
    ) / PREPROCESSOR_CONFIG["image_std"]
    assert np.allclose(
        preprocess_images(pixels, PREPROCESSOR_CONFIG),
        expected.transpose(0, 3, 1, 2),
        atol=1e-5,
    )


def test_downscaling_applies_antialiasing():
    checkerboard = (
        (np.indices((60, 60)).sum(axis=0) % 2 * 255)
        .astype(np.uint8)[None, ..., None]
        .repeat(3, axis=3)
    )
    config = {"crop_size": 4, "image_mean": [0] * 3, "image_std": [1] * 3}
    assert np.allclose(preprocess_images(checkerboard, config), 0.5, atol=0.01)
