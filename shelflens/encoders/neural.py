"""A pre-trained two-tower image and text encoder, such as CLIP, run with ONNX Runtime.

The model directory contains the four files of a standard export:

- ``vision_model.onnx``, mapping ``pixel_values`` (batch, channel, height, width) to ``image_embeds``;
- ``text_model.onnx``, mapping ``input_ids`` and an optional ``attention_mask`` to ``text_embeds``;
- ``tokenizer.json``, for the ``tokenizers`` package;
- ``preprocessor_config.json``, with ``crop_size``, ``image_mean`` and ``image_std``.
"""

import json
from collections import defaultdict
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelflens.encoders.base import Encoder
from shelflens.functions.matrices import chunk_slices, to_lists
from shelflens.functions.pictures import map_distinct_values, image_embedding
from shelflens.sources.storage import file_size, read_bytes, write_bytes

_VISION = "vision_model.onnx"
_TEXT = "text_model.onnx"
_TOKENIZER = "tokenizer.json"
_PREPROCESSOR = "preprocessor_config.json"
_INFERENCE_BATCH_SIZE = 32


class NeuralEncoder(Encoder, kind="neural"):
    """Encoder that broadcasts the ONNX model in `model_dir`. Raises ValueError if its size exceeds `most_bytes`.

    Text longer than `context_length` tokens is split into windows, whose embeddings are averaged.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        context_length: int = 77,
        most_bytes: int = 2**30,
    ):
        file_names = _VISION, _TEXT, _TOKENIZER, _PREPROCESSOR
        if (
            size := sum(file_size(spark, f"{model_dir}/{name}") for name in file_names)
        ) > most_bytes:
            raise ValueError(
                f"the model in {model_dir} has {size} bytes, more than the {most_bytes} to be broadcast"
            )
        self.files = {
            name: read_bytes(spark, f"{model_dir}/{name}") for name in file_names
        }
        self.context_length = context_length
        self.most_bytes = most_bytes
        self._shared = spark.sparkContext.broadcast(self.files)

    def embed_texts(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        model_bc = self._shared
        context_length = self.context_length

        def embed(texts: list[str]) -> pa.Array:
            return to_lists(_embed_texts(model_bc.value, texts, context_length))

        return df.withColumn(
            output_col, map_distinct_values(input_col, embed, "array<float>")
        )

    def embed_pictures(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        model_bc = self._shared
        config = json.loads(self.files[_PREPROCESSOR])

        def embed(pixels: np.ndarray) -> np.ndarray:
            batches = (
                {"pixel_values": preprocess_images(pixels[chunk], config)}
                for chunk in chunk_slices(len(pixels), _INFERENCE_BATCH_SIZE)
            )
            return np.vstack(
                [
                    _get_inference_session(model_bc.value, _VISION).run(
                        ["image_embeds"], batch
                    )[0]
                    for batch in batches
                ]
            )

        return df.withColumn(output_col, image_embedding(input_col, embed))

    def write(self, spark: SparkSession, path: str) -> dict:
        for name, content in self.files.items():
            write_bytes(spark, f"{path}/{name}", content)
        return {"context_length": self.context_length, "most_bytes": self.most_bytes}

    @classmethod
    def read(cls, spark: SparkSession, path: str, settings: dict) -> Self:
        return cls(spark, path, **settings)


def preprocess_images(pixels: np.ndarray, config: dict) -> np.ndarray:
    """Center-crop, resize and normalize a batch of same-shape RGB images for the vision model."""
    size = (
        config["crop_size"]["height"]
        if isinstance(config["crop_size"], dict)
        else config["crop_size"]
    )
    _, height, width, _ = pixels.shape
    scale = min(height, width) / size
    planes = np.ascontiguousarray(pixels.transpose(0, 3, 1, 2), np.float32)
    resized = (
        _bicubic_weights(height, size, scale)
        @ planes
        @ _bicubic_weights(width, size, scale).T
    )
    mean, std = (
        np.float32(config[key])[:, None, None] for key in ("image_mean", "image_std")
    )
    return (resized.clip(0, 255) / 255 - mean) / std


def _bicubic_weights(in_size: int, out_size: int, scale: float) -> np.ndarray:
    """Return bicubic weights for `out_size` samples, `scale` pixels apart, centered on an axis of `in_size` pixels.

    When downsampling, the kernel is widened so that every pixel contributes (antialiasing).
    """
    samples = (np.arange(out_size) - (out_size - 1) / 2) * scale
    pixels = np.arange(in_size) - (in_size - 1) / 2
    x = np.abs(pixels - samples[:, None]) / max(scale, 1)
    weights = np.select(
        [x < 1, x < 2],
        [1.5 * x**3 - 2.5 * x**2 + 1, -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2],
    )
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)


def _embed_texts(model: dict, texts: list[str], context_length: int) -> np.ndarray:
    """Embed texts, batching token windows by length so that no padding is needed and no text affects another."""
    windows_by_length = defaultdict(list)
    for row_idx, encoding in enumerate(
        _get_tokenizer(model, context_length).encode_batch(texts)
    ):
        windows = [
            window.ids for window in (encoding, *encoding.overflowing) if window.ids
        ]
        num_tokens = sum(map(len, windows))
        for token_ids in windows:
            windows_by_length[len(token_ids)].append(
                (row_idx, len(token_ids) / num_tokens, token_ids)
            )

    embeddings = np.zeros(
        (len(texts), _embed_windows(model, np.zeros((1, 1), np.int64)).shape[1]),
        np.float32,
    )
    for _, windows in sorted(windows_by_length.items()):
        for batch in batched(windows, _INFERENCE_BATCH_SIZE):
            row_indices, weights, token_ids = map(np.array, zip(*batch))
            np.add.at(
                embeddings,
                row_indices,
                weights[:, None] * _embed_windows(model, token_ids),
            )
    return embeddings


def _embed_windows(model: dict, token_ids: np.ndarray) -> np.ndarray:
    session = _get_inference_session(model, _TEXT)
    inputs = {"input_ids": token_ids, "attention_mask": np.ones_like(token_ids)}
    return session.run(
        ["text_embeds"], {spec.name: inputs[spec.name] for spec in session.get_inputs()}
    )[0]


def _get_inference_session(model: dict, name: str):
    """Return the ONNX session, cached in the worker's copy of the broadcast. Uses one core to match its Spark task."""
    if ("started", name) not in model:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model["started", name] = onnxruntime.InferenceSession(
            model[name], options, ["CPUExecutionProvider"]
        )
    return model["started", name]


def _get_tokenizer(model: dict, context_length: int):
    if ("started", _TOKENIZER) not in model:
        from tokenizers import Tokenizer

        tokenizer = model["started", _TOKENIZER] = Tokenizer.from_buffer(
            model[_TOKENIZER]
        )
        tokenizer.no_padding()
        # Tokens beyond the context length are kept as overflow windows.
        tokenizer.enable_truncation(context_length)
    return model["started", _TOKENIZER]
