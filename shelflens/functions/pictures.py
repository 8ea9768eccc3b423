"""Column expressions over image bytes. Each returns null where the image cannot be decoded."""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.jpeg import encode_jpegs
from shelflens.functions.matrices import to_lists
from shelflens.functions.png import decode_pngs
from shelflens.settings import PICTURE_DECODER

JPEG_QUALITY = 75

# Takes file contents and yields batches of (input positions, RGB pixels), skipping files that cannot be decoded.
Decoder = Callable[[Iterable[bytes]], Iterator[tuple[np.ndarray, np.ndarray]]]


def rgb_digest(content: Column | str) -> Column:
    """Return a struct of width, height and `digest`, the SHA-256 of the RGB pixels. The pixels never leave the task."""
    return _convert_with_dimensions(
        content,
        "digest",
        lambda pixels: [hashlib.sha256(image.tobytes()).digest() for image in pixels],
    )


def to_jpeg(content: Column | str, quality: int = JPEG_QUALITY) -> Column:
    """Return a struct of width, height and `jpeg`, the image re-encoded as an RGB JPEG."""
    if not 1 <= quality <= 100:
        raise ValueError(f"JPEG quality must be from 1 to 100, got {quality}")
    return _convert_with_dimensions(
        content, "jpeg", lambda pixels: encode_jpegs(pixels, quality)
    )


def image_embedding(
    content: Column | str, model: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Embed each image with `model`, which is called on batches of same-shape RGB images."""
    decode = _get_decoder()

    def embed(contents: list[bytes]) -> pa.Array:
        batches = [(positions, model(pixels)) for positions, pixels in decode(contents)]
        embedding_dim = batches[0][1].shape[1] if batches else 0
        embeddings = np.zeros((len(contents), embedding_dim), np.float32)
        valid_mask = np.zeros(len(contents), bool)
        for positions, batch_embeddings in batches:
            embeddings[positions], valid_mask[positions] = batch_embeddings, True
        return to_lists(embeddings, valid_mask)

    return map_distinct_values(content, embed, "array<float>")


def map_distinct_values(
    column: Column | str, convert: Callable[[list], pa.Array], return_type: str
) -> Column:
    """Apply an expensive `convert` function to the distinct non-null values of each Arrow batch; nulls propagate."""

    @F.arrow_udf(return_type)
    def convert_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return convert(encoded.dictionary.to_pylist()).take(encoded.indices)

    # Mark the UDF nondeterministic so that the optimizer does not evaluate it again for a filter on its result.
    return convert_batch.asNondeterministic()(column)


def _convert_with_dimensions(
    content: Column | str, field_name: str, convert: Callable[[np.ndarray], list[bytes]]
) -> Column:
    decode = _get_decoder()

    def convert_images(contents: list[bytes]) -> pa.Array:
        rows = [None] * len(contents)
        for positions, pixels in decode(contents):
            for position, data in zip(positions, convert(pixels)):
                rows[position] = (pixels.shape[2], pixels.shape[1], data)
        return pa.array(
            rows,
            pa.struct(
                [
                    ("width", pa.int32()),
                    ("height", pa.int32()),
                    (field_name, pa.binary()),
                ]
            ),
        )

    return map_distinct_values(
        content,
        convert_images,
        f"struct<width: int, height: int, {field_name}: binary>",
    )


def _get_decoder() -> Decoder:
    decoders = {"png": decode_pngs, "pillow": _decode_with_pillow}
    name = PICTURE_DECODER.get(SparkSession.active())
    if name not in decoders:
        raise ValueError(
            f"{PICTURE_DECODER.key} must be one of {sorted(decoders)}, got {name!r}"
        )
    return decoders[name]


def _decode_with_pillow(
    contents: Iterable[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    try:
        from PIL import Image
    except ImportError as exc:
        raise ImportError(
            "the picture decoder 'pillow' needs the package Pillow on every executor"
        ) from exc

    for position, content in enumerate(contents):
        try:
            with Image.open(io.BytesIO(content)) as image:
                pixels = np.asarray(image.convert("RGB"))
        except (OSError, SyntaxError, ValueError, Image.DecompressionBombError):
            continue
        yield np.array([position]), pixels[None]
