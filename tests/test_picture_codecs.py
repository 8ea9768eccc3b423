"""Test image encoding and decoding. All images, including the corrupt ones, are synthetic."""

import importlib.util

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.errors import PythonException

from shelflens.functions.jpeg import encode_jpegs
from shelflens.functions.pictures import rgb_digest
from shelflens.functions.png import decode_pngs, encode_png
from tests.support.checks import assert_dataframe_rows, decode_in_jvm, settings
from tests.support.made_up import (
    GREY,
    GREY_ALPHA,
    PALETTE,
    RGB,
    RGBA,
    make_noise_image,
    png,
)

HAS_PILLOW = importlib.util.find_spec("PIL") is not None
PILLOW_CONF = {"spark.shelflens.pictureDecoder": "pillow"}
SAMPLES = np.arange(24).reshape(2, 4, 3)


def decoded(contents):
    return {
        position: image
        for positions, pixels in decode_pngs(contents)
        for position, image in zip(positions, pixels)
    }


@trials(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    shape=st.tuples(st.integers(1, 9), st.integers(1, 9)),
    filters=st.lists(st.integers(0, 4), min_size=1, max_size=5),
    seed=st.integers(0, 999),
)
def test_png_decoding_is_consistent_across_colour_types_and_filters(
    shape, filters, seed
):
    rng = np.random.default_rng(seed)
    indexes = rng.integers(0, 256, (*shape, 1))
    palette = rng.integers(0, 256, (256, 3), np.uint8)
    pixels = palette[indexes[..., 0]]
    encoded = [
        png(pixels, RGB, filters),
        png(np.dstack([pixels, indexes]), RGBA, filters),
        png(indexes, PALETTE, filters, palette),
        encode_png(pixels),
    ]
    images = decoded([*encoded, png(indexes, GREY, filters)])
    assert all(np.array_equal(images[position], pixels) for position in range(4))
    assert np.array_equal(images[4], indexes.repeat(3, axis=2))


def test_rejects_truncated_and_corrupted_pngs():
    valid_png = make_noise_image(0, 3, 3)
    truncated = [valid_png[:length] for length in range(len(valid_png))]
    corrupted = [
        valid_png[:i] + bytes([valid_png[i] ^ 0x40]) + valid_png[i + 1 :]
        for i in range(len(valid_png))
    ]
    assert list(decoded([valid_png, None, *truncated, *corrupted])) == [0]


@pytest.mark.parametrize(
    "content",
    [
        png(SAMPLES, depth=16),
        png(SAMPLES, interlace=1),
        png(SAMPLES, filters=[5]),
        png(SAMPLES, RGBA),
        png(SAMPLES[..., :2], GREY_ALPHA),
        png(SAMPLES[..., :1], PALETTE),
        png(SAMPLES[..., :1], PALETTE, palette=[1, 2, 3]),
    ],
    ids=[
        "16_bit",
        "interlaced",
        "unknown_filter",
        "too_few_bytes",
        "grey_alpha",
        "no_palette",
        "short_palette",
    ],
)
def test_rejects_unsupported_and_malformed_pngs(content):
    assert not decoded([content])


def test_decoding_preserves_input_positions_across_batches():
    images = decoded([png(np.full((1 + i % 2, 2, 3), i % 251)) for i in range(600)])
    assert [images[i][0, 0, 0] for i in range(600)] == [i % 251 for i in range(600)]


def test_higher_jpeg_quality_increases_size_and_reduces_error(spark, tmp_path):
    pixels = np.random.default_rng(0).integers(0, 256, (1, 21, 13, 3), np.uint8)
    files = [encode_jpegs(pixels, quality)[0] for quality in (1, 40, 75, 100)]
    errors = [
        np.abs(image - pixels[0].astype(int)).mean()
        for image in decode_in_jvm(spark, tmp_path / "jpegs", files)
    ]
    assert (
        files == sorted(files, key=len)
        and errors == sorted(errors, reverse=True)
        and errors[-1] < 1
    )


def decode_jpeg_and_invalid_widths(spark):
    (jpeg,) = encode_jpegs(SAMPLES[None].astype(np.uint8), 75)
    files_df = spark.createDataFrame([(jpeg,), (b"junk",)], "content binary")
    return files_df.select(rgb_digest("content")["width"].alias("width"))


@pytest.mark.skipif(not HAS_PILLOW, reason="needs Pillow")
def test_pillow_decoder_supports_jpeg(spark):
    with settings(spark, PILLOW_CONF):
        assert_dataframe_rows(
            decode_jpeg_and_invalid_widths(spark), None, [(4,), (None,)]
        )


@pytest.mark.skipif(HAS_PILLOW, reason="needs Pillow to be absent")
def test_missing_decoder_fails_job_instead_of_marking_images_unreadable(spark):
    with settings(spark, PILLOW_CONF), pytest.raises(
        PythonException, match="needs the package Pillow"
    ):
        decode_jpeg_and_invalid_widths(spark).collect()
