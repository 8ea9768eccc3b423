"""An encoder that sums rows of a weight table, with one feature per word of a text or per pixel of an image."""

from functools import cached_property
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.encoders.base import Encoder
from shelflens.encoders.words import WordVectors
from shelflens.functions.matrices import to_matrix
from shelflens.functions.pictures import image_embedding
from shelflens.functions.text import words
from shelflens.sources.saved import SavedTable

# Radix of each of a pixel feature's five digits: grid row, grid column, then the red, green and blue levels.
_PIXEL_FEATURE_RADICES = (8, 8, 4, 4, 4)
_PIXEL_FEATURE_PATTERN = r"\Ap:[0-7]{2}[0-3]{3}\z"
_NUM_PIXEL_FEATURES = int(np.prod(_PIXEL_FEATURE_RADICES))


class FeatureTableEncoder(Encoder, kind="feature_table"):
    """Encoder whose `weights` table maps each unique `feature` (e.g. ``w:shoes``, ``p:47310``) to `width` weights."""

    def __init__(self, weights: DataFrame, width: int = 64):
        self.weights = weights.select("feature", "weights")
        self.width = width

    def embed_texts(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return self._words.add_sums(df, words(input_col), output_col).withColumn(
            output_col, F.col(output_col).cast("array<float>")
        )

    def embed_pictures(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        weights_bc = self._pixel_weights
        embedding = image_embedding(
            input_col, lambda pixels: _sum_pixel_weights(pixels, weights_bc.value)
        )
        return df.withColumn(output_col, embedding)

    def weight_rows(self, spark: SparkSession) -> DataFrame:
        return self.weights

    def write(self, spark: SparkSession, path: str) -> dict:
        SavedTable(spark, path).replace(self.weights)
        return {"width": self.width}

    @classmethod
    def read(cls, spark: SparkSession, path: str, settings: dict) -> Self:
        return cls(SavedTable(spark, path).read(), **settings)

    @cached_property
    def _words(self) -> WordVectors:
        word_features_df = self.weights.filter(F.col("feature").startswith("w:"))
        return WordVectors(
            word_features_df.selectExpr("substr(feature, 3) AS word", "weights"),
            self.width,
        )

    @cached_property
    def _pixel_weights(self) -> Broadcast:
        """Broadcast weight matrix with one row per possible pixel feature, so it does not grow with the table."""
        pixel_table = self.weights.filter(
            F.col("feature").rlike(_PIXEL_FEATURE_PATTERN)
        ).toArrow()
        matrix = np.zeros((*_PIXEL_FEATURE_RADICES, self.width))
        for feature, weights in zip(
            pixel_table["feature"].to_pylist(),
            to_matrix(pixel_table["weights"], self.width),
        ):
            matrix[tuple(map(int, feature[2:]))] = weights
        return self.weights.sparkSession.sparkContext.broadcast(
            matrix.reshape(_NUM_PIXEL_FEATURES, self.width)
        )


def _sum_pixel_weights(pixels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply each image's pixel feature histogram by `weights`, for a batch of same-shape RGB images."""
    num_images, height, width, _ = pixels.shape
    grid_cell = (8 * np.arange(height) // height)[:, None] * 8 + 8 * np.arange(
        width
    ) // width
    level = pixels >> 6
    features = (
        64 * grid_cell + (16 * level[..., 0] + 4 * level[..., 1] + level[..., 2])
    ).reshape(num_images, -1)
    counts = np.empty((num_images, _NUM_PIXEL_FEATURES))
    for image_idx, image_features in enumerate(features):
        counts[image_idx] = np.bincount(image_features, minlength=_NUM_PIXEL_FEATURES)
    return counts @ weights
