"""Interface for models that map text and images into a shared embedding space."""

import json
from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from shelflens.sources.storage import (
    get_current_release,
    new_release,
    read_bytes,
    write_bytes,
)


class Encoder(ABC):
    """Base class for encoders. To register one, subclass with a `kind`, which identifies its saved models on load."""

    kind: ClassVar[str]
    _kinds: ClassVar[dict[str, type["Encoder"]]] = {}

    def __init_subclass__(cls, kind: str | None = None, **kwargs):
        super().__init_subclass__(**kwargs)
        if kind:
            cls.kind, Encoder._kinds[kind] = kind, cls

    @abstractmethod
    def embed_texts(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Embed the text in `input_col` as the array<float> column `output_col`; null if the text is null."""

    @abstractmethod
    def embed_pictures(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Embed the image bytes in `input_col` as the array<float> column `output_col`; null if decoding fails."""

    @abstractmethod
    def write(self, spark: SparkSession, path: str) -> dict:
        """Write the model data under `path` and return the settings that `read` needs."""

    @classmethod
    @abstractmethod
    def read(cls, spark: SparkSession, path: str, settings: dict) -> Self:
        """Read the model that `write` saved under `path`."""

    def weight_rows(self, spark: SparkSession) -> DataFrame:
        """Return rows with a `weights` array, used to describe a release. Empty if the model exposes no weights."""
        return spark.range(0).selectExpr("array(0) AS weights")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with metadata so that `Encoder.load` can restore it without being given its kind."""
        with new_release(spark, path) as release_dir:
            metadata = {
                "kind": self.kind,
                "settings": self.write(spark, f"{release_dir}/model"),
            }
            write_bytes(
                spark, f"{release_dir}/encoder.json", json.dumps(metadata).encode()
            )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Encoder":
        release_dir = get_current_release(spark, path)
        metadata = json.loads(read_bytes(spark, f"{release_dir}/encoder.json"))
        if metadata["kind"] not in Encoder._kinds:
            raise LookupError(
                f"import the module that defines the encoder kind {metadata['kind']!r} first"
            )
        return Encoder._kinds[metadata["kind"]].read(
            spark, f"{release_dir}/model", metadata["settings"]
        )
