"""Persist small trained models so later batches can be scored with the same model and without labels."""

from pyspark.sql import SparkSession

from shelflens.sources.storage import read_manifest, write_manifest


def save_model(spark: SparkSession, folder: str, kind: str, **parameters) -> None:
    """Atomically save JSON-serializable `parameters` as the current model in `folder`, keeping older versions."""
    write_manifest(
        spark,
        folder,
        {"kind": kind, "parameters": parameters},
        after=read_manifest(spark, folder),
    )


def load_model(spark: SparkSession, folder: str, kind: str) -> dict:
    """Load the parameters of the latest model saved in `folder`, which must be of the given `kind`."""
    manifest = read_manifest(spark, folder) or {}
    if manifest.get("kind") != kind:
        raise FileNotFoundError(f"no {kind} model in {folder}")
    return manifest["parameters"]
