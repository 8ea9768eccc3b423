"""Nearest-centroid classification by cosine similarity. The model is a table with one row per label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.operators.nearest import nearest
from shelflens.operators.sums import sum_vectors
from shelflens.sources.staging import stage


def compute_label_centroids(examples: DataFrame, label_col: str) -> DataFrame:
    """Return the L2-normalized sum of each non-null label's vectors as `embedding`."""
    return sum_vectors(
        examples.filter(F.col(label_col).isNotNull()),
        label_col,
        "embedding",
        unit_length=True,
    )


def predict_nearest_label(
    items: DataFrame, key_col: str, centroids: DataFrame, output_col: str
) -> DataFrame:
    """Replace each item's embedding with the label of its nearest centroid, as `output_col`, and its `score`."""
    return nearest(
        items,
        stage(centroids.toDF(output_col, "embedding")),
        1,
        query_key=key_col,
        corpus_key=output_col,
    ).drop("rank")
