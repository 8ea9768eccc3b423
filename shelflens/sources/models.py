"""Save and load the matrices of small, fixed-size models as tables."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from shelflens.functions.matrices import to_lists, to_matrix
from shelflens.sources.saved import SavedTable


def save_matrices(spark: SparkSession, path: str, **matrices: np.ndarray) -> None:
    """Write one record per matrix row, with columns `matrix` (the name), `row` and `values`."""
    tables = [
        pa.table(
            {
                "matrix": pa.repeat(name, len(matrix)),
                "row": np.arange(len(matrix), dtype=np.int32),
                "values": to_lists(matrix.astype(np.float64)),
            }
        )
        for name, matrix in matrices.items()
    ]
    SavedTable(spark, path).replace(
        spark.createDataFrame(pa.concat_tables(tables).combine_chunks()).coalesce(1)
    )


def load_matrices(spark: SparkSession, path: str, *names: str) -> list[np.ndarray]:
    """Load the named matrices from `path`."""
    table = SavedTable(spark, path).read().toArrow().sort_by("row")
    return [
        to_matrix(table.filter(pc.field("matrix") == name)["values"]) for name in names
    ]
