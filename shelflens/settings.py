"""Library settings. Each is read from the Spark session config, so it can be set on a cluster with ``--conf``."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int | str

    def get(self, spark: SparkSession) -> int | str:
        return type(self.default)(spark.conf.get(self.key, str(self.default)))


# Embedding dimension in image_vectors and query_vectors. Vectors of any other dimension are invalid.
VECTOR_WIDTH = Setting("spark.shelflens.vectorWidth", 128)

# Image decoder: "png" reads 8-bit PNG, and "pillow" reads JPEG and every other format Pillow supports.
PICTURE_DECODER = Setting("spark.shelflens.pictureDecoder", "png")

# The remaining settings control how work is partitioned. They affect query plans, never exact results.

# Maximum size of data to broadcast to executors. Anything larger is shuffled instead.
BROADCAST_BYTES = Setting("spark.shelflens.broadcastBytes", 16 * 2**20)

# Maximum number of vectors from each side that one task compares at a time.
TILE_ROWS = Setting("spark.shelflens.tileRows", 65_536)

# A key with more rows than this is treated as skewed and split across several tasks.
ROWS_PER_KEY = Setting("spark.shelflens.rowsPerKey", 50_000)

# A graph is contracted with joins until at most this many edges remain, then processed in a single task.
EDGES_PER_TASK = Setting("spark.shelflens.edgesPerTask", 500_000)
