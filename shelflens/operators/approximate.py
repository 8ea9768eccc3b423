"""Approximate nearest neighbour search with an inverted file (IVF) index, whose partitions are called cells.

Scores are exact cosine similarities. Each query probes only a few cells, chosen from the target recall and the
query's distance to its own centroid and to the boundaries of the other cells.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.cells import Cells
from shelflens.operators.nearest import DEFAULT_K, nearest
from shelflens.operators.skew import skew_aware_semi_join
from shelflens.operators.tiles import packed
from shelflens.sources.models import load_matrices, save_matrices
from shelflens.sources.saved import SavedTable, upsert_by_key
from shelflens.sources.staging import Staged, as_dataframe, stage
from shelflens.sources.storage import get_current_release, new_release, read_manifest

DEFAULT_RECALL = 0.97

_CANDIDATES_PER_HIT = 16


@dataclass
class CellIndex:
    """An IVF index of corpus rows, each with a unique `key`, a packed `embedding` and a `cell` ID."""

    cells: Cells
    entries: DataFrame | Staged
    key: str = "path"

    @classmethod
    def build(cls, corpus: DataFrame | Staged, key: str = "path") -> Self:
        """Train the centroids and assign each corpus row to a cell."""
        vectors = stage(corpus)
        cells = Cells.train(vectors)
        return cls(cells, stage(_assign_cells(vectors.rows, cells)), key)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of entries in each cell."""
        counts = as_dataframe(self.entries).groupBy("cell").count().toArrow()
        return np.bincount(
            counts["cell"].to_numpy(),
            counts["count"].to_numpy(),
            max(1, len(self.cells.centres)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = DEFAULT_K,
        recall: float = DEFAULT_RECALL,
        query_key: str | list[str] = "query_id",
        repeats: bool = True,
    ) -> DataFrame:
        """Return the top `k` hits per query at roughly the target `recall`, in the same format as `nearest`.

        A query's hits don't depend on the other queries. A batch with fewer queries than there are cells reads only
        the cells that it probes. As in `nearest`, `repeats` indicates that there may be many duplicate queries.
        """
        probes = self.cells.probes(
            recall, self.sizes, least_rows=_CANDIDATES_PER_HIT * k
        )
        query_probes = stage(packed(queries.withColumn("cell", probes)))
        entries = self.entries
        if query_probes.count < len(self.sizes):
            cell_ids = (
                query_probes.rows.select(F.explode("cell").alias("cell"))
                .distinct()
                .toArrow()["cell"]
                .to_pylist()
            )
            entries = entries.transform(
                lambda df: df.filter(F.col("cell").isin(cell_ids))
            )
        # Renumber cells in spatial order so that the shuffle co-locates the cells a query probes.
        rank = F.expr(
            f"array({', '.join(map(str, np.argsort(self.cells.order_in_space())))})"
        )
        query_probes = query_probes.transform(
            lambda df: df.withColumn(
                "cell", F.transform("cell", lambda cell: rank[cell])
            )
        )
        entries = entries.transform(
            lambda df: df.withColumn("cell", rank[F.col("cell")])
        )
        return nearest(
            query_probes,
            entries,
            k,
            query_key=query_key,
            corpus_key=self.key,
            within="cell",
            repeats=repeats,
        )


def approximate_nearest(
    queries: DataFrame | Staged,
    corpus: DataFrame | Staged,
    k: int = DEFAULT_K,
    *,
    recall: float = DEFAULT_RECALL,
    query_key: str = "query_id",
    corpus_key: str = "path",
) -> DataFrame:
    """Build a temporary index over `corpus`, whose rows must be distinct, and search it."""
    return CellIndex.build(corpus, corpus_key).search(
        as_dataframe(queries), k, recall, query_key
    )


class SavedCellIndex:
    """A cell index persisted under `path`, with incremental upserts and deletes keyed by image path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def exists(self) -> bool:
        return read_manifest(self.spark, self.path) is not None

    def build(self, corpus: DataFrame) -> Self:
        """Rebuild the index from distinct (path, embedding) rows, publishing centroids and entries atomically.

        Entries are sorted by cell, and a large cell spans several files.
        """
        index = CellIndex.build(corpus.select("path", "embedding"))
        with new_release(self.spark, self.path) as release_dir:
            save_matrices(
                self.spark, f"{release_dir}/centres", centres=index.cells.centres
            )
            self._entries(release_dir).replace(
                as_dataframe(index.entries).orderBy("cell", "path")
            )
        return self

    def update(self, corpus: DataFrame) -> Self:
        """Sync the index with `corpus`, reusing the saved centroids. `corpus` should be distinct and staged.

        Only inserted, updated or deleted paths are written; with no changes, nothing is written. Changes are detected
        by comparing hashes, which avoids shuffling unchanged vectors.
        """
        release_dir = get_current_release(self.spark, self.path)
        index = self.load()
        source = corpus.select("path", "embedding")
        version = F.xxhash64("embedding").alias("version")
        source_hashes, saved_hashes = (
            df.select("path", version) for df in (packed(source), index.entries)
        )
        changed_paths = stage(
            source_hashes.join(saved_hashes, ["path", "version"], "left_anti").select(
                "path"
            )
        )
        deleted_paths = index.entries.select("path").join(corpus, "path", "left_anti")
        upserts = _assign_cells(
            skew_aware_semi_join(source, "path", changed_paths), index.cells
        )
        self._entries(release_dir).upsert(
            upserts.unionByName(deleted_paths, allowMissingColumns=True)
        )
        return self

    def load(self) -> CellIndex:
        release_dir = get_current_release(self.spark, self.path)
        return CellIndex(
            self._cells(release_dir),
            self._entries(release_dir).read().filter(F.col("cell").isNotNull()),
        )

    def _cells(self, release_dir: str) -> Cells:
        return Cells(
            self.spark, *load_matrices(self.spark, f"{release_dir}/centres", "centres")
        )

    def _entries(self, release_dir: str) -> SavedTable:
        return SavedTable(self.spark, f"{release_dir}/entries", upsert_by_key("path"))


def _assign_cells(vectors: DataFrame, cells: Cells) -> DataFrame:
    return packed(vectors.withColumn("cell", cells.home()))
