"""Parquet tables with atomic, manifest-based commits.

Each write goes to a new subfolder and becomes visible only once a manifest references it. Failed writes leave
the table unchanged, replayed batches are detected by batch ID, and files are never deleted while being read.
"""

from collections.abc import Callable
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.sources.staging import stage
from shelflens.sources.storage import (
    read_manifest,
    unique_name,
    escape_glob,
    write_manifest,
)

# Merges consecutive batches, ordered oldest first, into a single DataFrame.
MergeStrategy = Callable[[list[DataFrame]], DataFrame]

# Compact this many subfolders with equal batch counts into one, so the subfolder count grows logarithmically.
_COMPACTION_THRESHOLD = 8


def appended(batches: list[DataFrame]) -> DataFrame:
    """Union all batches, keeping every row."""
    return reduce(DataFrame.unionByName, batches)


def merge_by_aggregation(aggregate: Callable[[DataFrame], DataFrame]) -> MergeStrategy:
    """Return a strategy that merges batches with `aggregate`. Each batch must be pre-aggregated the same way."""
    return lambda batches: aggregate(appended(batches))


def upsert_by_key(key: str) -> MergeStrategy:
    """Return a strategy that keeps the latest row per `key`, which must be unique within each batch.

    The large base batch is only anti-joined, never aggregated.
    """

    def merge(batches: list[DataFrame]) -> DataFrame:
        base_df, *updates = batches
        changes_df = appended(
            [df.withColumn("_batch", F.lit(index)) for index, df in enumerate(updates)]
        )
        latest_df = (
            changes_df.groupBy(key)
            .agg(F.max_by(F.struct(*base_df.columns), "_batch").alias("row"))
            .select("row.*")
        )
        return (latest_df if len(updates) > 1 else updates[0]).unionByName(
            base_df.join(changes_df.select(key), key, "left_anti")
        )

    return merge


class SavedTable:
    """A table at `path` that supports full overwrites and incremental batch updates."""

    def __init__(self, spark: SparkSession, path: str, merge: MergeStrategy = appended):
        self.spark = spark
        self.path = path
        self.merge = merge

    def exists(self) -> bool:
        return read_manifest(self.spark, self.path) is not None

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if the table does not exist."""
        manifest = read_manifest(self.spark, self.path)
        return manifest["batch"] if manifest else -1

    def folders(self) -> list[str]:
        """Return the Parquet folders in the current manifest. Unreferenced data folders are safe to expire."""
        return [f"{self.path}/{part['folder']}" for part in self._manifest()["parts"]]

    def read(self) -> DataFrame:
        manifest = self._manifest()
        if manifest["upserted"] and self.merge is appended:
            raise ValueError(
                f"the batches in {self.path} need their merge rule; read it with read_saved_table"
            )
        return self._read(manifest["parts"], StructType.fromJson(manifest["schema"]))

    def replace(self, df: DataFrame) -> Self:
        """Overwrite the table with `df`, committed as batch 0."""
        previous_manifest = read_manifest(self.spark, self.path)
        return self._commit(
            [self._write_part(df, batches=1)], df.schema, 0, previous_manifest
        )

    def ensure(self, build: Callable[[], DataFrame]) -> Self:
        """Create the table from `build` unless a previous run has committed it."""
        return self if self.exists() else self.replace(build())

    def apply(self, batch_id: int, build: Callable[[], DataFrame]) -> Self:
        """Merge the result of `build`, unless `batch_id` or a later batch is already committed.

        Only the new batch is written; the merge strategy is applied on read and during compaction.
        """
        previous_manifest = read_manifest(self.spark, self.path)
        if previous_manifest and previous_manifest["batch"] >= batch_id:
            return self
        batch_df = build()
        parts = [
            *(previous_manifest["parts"] if previous_manifest else []),
            self._write_part(batch_df, batches=1),
        ]
        while (
            len(parts) >= _COMPACTION_THRESHOLD
            and parts[-_COMPACTION_THRESHOLD]["batches"] == parts[-1]["batches"]
        ):
            merged_df = self._read(parts[-_COMPACTION_THRESHOLD:], batch_df.schema)
            parts[-_COMPACTION_THRESHOLD:] = [
                self._write_part(
                    merged_df, batches=_COMPACTION_THRESHOLD * parts[-1]["batches"]
                )
            ]
        return self._commit(parts, batch_df.schema, batch_id, previous_manifest)

    def upsert(self, changes: DataFrame) -> Self:
        """Merge `changes` as the next batch. Empty input is a no-op if the table exists."""
        changes = stage(changes)
        return (
            self.apply(self.last_batch() + 1, lambda: changes.rows)
            if changes.count or not self.exists()
            else self
        )

    def _manifest(self) -> dict:
        manifest = read_manifest(self.spark, self.path)
        if manifest is None:
            raise FileNotFoundError(f"no complete table in {self.path}")
        return manifest

    def _read(self, parts: list[dict], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        batches = [
            reader.parquet(escape_glob(f"{self.path}/{part['folder']}"))
            for part in parts
        ]
        return (
            batches[0]
            if len(batches) == 1
            else self.merge(batches).select(*schema.names)
        )

    def _write_part(self, df: DataFrame, batches: int) -> dict:
        folder = unique_name("rows")
        self._write(df, f"{self.path}/{folder}")
        return {"folder": folder, "batches": batches}

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _commit(
        self,
        parts: list[dict],
        schema: StructType,
        batch_id: int,
        previous_manifest: dict | None,
    ) -> Self:
        manifest = {
            "parts": parts,
            "batch": batch_id,
            "upserted": self.merge is not appended,
            "schema": schema.jsonValue(),
        }
        write_manifest(self.spark, self.path, manifest, after=previous_manifest)
        return self


class ScreenedTable(SavedTable):
    """A saved table that routes rows with a non-null `error` to a quarantine partition.

    Accepted and quarantined rows are written in one pass, so the expensive validation step runs only once.
    """

    def accepted(self) -> DataFrame:
        return self.read().filter(F.col("error").isNull()).drop("error")

    def quarantined(self) -> DataFrame:
        return self.read().filter(F.col("error").isNotNull())

    def _write(self, df: DataFrame, folder: str) -> None:
        outcome = F.when(F.col("error").isNull(), "accepted").otherwise("quarantined")
        df.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(folder)
