"""Helpers for shared storage paths and the manifests that record committed writes."""

import json
import logging
import re
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_CHUNK_BYTES = 8 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelflens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared folder."""
    if not out_dir:
        out_dir = f"{get_shared_folder(spark)}/{unique_name('shelflens')}"
        logging.getLogger(__name__).info("no out_dir given; saving under %s", out_dir)
    return out_dir


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark would resolve it, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file into driver memory. Use only for files of bounded size, such as manifests or models."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return b"".join(iter(lambda: bytes(stream.readNBytes(_CHUNK_BYTES)), b""))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new file. Fails if the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        for offset in range(0, len(content), _CHUNK_BYTES):
            stream.write(content[offset : offset + _CHUNK_BYTES])


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    """Return the latest manifest in `folder`, or None if nothing has been committed."""

    def is_missing(version: int) -> bool:
        fs, hadoop_path = _resolve_hadoop_path(spark, _manifest_path(folder, version))
        return not fs.exists(hadoop_path)

    # Versions are contiguous from 1, so exponential search finds the latest without a directory listing.
    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest_version = (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )
    return (
        json.loads(read_bytes(spark, _manifest_path(folder, latest_version)))
        if latest_version
        else None
    )


def write_manifest(
    spark: SparkSession, folder: str, manifest: dict, after: dict | None
) -> None:
    """Atomically commit `manifest` as the version following `after`."""
    version = after["version"] + 1 if after else 1
    fs, final_path = _resolve_hadoop_path(spark, _manifest_path(folder, version))
    temp_path = final_path.suffix("." + unique_name("draft"))
    write_bytes(
        spark,
        temp_path.toString(),
        json.dumps(manifest | {"version": version}, indent=1).encode(),
    )
    if fs.exists(final_path) or not fs.rename(temp_path, final_path):
        raise RuntimeError(f"another job changed {folder} at the same time")


@contextmanager
def new_release(spark: SparkSession, folder: str, **details) -> Iterator[str]:
    """Yield a new subfolder path and commit it as the current release if the block succeeds.

    Until then, readers see the previous release, if any. `details` are recorded in the manifest.
    """
    previous_manifest = read_manifest(spark, folder)
    release_name = unique_name("release")
    yield f"{folder}/{release_name}"
    write_manifest(
        spark, folder, {"release": release_name} | details, after=previous_manifest
    )


def get_current_release(spark: SparkSession, folder: str) -> str:
    """Return the subfolder most recently committed by `new_release`."""
    manifest = read_manifest(spark, folder)
    if manifest is None:
        raise FileNotFoundError(f"no complete release in {folder}")
    return f"{folder}/{manifest['release']}"


def _manifest_path(folder: str, version: int) -> str:
    return f"{folder}/_manifests/{version:010d}.json"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    # Resolving the fully qualified class name takes one classpath lookup instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
