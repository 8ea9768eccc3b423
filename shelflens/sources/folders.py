"""Distributed reads and writes of folders as DataFrames of path, modified_at and content.

Spark's file sources skip empty files and names that start with an underscore, and hold the whole listing
in one process. An image store must be reconciled with its catalog file by file, so those sources are used
only where there is no alternative: decoding images in the JVM.
"""

import errno
import os
import posixpath
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.paths import file_name, is_unsafe_path
from shelflens.functions.png import encode_png
from shelflens.schemas import enforce_schema
from shelflens.sources.staging import Staged, stage
from shelflens.sources.storage import resolve_output_folder, qualify_path, escape_glob

_FILES_PER_TASK = 20_000
_NAMES_PER_BATCH = 10_000
_CONTENTS_PER_BATCH = 256
# Errors caused by the path itself, such as a parent folder that already exists as a file.
_INVALID_PATH_ERRNOS = {errno.EEXIST, errno.EISDIR, errno.ENOTDIR, errno.ENAMETOOLONG}


def list_files(
    spark: SparkSession, root: str, folder: str = "", recursive: bool = False
) -> DataFrame:
    """Return the `path`, relative to `root`, of each file in `folder`. Sibling folders are listed in parallel."""
    location = qualify_path(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_file_system(location)
        for batch in batches:
            for parent in batch["path"].to_pylist():
                for entries in batched(
                    _entries(file_system, posixpath.join(base_path, parent)),
                    _NAMES_PER_BATCH,
                ):
                    names, is_folder = zip(*entries)
                    paths = [posixpath.join(parent, name) for name in names]
                    yield pa.record_batch({"path": paths, "is_folder": is_folder})

    parents = spark.range(1, numPartitions=1).select(F.lit(folder).alias("path"))
    listing = None
    while True:
        children = parents.mapInArrow(list_folders, "path string, is_folder boolean")
        children = stage(children).rows if recursive else children
        listing = children if listing is None else listing.union(children)
        if not recursive or children.filter("is_folder").isEmpty():
            return listing.filter("NOT is_folder").select("path")
        parents = children.filter("is_folder").repartition(
            spark.sparkContext.defaultParallelism, "path"
        )


def read_files(paths: DataFrame, root: str) -> DataFrame:
    """Read the file at each `path`, relative to `root`, in parallel across the cluster."""
    spark = paths.sparkSession
    location = qualify_path(spark, root)
    staged_paths = stage(paths.select("path"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_file_system(location)
        for batch in batches:
            for chunk in batched(batch["path"].to_pylist(), _CONTENTS_PER_BATCH):
                infos = file_system.get_file_info(
                    [posixpath.join(base_path, path) for path in chunk]
                )
                contents = pa.array(
                    [_read_file_bytes(file_system, info.path) for info in infos],
                    pa.binary(),
                )
                mtimes = pa.array(
                    [info.mtime_ns // 1000 for info in infos], pa.timestamp("us")
                )
                yield pa.record_batch(
                    {"path": chunk, "modified_at": mtimes, "content": contents}
                )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, staged_paths.count // _FILES_PER_TASK
    )
    schema = "path string, modified_at timestamp_ntz, content binary"
    return staged_paths.rows.repartition(num_partitions, "path").mapInArrow(
        read_partition, schema
    )


def read_images_as_png(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Decode the JPEG, GIF, BMP and PNG images directly in `folder` in the JVM, and re-encode them as PNG.

    Files that cannot be decoded get empty content. Files that Spark's reader skips because of their names are
    decoded from renamed copies.
    """
    decoded = _decode_image_folder(spark, root, folder)
    skipped = stage(
        read_files(
            list_files(spark, root, folder).join(decoded, "path", "left_anti"), root
        )
    )
    if not skipped.count:
        return decoded
    alias = F.concat(F.lit("copies/"), F.sha1("path")).alias("alias")
    tmp_dir = resolve_output_folder(spark, None)
    # Spark rejects a folder with no readable files, so pad empty files with one byte.
    write_files(
        skipped.rows.select(alias, F.expr("nvl(nullif(content, X''), X'00')")).toDF(
            "path", "content"
        ),
        tmp_dir,
    )
    copies = _decode_image_folder(spark, tmp_dir, "copies").selectExpr(
        "path AS alias", "content"
    )
    return decoded.unionByName(
        skipped.rows.select("path", "modified_at", alias)
        .join(copies, "alias")
        .drop("alias")
    )


def _decode_image_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    @F.arrow_udf("binary")
    def to_png(images: pa.Array) -> pa.Array:
        return pa.array(
            [_encode_as_png(**image.as_py()) for image in images], pa.binary()
        )

    images = spark.read.format("image").load(escape_glob(f"{root}/{folder}"))
    name = F.url_decode(F.replace(file_name("image.origin"), F.lit("+"), F.lit("%2B")))
    files = images.select(
        F.concat(F.lit(f"{folder}/"), name).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        to_png(F.struct("image.height", "image.width", "image.data")).alias("content"),
    )
    return enforce_schema(files, "image_files")


def write_files(df: DataFrame, root: str) -> Staged:
    """Write each row's `content` to its `path` under `root`, overwriting existing files, and return rejected paths.

    A path is rejected if it could escape `root` or is invalid on the file system. Writes are
    idempotent, so a task retry or a rerun produces the same files.
    """
    location = qualify_path(df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_file_system(location)
        for batch in batches:
            rejected_paths = [
                row["path"]
                for row in batch.to_pylist()
                if row["unsafe"]
                or not _try_write(file_system, base_path, row["path"], row["content"])
            ]
            yield pa.record_batch({"path": pa.array(rejected_paths, pa.string())})

    flagged = df.select(
        "path",
        "content",
        (is_unsafe_path("path") | F.col("path").contains("\0")).alias("unsafe"),
    )
    return stage(flagged.mapInArrow(write_partition, "path string"))


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.realpath(path)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def _entries(file_system: fs.FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield (name, is_folder) for each direct child of `folder`, or nothing if the folder does not exist."""
    if not isinstance(file_system, fs.LocalFileSystem):
        for info in file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            yield info.base_name, not info.is_file
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir(follow_symlinks=False):
                    yield entry.name, not entry.is_file()


def _encode_as_png(height: int, width: int, data: bytes) -> bytes:
    """Encode greyscale, BGR or BGRA pixel data from Spark's image source as an RGB PNG."""
    if not data:
        return b""
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, -1)
    return encode_png(pixels[..., [0, 0, 0] if pixels.shape[2] == 1 else [2, 1, 0]])


def _read_file_bytes(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _try_write(
    file_system: fs.FileSystem, base_path: str, path: str, content: bytes
) -> bool:
    target = posixpath.join(base_path, path)
    if (
        isinstance(file_system, fs.LocalFileSystem)
        and os.path.commonpath([base_path, os.path.realpath(target)]) != base_path
    ):
        return False
    try:
        file_system.create_dir(posixpath.dirname(target))
        with file_system.open_output_stream(target, compression=None) as stream:
            stream.write(content)
    except OSError as error:
        if error.errno not in _INVALID_PATH_ERRNOS:
            raise
        return False
    return True
