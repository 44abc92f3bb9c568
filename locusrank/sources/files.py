"""File listing and marker file utilities for any file system Spark is configured to use."""

import hashlib
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str
    name: str
    is_folder: bool


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def glob_entries(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and directories that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        FileEntry(
            status.getPath().toString(),
            status.getPath().getName(),
            status.isDirectory(),
        )
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It cannot be partially written, so it is safe to use as a commit marker."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    return next(_iter_data_files(spark, path), None) is not None


def require_data(spark: SparkSession, path: str) -> None:
    if not has_data(spark, path):
        raise FileNotFoundError(f"there are no data files at {path}")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` or the first data file under it has a ``.parquet`` extension."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    first_file = next(_iter_data_files(spark, path), None)
    return first_file is not None and first_file.getPath().getName().endswith(
        ".parquet"
    )


def fingerprint(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """Return a hash that changes with the settings, or when a data file under ``paths`` is added, removed or rewritten.

    Only file metadata is read.
    """
    for path in paths:
        require_data(spark, path)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    metadata_hash = listing.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return hashlib.sha256(repr((metadata_hash, settings)).encode()).hexdigest()[:32]


def _iter_data_files(spark: SparkSession, pattern: str) -> Iterator[Any]:
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    for match in filesystem.globStatus(hadoop_path) or []:
        listing = filesystem.listFiles(match.getPath(), True)
        while listing.hasNext():
            status = listing.next()
            if not status.getPath().getName().startswith(("_", ".")):
                yield status
