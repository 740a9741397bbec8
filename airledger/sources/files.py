"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """Total size in bytes and file count of a set of directories."""

    bytes: int
    files: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths that match a glob pattern, in descending order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().toString()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_storage_usage(spark: SparkSession, paths: Iterable[str]) -> StorageUsage:
    """Return the total size and file count of the given directories."""
    summaries = [
        fs.getContentSummary(hadoop_path)
        for fs, hadoop_path in (_resolve_hadoop_path(spark, path) for path in paths)
    ]
    return StorageUsage(
        sum(summary.getLength() for summary in summaries),
        sum(summary.getFileCount() for summary in summaries),
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Raise ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise (
            FileExistsError(path)
            if fs.exists(hadoop_path)
            else OSError(f"could not create {path}")
        )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
