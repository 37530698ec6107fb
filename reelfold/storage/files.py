"""Utilities for small control files on any file system in the session's Hadoop configuration."""

import re
from collections.abc import Mapping
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from reelfold.errors import MissingInput


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_worker_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a `qualify_path` result.

    This is the equivalent of `resolve_hadoop_path` for Python workers, which have no session.
    """
    # Hadoop doesn't URL-encode its paths and uses its own S3 schemes (s3a, s3n).
    return FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", qualified_path), safe=":/@")
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file or non-empty directory. Failed writes leave empty ones."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def require_paths(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Raise `MissingInput` listing any paths that are missing or are empty directories."""
    missing = [
        f"{name} ({path})"
        for name, path in paths.items()
        if not has_content(spark, path)
    ]
    if missing:
        raise MissingInput("required inputs not found: " + ", ".join(missing))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint `path` by modification time, file count and total size to detect changes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        f"{status.getModificationTime()}:{summary.getFileCount()}:{summary.getLength()}"
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, raising `FileExistsError` if `target` already exists."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file by renaming a temporary one, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    move(spark, temp_path, path)
