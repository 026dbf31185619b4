"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether `path` ends in `.parquet` or is a folder containing a `.parquet` file."""
    fs, pattern = _get_fs_and_path(spark, f"{path}/*.parquet")
    return path.rstrip("/").endswith(".parquet") or bool(fs.globStatus(pattern))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Concatenate in the JVM to avoid a Py4J round trip per path.
    joined = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return re.split(r",(?=[\w+.-]+:/)", joined) if joined else []


def set_modification_time(spark: SparkSession, path: str, epoch_s: int) -> None:
    """Set a file's modification time, raising OSError if the file system does not support it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, 1000 * epoch_s, -1)
    if fs.getFileStatus(hadoop_path).getModificationTime() != 1000 * epoch_s:
        raise OSError(
            f"the file system of {path} does not keep a given modification time"
        )


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or is under it, comparing fully qualified paths."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise ValueError if the paths overlap, since overwriting `output` would modify `source`."""
    if is_within(spark, source, output) or is_within(spark, output, source):
        raise ValueError(
            f"the output {output} needs a location apart from the input {source}"
        )


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist, and return its path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], target
    ):
        raise OSError(f"cannot rename {staging_path} to {path}")


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file, so readers never see a partial write."""
    staging_path = f"{path}.{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    commit_path(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a file written by `write_json_atomic`, or return None if it does not exist."""
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent`, and delete only that folder on exit."""
    path = make_folder(spark, f"{parent}/{purpose}-{uuid4().hex}")
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
