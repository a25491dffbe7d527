"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    """File count and total size, including marker files such as `_SUCCESS`."""

    n_files: int
    n_bytes: int


def make_folder_name(label: str, key: object) -> str:
    """Build a portable directory name from a slug of `label` and a hash of `key` for uniqueness."""
    slug = re.sub("[^A-Za-z0-9]+", "-", label)[-80:].strip("-") or "unnamed"
    return f"{slug}-{hashlib.sha256(json.dumps(key).encode()).hexdigest()[:16]}"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, src_path = resolve_path(spark, src)
    dst_path = resolve_path(spark, dst)[1]
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"{src} could not become {dst}.")


def remove_temp_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory.

    Use only for randomly named directories that the caller created in this run.
    """
    fs, hadoop_path = resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the disk usage of a file or directory without loading its listing into Python."""
    fs, hadoop_path = resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """Return (name, is_directory) per entry, or an empty list if `folder` is not a directory."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return [
        (status.getPath().getName(), status.isDirectory())
        for status in fs.listStatus(hadoop_path)
    ]


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Atomically create a small file and return its fully qualified path."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by someone else.")
    return hadoop_path.toString()
