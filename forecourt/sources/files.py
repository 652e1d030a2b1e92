"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append path components to a local path or a URI."""
    return posixpath.join(base_path, *parts)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, absolute URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


@contextmanager
def create_file(spark: SparkSession, path: str) -> Iterator[Callable[[bytes], None]]:
    """Create or overwrite a file, yield its write function and close it on exit."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        yield stream.write
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str, max_bytes: int | None = None) -> bytes:
    """Read a small file in full, or the first ``max_bytes`` bytes of a file of any size."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if max_bytes is None else stream.readNBytes(max_bytes)
        )
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. ``target`` must not already exist."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a small JSON object to a file."""
    with create_file(spark, path) as write:
        write(json.dumps(record).encode())


def read_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON object written by ``write_record``.

    Return None if the file is missing or malformed, for example after being truncated by a crash.
    """
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_file(spark, path))
    except json.JSONDecodeError:
        return None
