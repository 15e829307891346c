"""File system helpers that use the Hadoop FileSystem API to support any URI Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, uri: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, so that it resolves to the same location on every node."""
    fs, path = resolve(spark, uri)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = resolve(spark, uri)
    return fs.exists(path)


def size_bytes(spark: SparkSession, uri: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, path = resolve(spark, uri)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def touch(spark: SparkSession, uri: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, path = resolve(spark, uri)
    fs.createNewFile(path)


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small text file fully into memory."""
    fs, path = resolve(spark, uri)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = resolve(spark, uri)
    with closing(fs.create(path, False)) as stream:
        stream.write(bytearray(text.encode()))


def entries(spark: SparkSession, uri: str) -> Iterator[str]:
    """List the names in a directory, except those Spark treats as hidden. A missing directory yields nothing."""
    fs, path = resolve(spark, uri)
    names = (
        (status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else ()
    )
    return (name for name in names if not name.startswith(("_", ".")))


def as_glob(uri: str) -> str:
    """Return a glob matching only this file or directory. Spark requires a glob to stream a single file."""
    parent, _, name = uri.rstrip("/").rpartition("/")
    return f"{parent or '.'}/{{{escape_glob(name)}}}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)
