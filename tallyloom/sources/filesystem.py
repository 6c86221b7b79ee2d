"""File listing and small-file I/O for any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (absolute, with scheme), as Spark reports it."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a percent-encoded URI that PyArrow can open on executors."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def open_in_task(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob pattern."""
    fs, hadoop_path = get_hadoop_fs_and_path(
        spark, f"{literal_path(base_dir)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def remove_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete ``temp_dir``. Only pass a directory the caller created in this run."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, temp_dir)
    fs.delete(hadoop_path, True)


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a file into memory. Raises ``ValueError`` if it is larger than ``max_bytes``."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = get_hadoop_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
