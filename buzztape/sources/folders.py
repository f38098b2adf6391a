"""Path utilities for any file system Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write option for tables whose readers rely on the _SUCCESS marker, which a cluster may disable.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    """List the names of the folders under `path` that have a _SUCCESS marker."""
    fs, marker_glob = resolve_hadoop_path(spark, f"{path}/*/_SUCCESS")
    markers = fs.globStatus(marker_glob) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List file and folder names directly under `path`, or return [] if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def mark_committed(spark: SparkSession, path: str) -> None:
    """Write the _SUCCESS marker that `list_committed_folders` looks for."""
    write_bytes(spark, f"{path}/_SUCCESS", b"")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within a file system. `target` must not already exist."""
    fs, source = resolve_hadoop_path(spark, path)
    _, destination = resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not move {path} to {target}.")
