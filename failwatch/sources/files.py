"""File utilities for any Hadoop-compatible file system that Spark can write to."""

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_BACKUP_SUFFIX = ".spare"
_UNREADABLE = object()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def parse_byte_size(spark: SparkSession, size: str) -> int:
    """Convert a Spark size string, such as ``128m``, to bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def write_metadata(spark: SparkSession, path: str, metadata: dict | None) -> None:
    """Write a small JSON metadata file. Passing ``None`` clears the existing metadata.

    A primary and a backup copy are written in turn, so one is always intact. After a crash at any point, readers see
    either the old or the new metadata, even on file systems that cannot atomically rename over an existing file.
    """
    copy_paths = [path + _BACKUP_SUFFIX, path]
    for copy_path in (
        reversed(copy_paths)
        if _read_metadata_file(spark, path) is _UNREADABLE
        else copy_paths
    ):
        _write_metadata_file(spark, copy_path, json.dumps(metadata).encode())


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a metadata file, falling back to its backup. Return ``None`` if it was cleared or never fully written."""
    candidates = (
        _read_metadata_file(spark, copy_path)
        for copy_path in (path, path + _BACKUP_SUFFIX)
    )
    return next(
        (metadata for metadata in candidates if metadata is not _UNREADABLE), None
    )


def _write_metadata_file(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def _read_metadata_file(spark: SparkSession, path: str) -> object:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return _UNREADABLE
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return _UNREADABLE
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return _UNREADABLE
    finally:
        stream.close()


class ManagedDirectory:
    """A uniquely named directory owned by the current run. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
