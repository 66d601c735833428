"""File utilities for any Hadoop-compatible file system accessible to Spark."""

import json
import uuid
from collections.abc import Callable
from contextlib import closing
from datetime import UTC, datetime
from itertools import count
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 if ``path`` is a directory or does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else 0


def folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return the modification time of the file at ``path``, in UTC."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    epoch_millis = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime.fromtimestamp(epoch_millis / 1000, UTC)


def list_hidden_files(spark: SparkSession, path: str) -> set[str]:
    """List the files under ``path`` that Spark readers skip because of a ``_`` or ``.`` prefix."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hidden_files = set()
    for depth in count():
        depth_glob = hadoop_path.suffix("/*" * depth)
        if not fs.globStatus(depth_glob):
            return hidden_files
        for status in fs.globStatus(depth_glob.suffix("/[_.]*")) or ():
            files = fs.listFiles(status.getPath(), True)
            while files.hasNext():
                hidden_files.add(files.next().getPath().toString())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small JSON file. ``path`` must not already exist."""
    write_bytes(spark, path, json.dumps(value).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file. ``path`` must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as file:
        file.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], Any]
) -> Any:
    """Read a small JSON file, creating it from ``default_factory()`` if it does not exist."""
    if not exists(spark, path):
        write_json(spark, path, default_factory())
    return read_json(spark, path)


class OwnFolders:
    """Allocates unique directory paths under ``parent`` and deletes only those it allocated."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent.rstrip("/")
        self._paths: set[str] = set()

    def new(self, prefix: str) -> str:
        """Allocate a unique path and track it for cleanup."""
        path = f"{self._parent}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._paths.add(path)
        return path

    def release(self, path: str) -> None:
        """Delete ``path`` if it was allocated by :meth:`new`; otherwise do nothing."""
        if path in self._paths:
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)

    def release_part(self, path: str, child_name: str) -> None:
        """Delete only the entry ``child_name`` from a directory allocated by :meth:`new`."""
        if path in self._paths and exists(self._spark, path):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            for status in fs.listStatus(hadoop_path):
                if status.getPath().getName() == child_name:
                    fs.delete(status.getPath(), True)

    def release_all(self) -> None:
        """Delete every directory allocated by :meth:`new`."""
        for path in list(self._paths):
            self.release(path)
