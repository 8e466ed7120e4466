"""File metadata and marker file helpers for any Hadoop-compatible file system (HDFS, object stores, local)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """Metadata for a file or directory in a listing."""

    name: str
    size: int
    modified: int


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``. Also works for URIs, which ``pathlib`` would mangle."""
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def matches(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in ``folder`` matches the glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, join(folder, pattern))
    return bool(fs.globStatus(hadoop_path))


def list_status(spark: SparkSession, path: str) -> list[FileStatus]:
    """List a directory's entries sorted by name. Returns one entry for a file and an empty list for a missing path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    entries = (statuses[i] for i in range(len(statuses)))
    return sorted(
        FileStatus(
            entry.getPath().getName(), entry.getLen(), entry.getModificationTime()
        )
        for entry in entries
    )


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so readers can never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not exist. Creates parent directories as needed."""
    fs, source_path = _get_fs_and_path(spark, path)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {path} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
    temp_dir = join(parent, f"temporary-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
