"""Hadoop FileSystem helpers for operations the DataFrame API lacks. Not used to transfer table data."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    escaped_dir = re.sub(r"[][*?{}\\]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve_path(spark, f"{escaped_dir}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the base names of the entries under ``folder`` that match a glob pattern."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries under ``folder`` that match a glob pattern."""
    return len(_glob_status(spark, folder, pattern))


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file, for header inspection."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it exists. An empty file cannot be partially written."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file with the given content, failing if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits.

    The returned path includes its URI scheme, so non-Hadoop libraries resolve it to the same directory.
    """
    fs, hadoop_path = _resolve_path(
        spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it when the context exits."""
    path = create_temporary_folder(spark, parent, label)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
