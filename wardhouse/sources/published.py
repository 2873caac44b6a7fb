"""Atomic table publishing using blue/green directories.

An in-place overwrite deletes the old rows before the new ones exist, and cannot read from its own
target. A published table alternates between two subdirectories instead. The next version is written
to the inactive one and committed with an empty marker file, so an interrupted run leaves the previous
version readable. A version stays intact until the second subsequent publish begins. Concurrent
writers are not supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources import folders
from wardhouse.sources.tables import Table

_VERSION_SLOTS = ("blue", "green")
_VERSION_MARKER_PREFIX = "_version_"


def _read_version(spark: SparkSession, path: str) -> int:
    markers = folders.list_matching_names(spark, path, f"*/{_VERSION_MARKER_PREFIX}*")
    return max(
        (int(name.removeprefix(_VERSION_MARKER_PREFIX)) for name in markers), default=0
    )


def get_current_version_dir(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version under ``path``, or None if there is none."""
    version = _read_version(spark, path)
    return f"{path}/{_VERSION_SLOTS[version % 2]}" if version else None


@contextmanager
def next_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the directory for the next version and commit it if the context exits without an error."""
    version = _read_version(spark, path) + 1
    version_dir = f"{path}/{_VERSION_SLOTS[version % 2]}"
    yield version_dir
    folders.create_marker(spark, f"{version_dir}/{_VERSION_MARKER_PREFIX}{version}")


@dataclass(frozen=True)
class PublishedTable:
    """A table under ``path`` that is replaced atomically."""

    table: Table
    path: str

    def version(self, spark: SparkSession) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return _read_version(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest committed version."""
        version_dir = get_current_version_dir(spark, self.path)
        if not version_dir:
            raise FileNotFoundError(f"Nothing has been published under {self.path}")
        return self.table.read(spark, version_dir)

    def together_with(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the latest version, if there is one, to build the input for a merge."""
        spark = df.sparkSession
        df = df.select(*self.table.columns)
        return df.unionByName(self.read(spark)) if self.version(spark) else df

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and read it back. ``df`` may be derived from the current version."""
        with next_version(df.sparkSession, self.path) as version_dir:
            return self.table.replace(df, version_dir)
