"""Parquet tables with a declared schema and partitioning."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wardhouse.sources import folders

_SUCCESS_MARKER = "_SUCCESS"
_STREAM_METADATA_DIR = "_spark_metadata"

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_WRITERS = 32


class IncompleteTableError(RuntimeError):
    """Raised when a table's write is still in progress or has failed."""


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file, a committed output directory, or a streaming file sink."""
    markers = (f"{path}/{name}" for name in (_SUCCESS_MARKER, _STREAM_METADATA_DIR))
    return folders.is_file(spark, path) or any(
        folders.exists(spark, marker) for marker in markers
    )


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers for partitioned writes, unless the session already configures them.

    By default a task first sorts all its rows by partition, in memory or on disk. With this setting it
    sorts only the rows remaining once it reaches ``MAX_CONCURRENT_WRITERS`` partitions. The setting
    stays on the session: streaming queries read it on every micro-batch, and unsetting it would break
    a write already planned by another thread.
    """
    if spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None:
        spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, columns with their SQL types, and partition columns."""

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def under(self, root: str) -> str:
        """Return the table's path under the given data lake root."""
        return f"{root.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table with its columns in declared order.

        The schema is not inferred, so a partition value such as ``01`` stays a string, an empty table
        is still readable, and no files are opened in partitions pruned by a filter.
        """
        df = spark.read.schema(self.schema).parquet(path)
        return df.select(*self.columns) if self.partition_by else df

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return spark.createDataFrame([], self.schema).limit(0)

    def write(self, df: DataFrame, path: str, **options: object) -> None:
        """Overwrite the entire table, including stale partitions.

        A path containing anything other than Parquet files in this table's partition layout is
        rejected, so a mistyped target cannot delete an entire data lake or a directory of CSV files.
        """
        if not self._may_replace(df.sparkSession, path):
            raise FileExistsError(
                f"{path} holds something other than a table, so it is not replaced"
            )
        self._writer(df).options(partitionOverwriteMode="static", **options).parquet(
            path, mode="overwrite"
        )

    def replace(self, df: DataFrame, path: str, **options: object) -> DataFrame:
        """Overwrite the table using ``write`` and read it back."""
        self.write(df, path, **options)
        return self.read(df.sparkSession, path)

    def replace_partitions(self, df: DataFrame, path: str) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table."""
        self._writer(df).options(partitionOverwriteMode="dynamic").parquet(
            path, mode="overwrite"
        )
        # Spark does not write a _SUCCESS marker after a dynamic partition overwrite.
        if not is_write_complete(df.sparkSession, path):
            folders.create_marker(df.sparkSession, f"{path}/{_SUCCESS_MARKER}")
        return self.read(df.sparkSession, path)

    def append(self, df: DataFrame, path: str) -> None:
        """Append rows to the table as new files.

        Hadoop's committer commits everything in its attempt's pending directory, which by default
        includes completed task output from an earlier append that was killed. Each append therefore
        uses its own attempt ID.
        """
        attempt_id = secrets.randbelow(2**31)
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.parquet(path, mode="append")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by:
            enable_concurrent_writers(df.sparkSession)
        writer = df.select(*self.columns).write.partitionBy(*self.partition_by)
        return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)

    def _may_replace(self, spark: SparkSession, path: str) -> bool:
        """Return whether every directory level matches this table's layout, ignoring markers and hidden files."""
        prefix = ""
        for expected_glob in [
            *(f"{column}=*" for column in self.partition_by),
            "part-*.parquet",
        ]:
            visible, matched = (
                folders.count_matching(spark, path, prefix + glob)
                for glob in ("[^_.]*", expected_glob)
            )
            if visible != matched:
                return False
            prefix += f"{expected_glob}/"
        return not folders.is_file(spark, path)
