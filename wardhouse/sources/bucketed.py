"""Bucketed published tables for frequent merges, where each merge rewrites only the affected buckets.

Rows are hash-partitioned into buckets by key. Each bucket alternates between two directories, and
a small published manifest tracks which one is active. Merges are therefore atomic: all changes
become visible at once, and an interrupted merge leaves the table unchanged.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.sources.published import PublishedTable
from wardhouse.sources.scratch import materialize_with_metric, scratch_scope
from wardhouse.sources.tables import Table

DEFAULT_BUCKETS = 16

# Manifest of active directories. Bucket b is stored in directory 2b or 2b + 1.
_LAYOUT = Table("layout", {"folders": "array<int>"})


@dataclass(frozen=True)
class BucketedTable:
    """A table under ``path``, hash-partitioned by ``key``. The number of ``buckets`` is fixed at the first merge."""

    table: Table
    path: str
    key: str
    buckets: int = DEFAULT_BUCKETS

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._rows_in(spark, self._layout.read(spark).first().folders)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite the affected buckets with ``merge_fn(existing, changes)`` and return their new contents.

        ``merge_fn`` must return at least one row for every affected bucket, and none for other buckets.
        """
        spark = changes.sparkSession
        is_new = not self._layout.version(spark)
        current_dirs = (
            range(0, 2 * self.buckets, 2)
            if is_new
            else self._layout.read(spark).first().folders
        )
        bucket = F.pmod(F.hash(self.key), len(current_dirs))
        with scratch_scope(spark):
            changes, affected = materialize_with_metric(
                changes.select(*self.table.columns), F.collect_set(bucket)
            )
            next_dirs = list(current_dirs)
            for bucket_id in affected:
                next_dirs[bucket_id] ^= 1
            merged = merge_fn(
                self._rows_in(
                    spark, (current_dirs[bucket_id] for bucket_id in affected)
                ),
                changes,
            )
            partitioned = merged.withColumn(
                "folder", _int_array_literal(next_dirs)[bucket]
            ).hint("rebalance", "folder")
            self._files.replace_partitions(partitioned, f"{self.path}/buckets")
        self._layout.publish(
            spark.range(0, 1, 1, 1).select(
                _int_array_literal(next_dirs).alias("folders")
            )
        )
        return self._rows_in(spark, (next_dirs[bucket_id] for bucket_id in affected))

    @property
    def _layout(self) -> PublishedTable:
        return PublishedTable(_LAYOUT, f"{self.path}/layout")

    @property
    def _files(self) -> Table:
        return Table(
            self.table.name, {**self.table.columns, "folder": "int"}, ("folder",)
        )

    def _rows_in(self, spark: SparkSession, dir_ids: Iterable[int]) -> DataFrame:
        if not self._layout.version(spark):
            return self.table.empty(spark)
        return (
            self._files.read(spark, f"{self.path}/buckets")
            .filter(F.col("folder").isin(*dir_ids))
            .drop("folder")
        )


def _int_array_literal(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")
