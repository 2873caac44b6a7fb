"""File source configuration and query startup for streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardhouse.operators.execution import SHUFFLE_PARTITIONS
from wardhouse.sources.bucketed import DEFAULT_BUCKETS
from wardhouse.sources.tables import Table

# Spark ignores files older than the newest file by more than maxFileAge (default: one week). Copies often
# keep their original modification time and files may arrive years late, so effectively disable the limit.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class Feed:
    """A landing directory for a raw table's Parquet files, and the checkpoint of one job that reads it.

    With an ``interval`` such as ``"5 minutes"`` the job keeps polling. Without one it processes
    the available files and stops, which suits a scheduled run.

    ``state_partitions`` overrides the session's shuffle partitions for the job. Every micro-batch
    processes all state partitions, and their number is fixed on the first run, so about one
    per core is a good choice.

    ``buckets`` is the bucket count of the job's merge target. A micro-batch rewrites only the affected
    buckets. This is also fixed on the first run; aim for tens of megabytes per bucket.
    """

    folder: str
    checkpoint: str
    files_per_increment: int = 1000
    interval: str | None = None
    state_partitions: int | None = None
    buckets: int = DEFAULT_BUCKETS

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read all landed files, regardless of age, as a stream with the table's declared schema."""
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_increment, maxFileAge=_MAX_FILE_AGE
        )
        return reader.schema(table.schema).parquet(self.folder)

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        default_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a streaming query, or resume it from its checkpoint.

        ``default_conf`` holds settings for this query only. Existing session settings take precedence.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A streaming query copies the session config at startup, so the overrides can be reverted afterwards.
        original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, self.state_partitions or original_partitions)
        added_conf = {
            key: value
            for key, value in (default_conf or {}).items()
            if spark.conf.get(key, None) is None
        }
        for key, value in added_conf.items():
            spark.conf.set(key, value)
        try:
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)
            for key in added_conf:
                spark.conf.unset(key)
