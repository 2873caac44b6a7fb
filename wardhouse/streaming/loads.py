"""Streaming jobs that load rows into data lake tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.money import sum_money
from wardhouse.plans.facilities.changes import MAINTAINED_FACILITY, get_latest_changes
from wardhouse.plans.maintenance.incremental import append_new_lines
from wardhouse.plans.schemas import (
    DISCHARGE_LINES,
    FACILITY_CHANGES,
    LINE_KEY,
    RAW_DISCHARGES,
)
from wardhouse.plans.star.convert import to_discharges, to_facility_changes
from wardhouse.sources.bucketed import DEFAULT_BUCKETS, BucketedTable
from wardhouse.sources.tables import enable_concurrent_writers
from wardhouse.streaming.feed import Feed


def stream_discharge_load(
    spark: SparkSession, feed: Feed, target: str
) -> StreamingQuery:
    """Append every incoming row to the ``DISCHARGE_LINES`` table at ``target``, exactly once."""
    enable_concurrent_writers(spark)
    lines = to_discharges(feed.read(spark, RAW_DISCHARGES), keep=list(LINE_KEY))
    writer = lines.writeStream.format("parquet").partitionBy(
        *DISCHARGE_LINES.partition_by
    )
    return feed.start(spark, writer.option("path", target))


def stream_drop_resent(spark: SparkSession, feed: Feed, target: str) -> StreamingQuery:
    """Deduplicate incoming lines and append only new ones to the ``DISCHARGE_LINES`` table at ``target``.

    Duplicates are detected using the table's ledger, which stores one bit per line. Stateful deduplication
    would have to retain every key indefinitely, and would shuffle all copies of a line to a single task.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        append_new_lines(batch_df, DISCHARGE_LINES, target)

    return feed.start(
        spark, feed.read(spark, RAW_DISCHARGES).writeStream.foreachBatch(append_batch)
    )


def summarize_batch_totals(lines: DataFrame) -> DataFrame:
    """Return the line count, last line number and total charges per batch, for the sender to reconcile."""
    return lines.groupBy("batch_id").agg(
        F.count("*").alias("line_count"),
        F.max("line_no").alias("last_line_no"),
        sum_money("total_charges"),
    )


def facility_records(target: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """Return the table maintained by ``stream_facility_changes``. Soft-deleted facilities are flagged ``deleted``."""
    return BucketedTable(MAINTAINED_FACILITY, target, "id", buckets)


def read_current_facilities(spark: SparkSession, target: str) -> DataFrame:
    """Read the current facility records built from the change stream, excluding soft-deleted ones."""
    return facility_records(target).read(spark).filter("NOT deleted").drop("deleted")


def stream_facility_changes(
    spark: SparkSession, feed: Feed, target: str
) -> StreamingQuery:
    """Maintain facility records from CDC events alone; read them with ``read_current_facilities(spark, target)``."""
    table = facility_records(target, feed.buckets)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(
            batch_df,
            lambda existing, updates: get_latest_changes(existing.unionByName(updates)),
        )

    changes = to_facility_changes(feed.read(spark, FACILITY_CHANGES))
    return feed.start(spark, changes.writeStream.foreachBatch(upsert_batch))
