"""Repartition the fact table into finer partitions and evenly sized files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.plans.schemas import DISCHARGE, SEVERITY
from wardhouse.sources.scratch import materialize_with_metric
from wardhouse.sources.tables import Table

DISCHARGE_BY_YEAR_AND_SEVERITY = Table(
    DISCHARGE.name, DISCHARGE.columns, ("discharge_year", SEVERITY)
)

# Roughly 80 MB of Parquet.
DEFAULT_FILE_ROW_LIMIT = 5_000_000


def repartition_discharges(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    file_row_limit: int = DEFAULT_FILE_ROW_LIMIT,
) -> DataFrame:
    """Copy the fact table to ``target_path``, partitioned by year and severity, and return file statistics.

    A partition that needs m files is salted across m dedicated tasks, so large partitions are written
    in parallel and small ones are not fragmented. Regardless of table size, each task reads about one
    file's worth of rows, needs no sort and buffers one open file. A task that exceeds the row limit
    rolls over to a new file, so the partition ends up with between m and 2m files.
    """
    if file_row_limit < 1:
        raise ValueError("file_row_limit must be positive")
    if source_path.rstrip("/") == target_path.rstrip("/"):
        raise ValueError("The table cannot be rewritten onto itself")
    partition_cols = DISCHARGE_BY_YEAR_AND_SEVERITY.partition_by
    # Salting by file path and row index spreads duplicate rows too, and is deterministic across task retries.
    facts = DISCHARGE.read(spark, source_path).select(
        "*",
        F.struct(*partition_cols).alias("part"),
        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("lot"),
    )
    file_counts = facts.groupBy("part").agg(
        F.expr(f"ceil(count(*) / {file_row_limit}) AS files")
    )
    task_ranges, num_tasks = materialize_with_metric(
        file_counts.selectExpr(
            "*", "sum(files) OVER (ORDER BY part) - files AS first_task"
        ),
        F.sum("files"),
    )
    # Broadcast the task ranges (one row per partition). A shuffle join would sort each partition's facts in one task.
    repartitioned = (
        facts.join(F.broadcast(task_ranges), "part")
        .select(
            *DISCHARGE.columns, F.expr("int(first_task + pmod(lot, files)) AS task")
        )
        .repartitionById(num_tasks or 1, "task")
    )
    written = DISCHARGE_BY_YEAR_AND_SEVERITY.replace(
        repartitioned, target_path, maxRecordsPerFile=file_row_limit
    )
    return (
        written.groupBy(*partition_cols, "_metadata.file_path")
        .count()
        .groupBy(*partition_cols)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS file_count"),
            F.expr("max(count) AS largest_file_rows"),
            F.expr(f"bigint({file_row_limit}) AS file_row_limit"),
        )
    )
