"""Running sums, minima and maxima over groups of any size.

A plain window processes a whole group, or the whole table if there are no keys, in a single task.
Here the sort order is split into range *buckets*. A small window accumulates each group's bucket
aggregates, and each bucket's rows are then scanned starting from the result of the preceding buckets.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.execution import get_shuffle_partitions

BUCKETS_PER_LOG_UNIT = 64
TIME_BUCKETS_PER_PARTITION = 4


def magnitude_bucket(number: Column) -> Column:
    """Map a finite number to one of fewer than 100,000 order-preserving log-scale buckets, each about 1.6% wide."""
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * BUCKETS_PER_LOG_UNIT)


def with_time_buckets(
    df: DataFrame, time_col: str, times: DataFrame | None = None
) -> DataFrame:
    """Add ``period``, an order-preserving bucket for a non-null ``timestamp_ntz`` column.

    Buckets have roughly equal row counts, so a backlog timestamped within one hour is split as
    finely as data spread over years. Boundaries are quantiles from one scan of the time column.
    Pass ``times`` to read that column from another DataFrame if ``df`` is expensive to compute.
    """
    epoch_seconds = F.expr(
        f"bigint({time_col} - TIMESTAMP_NTZ '1970-01-01') AS _seconds"
    )
    num_buckets = TIME_BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = (
        (times or df)
        .select(epoch_seconds)
        .approxQuantile("_seconds", probabilities, 0.25 / num_buckets)
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries) or {0.0}), math.inf],
        inputCol="_seconds",
    )
    return (
        bucketizer.setOutputCol("period")
        .transform(df.select("*", epoch_seconds))
        .drop("_seconds")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    columns: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_total`` for each of ``columns``.

    The first aggregates the group's preceding rows and is null if there are none; the second
    aggregates the whole group. ``agg_func`` is ``sum``, ``min`` or ``max``. ``bucket`` must be
    non-decreasing in ``order_by``. Tied rows share a bucket, so pre-aggregate heavy ties to avoid skew.
    """
    df = df.withColumn("_bucket", bucket)
    group_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        df.groupBy(*keys, "_bucket")
        .agg(*[agg_func(name).alias(name) for name in columns])
        .select(
            *keys,
            "_bucket",
            F.lit(True).alias("_opening"),
            *[agg_func(name).over(preceding_buckets).alias(name) for name in columns],
            *[
                agg_func(name).over(all_buckets).alias(f"{name}_total")
                for name in columns
            ],
        )
    )
    # Each bucket's starting offset is unioned in and sorted first, which avoids a join.
    preceding_rows = (
        Window.partitionBy("_bucket", *keys)
        .orderBy(F.asc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    output_columns = {
        f"{name}_before": agg_func(name).over(preceding_rows) for name in columns
    }
    output_columns |= {
        f"{name}_total": F.first(f"{name}_total").over(preceding_rows)
        for name in columns
    }
    return (
        df.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(output_columns)
        .filter("_opening IS NULL")
        .drop("_bucket", "_opening")
    )
