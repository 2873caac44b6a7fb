"""Helpers for controlling Spark query plans and parallelism."""

import math

from pyspark.sql import Column, DataFrame

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def compute_once(df: DataFrame) -> DataFrame:
    """Prevent downstream recomputation of expensive columns, such as numbers parsed from text.

    Predicate pushdown moves a filter below the projection, re-evaluating a column for every
    reference to it. A single-row generator blocks pushdown without breaking whole-stage codegen.
    Select the required columns first, since the generator also blocks column pruning.
    """
    return df.selectExpr("inline(array(struct(*)))")


def filter_without_recompute(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter on expensive columns without recomputing them."""
    return compute_once(df).filter(condition)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial shuffle partition count configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def choose_partition_count(df: DataFrame, tasks: float) -> int:
    """Return a partition count for ``tasks`` tasks, capped at the shuffle partition count.

    The minimum is two, because Spark plans a single partition differently and small inputs
    should exercise the same plan as large ones.
    """
    return max(2, math.ceil(min(tasks, get_shuffle_partitions(df))))


def repartition_for_compute(
    df: DataFrame, *keys: str, tasks: float = math.inf
) -> DataFrame:
    """Repartition by key before a compute-heavy step; ``tasks`` is that step's maximum useful parallelism.

    Spark sizes tasks by input size, so a small input would get few tasks regardless of downstream cost.
    """
    return df.repartition(choose_partition_count(df, tasks), *keys)


def first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition without scanning the rest.

    This is the ``LocalLimit`` step of ``limit``, which the DataFrame API does not expose on its own.
    Returning early from a Python function would not work, as Spark keeps streaming the partition to it.
    """
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )
