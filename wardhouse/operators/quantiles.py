"""Exact ranks and quantiles of finite numbers, without sorting a group in a single task.

A rank (``place``) is a row's 1-based position in its sorted group. Both operators return one row per
group and distinct value, with its ``frequency``, its rank range ``first_place`` to ``last_place``,
and the ``group_size``. Target ranks are SQL expressions over ``group_size``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.ordered import magnitude_bucket, with_running_totals
from wardhouse.sources.scratch import materialize

FIRST_PLACE, LAST_PLACE = "1", "group_size"
MEDIAN_RANKS = ("(group_size + 1) DIV 2", "group_size DIV 2 + 1")


def percentile_rank_expr(percent: int) -> str:
    """Return SQL for the rank of a nearest-rank percentile: that percentage of the group size, rounded up."""
    return f"(group_size * {percent} + 99) DIV 100"


def _contains_rank(place: str) -> str:
    return f"first_place <= {place} AND {place} <= last_place"


def value_at_rank(value_col: str, place: str) -> Column:
    """Return an aggregate that selects the value at rank ``place`` from a group's ranked values."""
    return F.expr(f"min({value_col}) FILTER (WHERE {_contains_rank(place)})")


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with its ``frequency``."""
    return df.groupBy(*keys, value_col).agg(F.expr("count(*) AS frequency"))


def with_rank_ranges(
    counts: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Add the rank range and group size to every value of a histogram."""
    sort_key = -F.col(value_col) if descending else F.col(value_col)
    return with_running_totals(
        counts, keys, [sort_key], magnitude_bucket(sort_key), ["frequency"]
    ).selectExpr(
        *counts.columns,
        "nvl(frequency_before, 0) + 1 AS first_place",
        "nvl(frequency_before, 0) + frequency AS last_place",
        "frequency_total AS group_size",
    )


def rank_values_near_targets(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Sequence[str]
) -> DataFrame:
    """Rank only the values near the target ``ranks``, which is much cheaper for high-cardinality columns.

    The first pass counts rows per magnitude bucket and finds the buckets containing the target
    ranks. The second pass shuffles only the rows in those buckets. Keys must not be null.
    """
    df = df.withColumn("_bucket", magnitude_bucket(F.col(value_col)))
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        histogram(df, keys, "_bucket")
        .withColumn(
            "last_place", F.sum("frequency").over(group_window.orderBy("_bucket"))
        )
        .withColumn("group_size", F.sum("frequency").over(group_window))
        .withColumn("first_place", F.expr("last_place - frequency + 1"))
        .filter(" OR ".join(map(_contains_rank, ranks)))
        .selectExpr(*keys, "_bucket", "first_place - 1 AS _earlier", "group_size")
    )
    bucket_running_count = F.sum("frequency").over(
        Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    )
    return (
        histogram(
            df.join(materialize(target_buckets), [*keys, "_bucket"]),
            target_buckets.columns,
            value_col,
        )
        .withColumn("last_place", F.col("_earlier") + bucket_running_count)
        .selectExpr(
            *keys,
            value_col,
            "frequency",
            "last_place - frequency + 1 AS first_place",
            "last_place",
            "group_size",
        )
    )
