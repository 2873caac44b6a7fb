"""Top-N rows of a table or of each group. Use an ordering without ties for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in order. Each task keeps its local top ``k``, avoiding a global sort."""
    return df.orderBy(*order_by).limit(k)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with equal keys are identical.

    Cheaper than ``dropDuplicates`` on wide rows.
    """
    return first_per_group(df, keys, keys)


def top_n_distinct_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Like ``top_n_per_group``, but duplicate rows count once. Only exact duplicates may tie in ``order_by``.

    Deduplicating first would shuffle the whole table. Instead, each input partition is reduced to
    its local top rows, which also stops a heavily duplicated row from skewing a single task.
    """

    def select_top_distinct(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.dense_rank().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return (
            candidates.withColumn("place", rank).filter(F.col("place") <= n).distinct()
        )

    local_top_n = select_top_distinct(
        df.withColumn("_split", F.spark_partition_id()), *keys, "_split"
    )
    return select_top_distinct(local_top_n.drop("_split"), *keys)
