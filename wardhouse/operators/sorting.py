"""Global sort and rank with a single shuffle of the input rows."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wardhouse.functions.money import is_finite
from wardhouse.operators.execution import choose_partition_count
from wardhouse.operators.quantiles import histogram, with_rank_ranges
from wardhouse.sources.scratch import materialize_with_metric

ROWS_PER_TASK = 50_000


def _with_sort_position(df: DataFrame, boundaries: list[Row]) -> DataFrame:
    """Add ``_place``, an approximate sort position in the same partition as the row's exact position.

    ``boundaries`` are the sort key values at which partitions end. Rows with a boundary value are
    salted across its full position range, so that a skewed value spans several partitions.
    """
    boundaries = [(-math.inf, 1, 0), *sorted(boundaries)]
    splits = [value for value, _, _ in boundaries if value < math.inf] + [math.inf]
    if len(splits) > 2:
        df = Bucketizer(splits=splits, inputCol="_number", outputCol="_cut").transform(
            df
        )
    else:
        df = df.withColumn("_cut", F.lit(0))
    # Infinity, the sentinel for missing values, can be a boundary but not a bucket's lower bound.
    bucket = (
        F.when(F.col("_number") == boundaries[-1][0], len(boundaries) - 1)
        .otherwise(F.col("_cut"))
        .cast("int")
    )
    value, first_position, frequency = (
        F.lit(list(column))[bucket] for column in zip(*boundaries)
    )
    offset = F.when(F.col("_number") == value, F.pmod("_lot", frequency)).otherwise(
        frequency
    )
    return df.withColumn("_place", first_position - 1 + offset)


def sort_and_rank(
    df: DataFrame, sort_key: Column, rank_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Sort by a numeric key, ascending, and add ``rank_col``. Null or non-finite keys sort last with a null rank.

    Ties share a rank and leave a gap after it, as with SQL ``RANK``. A histogram provides both the
    ranks and the boundaries of evenly sized partitions. The ranks are unioned with the rows before
    the shuffle, so no join is needed to attach them. For small tables, the partition count is
    limited to what the data can fill at ``rows_per_task``.
    """
    keyed = df.withColumn(
        "_number", F.when(is_finite(sort_key), sort_key + 0.0).otherwise(math.inf)
    )
    rank_ranges = with_rank_ranges(histogram(keyed, [], "_number"), [], "_number")
    rank_ranges, row_count = materialize_with_metric(
        rank_ranges, F.expr("nvl(max(group_size), 1)")
    )
    num_partitions = choose_partition_count(df, row_count / rows_per_task)
    partition_size = -(-row_count // num_partitions)
    # Each partition has at most one boundary value.
    boundaries = rank_ranges.filter(
        f"last_place DIV {partition_size} > (first_place - 1) DIV {partition_size}"
    )
    positioned = _with_sort_position(
        keyed.withColumn("_lot", F.xxhash64(F.spark_partition_id(), *df.columns)),
        boundaries.select("_number", "first_place", "frequency").collect(),
    )
    ranks = rank_ranges.selectExpr(
        "_number",
        "if(_number < double('Infinity'), first_place, 0) AS _rank",
        f"explode(sequence((first_place - 1) DIV {partition_size}, (last_place - 1) DIV {partition_size})) AS _part",
    )
    return (
        positioned.select(
            *keyed.columns, F.expr(f"_place DIV {partition_size} AS _part")
        )
        .unionByName(ranks, allowMissingColumns=True)
        .withColumn("_part", F.col("_part").cast("int"))
        .repartitionById(num_partitions, "_part")
        .withColumn(
            rank_col,
            F.nullifzero(F.max("_rank").over(Window.partitionBy("_part", "_number"))),
        )
        .filter("_rank IS NULL")
        .sortWithinPartitions("_part", "_number")
        .select(*df.columns, rank_col)
    )
