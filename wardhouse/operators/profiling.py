"""Raw data profiling: row counts, column profiles and type inference.

Tables are unpivoted into *cells*, one row per ``value``, so a single scan and aggregation
cover all columns.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.text import NUMBER, to_double, to_long

TYPE_WIDENING_ORDER = ("bigint", "double", "string")


def count_dataset_rows(datasets: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Return ``dataset, row_count`` for each dataset, plus a ``total`` row.

    ``datasets`` maps each name to a DataFrame and the aggregate expression that counts its rows.
    """
    counts = [
        df.agg(
            F.lit(name).alias("dataset"), F.zeroifnull(count_expr).alias("row_count")
        )
        for name, (df, count_expr) in datasets.items()
    ]
    return (
        reduce(DataFrame.unionByName, counts)
        .rollup("dataset")
        .agg(F.sum("row_count").alias("row_count"))
        .fillna({"dataset": "total"})
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("posexplode(array(*)) AS (position, value)")


def value_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name, value, frequency`` for all string columns.

    Nulls and empty strings are reported as null, in one or more rows per column. Every column gets
    a null placeholder row with frequency 0, so it is reported even if the table is empty.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    placeholders = df.sparkSession.range(
        len(string_columns), numPartitions=1
    ).selectExpr("int(id)", "NULL", "0")
    return (
        _unpivot_columns(df.select(*string_columns))
        .groupBy("position", "value")
        .count()
        .union(placeholders)
        .withColumn("column_name", F.get(F.lit(string_columns), "position"))
        .selectExpr("column_name", "nullif(value, '') AS value", "count AS frequency")
    )


def most_frequent_value(among: str = "value IS NOT NULL") -> Column:
    """Return an aggregate for the ``value`` with the highest ``frequency``, breaking ties by smallest value."""
    return F.expr(f"min(struct(-frequency, value)) FILTER (WHERE {among})")["value"]


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: missing count, and exact distinct count, lengths and mode of non-missing values."""
    return (
        value_counts(df)
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value IS NULL, frequency, 0)) AS missing_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("min(length(value)) AS min_length"),
            F.expr("max(length(value)) AS max_length"),
            most_frequent_value().alias("top_value"),
            F.expr("max(if(value IS NULL, 0, frequency)) AS top_count"),
        )
    )


def count_conversion_failures(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Count the missing, converted and unparseable values in each numeric string column."""
    # Collapse all parseable values to "0", so only the unparseable strings are shuffled individually.
    outcomes = [
        F.when(parse(F.col(name)).isNull(), F.col(name)).otherwise("0").alias(name)
        for name, parse in parsers.items()
    ]
    return (
        value_counts(df.select(*outcomes))
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value IS NULL, frequency, 0)) AS missing_count"),
            F.expr("sum(if(value = '0', frequency, 0)) AS converted_count"),
            F.expr("sum(if(value <> '0', frequency, 0)) AS lost_count"),
            most_frequent_value(among="value <> '0'").alias("top_lost_text"),
        )
    )


def infer_types(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each group of cells, return the narrowest ``inferred_type`` for its non-empty values, and their count."""
    value = F.col("value")
    type_index = (
        F.when(to_long(value).isNotNull(), 0)
        .when(value.rlike(NUMBER), 1)
        .when(value != "", 2)
    )
    widest_type = F.get(F.lit(list(TYPE_WIDENING_ORDER)), F.max(type_index))
    return cells.groupBy(*keys).agg(
        F.coalesce(widest_type, F.lit("string")).alias("inferred_type"),
        F.count_if(value != "").alias("filled_count"),
    )


def cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each column of an all-string DataFrame to the narrowest type that fits all its values."""
    parsers = {"bigint": to_long, "double": to_double}
    aliases = [f"field_{position}" for position in range(len(df.columns))]
    inferred_types = infer_types(_unpivot_columns(df), ["position"]).collect()
    casts = {
        aliases[i]: parsers[dtype](F.col(aliases[i]))
        for i, dtype, _ in inferred_types
        if dtype in parsers
    }
    return df.toDF(*aliases).withColumns(casts).toDF(*df.columns)
