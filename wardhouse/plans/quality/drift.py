"""Measure year-over-year distribution drift in each fact column, which static rules cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.money import is_finite
from wardhouse.operators.execution import filter_without_recompute
from wardhouse.operators.ordered import magnitude_bucket, with_running_totals
from wardhouse.plans.schemas import DISCHARGE
from wardhouse.sources.scratch import materialize

TEXT_BUCKETS = 4096

_YEAR = "discharge_year"
_COMPARISON_KEYS = ["year", "column_name"]


def _build_histograms(facts: DataFrame) -> DataFrame:
    """Count rows by year, column and value. Values go in ``number`` or ``text``; both are null for missing values."""
    stack_args = [
        f"'{name}', "
        + (
            f"double(NULL), {name}"
            if data_type == "string"
            else f"double({name}), string(NULL)"
        )
        for name, data_type in DISCHARGE.columns.items()
        if name != _YEAR
    ]
    return (
        filter_without_recompute(facts, f"{_YEAR} IS NOT NULL")
        .selectExpr(
            _YEAR,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, number, text)",
        )
        .groupBy(
            _YEAR,
            "column_name",
            F.when(is_finite(F.col("number")), F.col("number")).alias("number"),
            "text",
        )
        .count()
    )


def discharge_drift(facts: DataFrame) -> DataFrame:
    """Compare each column's distribution with the previous year's, where both years have facts.

    Returns the missing-value rate for both years and the exact ``distance`` over non-missing values:
    the Kolmogorov-Smirnov statistic for numeric columns and the total variation distance for string
    columns. The distance is null if either year has only missing values.
    """
    # Emit each count twice: as ``later`` for its own year and as ``earlier`` for the next year.
    year_pair_expr = f"stack(2, bigint({_YEAR}), count, 0L, {_YEAR} + 1L, 0L, count) AS (year, later, earlier)"
    paired_counts = (
        _build_histograms(facts)
        .selectExpr("column_name", "number", "text", year_pair_expr)
        .groupBy(*_COMPARISON_KEYS, "number", "text")
        .agg(F.sum("later").alias("later_rows"), F.sum("earlier").alias("earlier_rows"))
    )
    non_null_counts = {
        side: F.expr(f"if(number IS NULL AND text IS NULL, 0, {side}_rows)")
        for side in ("later", "earlier")
    }
    bucket = F.coalesce(
        magnitude_bucket(F.col("number")), F.pmod(F.hash("text"), TEXT_BUCKETS)
    )
    count_columns = ["later", "earlier", "later_rows", "earlier_rows"]
    totals = with_running_totals(
        materialize(paired_counts).withColumns(non_null_counts),
        _COMPARISON_KEYS,
        ["number"],
        bucket,
        count_columns,
    )

    def abs_share_diff(later: str, earlier: str) -> str:
        return f"abs(try_divide({later}, later_total) - try_divide({earlier}, earlier_total))"

    cdf_diff = abs_share_diff(
        "nvl(later_before, 0) + later", "nvl(earlier_before, 0) + earlier"
    )
    return (
        totals.filter("later_rows_total > 0 AND earlier_rows_total > 0")
        .groupBy(*_COMPARISON_KEYS)
        .agg(
            F.expr(
                "max((later_rows_total - later_total) / later_rows_total) AS missing_share"
            ),
            F.expr(
                "max((earlier_rows_total - earlier_total) / earlier_rows_total) AS earlier_missing_share"
            ),
            F.expr(
                f"if(count(text) > 0, sum({abs_share_diff('later', 'earlier')}) / 2, max({cdf_diff})) AS distance"
            ),
        )
        .selectExpr(f"int(year) AS {_YEAR}", "* EXCEPT (year)")
    )
