"""Exact ranks and quantiles, computed from histograms to avoid sorting a whole group in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.money import to_cents
from wardhouse.operators.execution import filter_without_recompute
from wardhouse.operators.quantiles import (
    FIRST_PLACE,
    LAST_PLACE,
    MEDIAN_RANKS,
    rank_values_near_targets,
    histogram,
    percentile_rank_expr,
    value_at_rank,
    with_rank_ranges,
)
from wardhouse.operators.sorting import ROWS_PER_TASK, sort_and_rank
from wardhouse.plans.reports.amounts import (
    select_finite_amounts,
    select_positive_amounts,
)
from wardhouse.plans.schemas import LINE_KEY, SEVERITY
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import Table

CASE_KEYS = ["apr_drg_code", SEVERITY]

RANKED_DISCHARGE = Table(
    "ranked_discharge",
    {
        **LINE_KEY,
        "facility_id": "string",
        "apr_drg_code": "string",
        "total_charges": "double",
        "charge_rank": "bigint",
    },
)


def stay_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the median, p90 and p99 length of stay per DRG and severity. Null and negative stays count as unknown."""
    # Map unknown stays to -1 with zero frequency, so they don't affect ranks but their group remains in the result.
    stays = facts.selectExpr(*CASE_KEYS, "greatest(days_of_stay, -1) AS days")
    counts = stays.groupBy(*CASE_KEYS, "days").agg(F.expr("count(*) AS discharges"))
    return (
        with_rank_ranges(
            counts.selectExpr("*", "if(days < 0, 0, discharges) AS frequency"),
            CASE_KEYS,
            "days",
        )
        .groupBy(*CASE_KEYS)
        .agg(
            F.expr("sum(frequency) AS stay_count"),
            F.expr("sum(discharges - frequency) AS unknown_count"),
            value_at_rank("days", percentile_rank_expr(50)).alias("median_stay"),
            value_at_rank("days", percentile_rank_expr(90)).alias("p90_stay"),
            value_at_rank("days", percentile_rank_expr(99)).alias("p99_stay"),
        )
    )


def cost_outliers(lines: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Return lines whose cost exceeds ``Q3 + iqr_multiplier * IQR`` for their DRG and severity."""
    quartile_ranks = [percentile_rank_expr(25), percentile_rank_expr(75)]
    q1, q3 = (value_at_rank("cents", rank) for rank in quartile_ranks)
    costs = rank_values_near_targets(
        select_finite_amounts(lines, "total_costs", *CASE_KEYS),
        CASE_KEYS,
        "cents",
        quartile_ranks,
    )
    thresholds = costs.groupBy(*CASE_KEYS).agg(
        (q3 + iqr_multiplier * (q3 - q1)).alias("limit")
    )
    output_cols = (*LINE_KEY, "facility_id", *CASE_KEYS, "total_costs")
    return (
        filter_without_recompute(
            lines.select(*output_cols, to_cents("total_costs").alias("cents")),
            "cents IS NOT NULL",
        )
        .join(materialize(thresholds), CASE_KEYS)
        .filter("cents > limit")
        .selectExpr(*output_cols, "limit / 100 AS cost_limit")
    )


def drg_price_spread(facts: DataFrame) -> DataFrame:
    """Compute the minimum, median and maximum of the facilities' mean charges per DRG and severity."""
    prices = (
        select_positive_amounts(facts, "total_charges", *CASE_KEYS, "facility_id")
        .groupBy(*CASE_KEYS, "facility_id")
        .agg(F.expr("avg(cents) / 100 AS price"))
        .drop("facility_id")
    )
    lower_median, upper_median = (value_at_rank("price", rank) for rank in MEDIAN_RANKS)
    return (
        rank_values_near_targets(
            materialize(prices),
            CASE_KEYS,
            "price",
            [FIRST_PLACE, *MEDIAN_RANKS, LAST_PLACE],
        )
        .groupBy(*CASE_KEYS)
        .agg(
            F.expr("max(group_size) AS facility_count"),
            F.expr("min(price) AS lowest_price"),
            ((lower_median + upper_median) / 2).alias("median_price"),
            F.expr("max(price) AS highest_price"),
            F.expr("max(price) / min(price) AS spread"),
        )
    )


def cost_concentration(facts: DataFrame) -> DataFrame:
    """Compute the top 1% and 10% cost shares and the Gini index per year, over cases with positive costs."""
    group_keys = ["discharge_year"]
    total_expr = "sum(cents * frequency)"

    def top_share_expr(percent: int) -> str:
        cutoff_rank = f"least(last_place, {percentile_rank_expr(percent)})"
        return f"sum(cents * greatest({cutoff_rank} - first_place + 1, 0)) / {total_expr} AS top_{percent}_share"

    # In descending order, rank p has Gini weight (n + 1 - 2p) / n; tied costs use their mean weight.
    gini_expr = f"sum(cents * frequency * (group_size + 1 - first_place - last_place) / group_size) / {total_expr} AS gini"
    cost_histogram = histogram(
        select_positive_amounts(facts, "total_costs", *group_keys), group_keys, "cents"
    )
    metrics = (
        "sum(frequency) AS discharge_count",
        top_share_expr(1),
        top_share_expr(10),
        gini_expr,
    )
    return (
        with_rank_ranges(cost_histogram, group_keys, "cents", descending=True)
        .groupBy(*group_keys)
        .agg(*map(F.expr, metrics))
    )


def rank_discharges_by_charges(
    lines: DataFrame, output_path: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Rank all lines by descending charges and write files whose names sort in rank order.

    Equal charges share a rank. Lines without finite charges get a null rank and sort last.
    """
    projected = lines.select(
        *[name for name in RANKED_DISCHARGE.columns if name != "charge_rank"]
    )
    ranked = sort_and_rank(
        projected, -F.col("total_charges"), "charge_rank", rows_per_task
    )
    return RANKED_DISCHARGE.replace(ranked, output_path)
