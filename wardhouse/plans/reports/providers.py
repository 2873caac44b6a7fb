"""Facility reports: yearly scorecards, highest-cost discharges and infection rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.money import to_cents, is_finite
from wardhouse.operators.execution import filter_without_recompute
from wardhouse.operators.ranking import top_n_distinct_per_group
from wardhouse.plans.schemas import LINE_KEY
from wardhouse.plans.star.dimensions import facility_dimension


def facility_scorecard(facts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute discharge count, distinct DRG count, mean stay, charges and costs per facility and year.

    ``cost_to_charge`` uses only facts where both amounts are positive, so its numerator and
    denominator cover the same cases.
    """
    group_keys = ("facility_id", "discharge_year")
    amounts = facts.filter("facility_id IS NOT NULL").select(
        *group_keys,
        "apr_drg_code",
        "days_of_stay",
        to_cents("total_charges").alias("charges"),
        to_cents("total_costs").alias("costs"),
    )
    positive_filter = "FILTER (WHERE charges > 0 AND costs > 0)"
    metrics = {
        "discharge_count": "count(*)",
        "drg_count": "count(DISTINCT apr_drg_code)",
        "mean_stay": "avg(days_of_stay)",
        "total_charges": "sum(charges) / 100",
        "total_costs": "sum(costs) / 100",
        "cost_to_charge": f"sum(costs) {positive_filter} / sum(charges) {positive_filter}",
    }
    yearly = amounts.groupBy(*group_keys).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    )
    return (
        facility_dimension(facilities)
        .label(yearly, "facility_name")
        .select(*group_keys, "facility_name", *metrics)
    )


def costliest_discharges_per_facility(lines: DataFrame, n: int = 3) -> DataFrame:
    """Return each facility's top ``n`` lines by cost. Redelivered lines are deduplicated; ties go to the earlier line."""
    output_cols = (*LINE_KEY, "apr_drg_code", "days_of_stay", "total_costs")
    is_valid = F.col("facility_id").isNotNull() & is_finite(F.col("total_costs"))
    valid_lines = filter_without_recompute(
        lines.select("facility_id", *output_cols), is_valid
    )
    top_lines = top_n_distinct_per_group(
        valid_lines, ["facility_id"], [F.desc("total_costs"), *LINE_KEY], n
    )
    return top_lines.select("facility_id", "place", *output_cols)


def infection_rates(facts: DataFrame, infections: DataFrame) -> DataFrame:
    """Compute hospital-acquired infections per 1,000 discharges for each facility and year in either input.

    An indicator reported multiple times is deduplicated by taking its maximum value.
    """
    join_keys = ["facility_id", "report_year"]
    keys_not_null = "facility_id IS NOT NULL AND report_year IS NOT NULL"
    facility_years = facts.selectExpr("facility_id", "discharge_year AS report_year")
    discharge_counts = (
        filter_without_recompute(facility_years, keys_not_null)
        .groupBy(*join_keys)
        .count()
    )
    infection_counts = (
        infections.filter(keys_not_null)
        .groupBy(*join_keys, "indicator_name")
        .agg(
            F.expr(
                "max(infections_observed) FILTER (WHERE infections_observed >= 0) AS observed"
            )
        )
        .groupBy(*join_keys)
        .agg(F.expr("sum(observed) AS infection_count"))
    )
    return discharge_counts.join(infection_counts, join_keys, "full").selectExpr(
        *join_keys,
        "nvl(count, 0) AS discharge_count",
        "infection_count",
        "1000D * infection_count / count AS per_1000_discharges",
    )
