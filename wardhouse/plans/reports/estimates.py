"""Single-pass approximate aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.money import is_finite
from wardhouse.operators.execution import filter_without_recompute

# Quantile rank error is about 1 / accuracy of the group size; distinct count error is about 0.6%.
QUANTILE_ACCURACY = 5000
SKETCH_BITS = 15

PROFILE_COLUMNS = (
    "facility_id",
    "age_group",
    "gender",
    "race",
    "apr_drg_code",
    "days_of_stay",
)


def approx_cost_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median, p90 and p99 cost per DRG, with a rank error of at most 0.1%."""
    quantiles_expr = f"percentile_approx(total_costs, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
    return (
        filter_without_recompute(
            facts.select("apr_drg_code", "total_costs"), is_finite(F.col("total_costs"))
        )
        .groupBy("apr_drg_code")
        .agg(F.expr("count(*) AS cost_count"), F.expr(quantiles_expr))
        .selectExpr(
            "apr_drg_code",
            "cost_count",
            "quantiles[0] AS p50_costs",
            "quantiles[1] AS p90_costs",
            "quantiles[2] AS p99_costs",
        )
    )


def approx_distinct_profiles(facts: DataFrame) -> DataFrame:
    """Estimate the number of distinct patient profiles per year and overall.

    The closer the estimate is to the discharge count, the higher the re-identification risk. The
    overall estimate merges the yearly HyperLogLog sketches, so the facts are scanned once.
    """
    # xxhash64 skips nulls, so without null flags the same value in adjacent columns could collide.
    hash_expr = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in PROFILE_COLUMNS)})"
    )
    yearly = facts.groupBy("discharge_year").agg(
        F.expr("count(*) AS discharge_count"),
        F.expr(f"hll_sketch_agg({hash_expr}, {SKETCH_BITS}) AS sketch"),
    )
    overall = yearly.selectExpr(
        "'all'", "NULL", "nvl(sum(discharge_count), 0)", "hll_union_agg(sketch)"
    )
    return (
        yearly.selectExpr("'year' AS grain", "*")
        .union(overall)
        .selectExpr("* EXCEPT (sketch)", "hll_sketch_estimate(sketch) AS profile_count")
    )


def frequent_facility_drgs(facts: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return facility-DRG pairs with at least ``1 / inverse_support`` of the discharges that have both keys.

    Partial aggregation before the shuffle makes exact counts about as cheap as a sketch, so
    ``estimated_count`` is exact.
    """
    group_keys = ["facility_id", "apr_drg_code"]
    counts = (
        facts.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS estimated_count"))
    )
    return counts.filter(
        F.col("estimated_count") * inverse_support
        >= counts.agg(F.sum("estimated_count")).scalar()
    )
