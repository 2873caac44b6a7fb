"""Summary aggregates and rankings over the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.money import is_finite, sum_money
from wardhouse.functions.text import blank_to_null
from wardhouse.operators.execution import filter_without_recompute
from wardhouse.operators.ranking import first_per_group, top_k
from wardhouse.plans.lake import Lake
from wardhouse.plans.schemas import LINE_KEY, RAW_DISCHARGES
from wardhouse.plans.star.convert import to_discharges


def _read_facts_with_label(spark: SparkSession, lake_dir: str, label: str) -> DataFrame:
    """Return the facts with one raw label column that the fact table omits."""
    raw_df = Lake(spark, lake_dir).read(RAW_DISCHARGES)
    return to_discharges(raw_df, keep=[blank_to_null(F.col(label)).alias(label)])


def discharge_total(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count the rows in the fact table."""
    return Lake(spark, lake_dir).discharges.agg(F.count("*").alias("discharge_count"))


def measure_ranges(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the min and max length of stay, year, charges and costs in one row. NaN sorts above all numbers."""
    measures = ("days_of_stay", "discharge_year", "total_charges", "total_costs")
    agg_exprs = [
        f"{agg}({name}) AS {agg}_{name}" for name in measures for agg in ("min", "max")
    ]
    return Lake(spark, lake_dir).discharges.selectExpr(*agg_exprs)


def code_widths(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count facts by DRG and MDC code length, to show the extent of width rule violations."""
    widths = F.length("apr_drg_code").alias("drg_width"), F.length(
        "apr_mdc_code"
    ).alias("mdc_width")
    return (
        Lake(spark, lake_dir)
        .discharges.groupBy(*widths)
        .agg(F.count("*").alias("discharge_count"))
    )


def charges_by_payer(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sum charges by source of payment."""
    facts = _read_facts_with_label(spark, lake_dir, "source_of_payment")
    return facts.groupBy("source_of_payment").agg(sum_money("total_charges"))


def admissions_by_year(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count discharges by year and type of admission."""
    facts = _read_facts_with_label(spark, lake_dir, "type_of_admission")
    return facts.groupBy("discharge_year", "type_of_admission").agg(
        F.count("*").alias("discharge_count")
    )


def mdc_volumes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each MDC's discharge count and its lexicographically smallest description."""
    grouped = _read_facts_with_label(spark, lake_dir, "apr_mdc_description").groupBy(
        "apr_mdc_code", "apr_mdc_description"
    )
    # min() on strings requires a sort-based aggregate, so pre-aggregate to avoid sorting the fact rows.
    return (
        grouped.count()
        .groupBy("apr_mdc_code")
        .agg(
            F.min("apr_mdc_description").alias("mdc_description"),
            F.sum("count").alias("discharge_count"),
        )
    )


def drg_availability(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the exact distinct facility count and total costs for each DRG."""
    by_code = Lake(spark, lake_dir).discharges.groupBy("apr_drg_code")
    return by_code.agg(
        F.count_distinct("facility_id").alias("facility_count"),
        sum_money("total_costs"),
    )


def busiest_facility_per_drg(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the facility with the most discharges for each DRG, breaking ties by lowest id."""
    group_keys = ["apr_drg_code", "facility_id"]
    facts = Lake(spark, lake_dir).discharges.dropna(subset=group_keys)
    counts = facts.groupBy(*group_keys).agg(F.count("*").alias("discharge_count"))
    return first_per_group(
        counts, ["apr_drg_code"], [F.desc("discharge_count"), "facility_id"]
    )


def facilities_by_costs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return total costs per facility id in descending order, nulls last."""
    totals = (
        Lake(spark, lake_dir)
        .discharges.groupBy("facility_id")
        .agg(sum_money("total_costs"))
    )
    return totals.orderBy(
        F.desc_nulls_last("total_costs"), F.asc_nulls_last("facility_id")
    )


def highest_charges(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` rows with the highest finite charges, for investigating range rule failures."""
    lines = Lake(spark, lake_dir).lines.select(
        *LINE_KEY, "facility_id", "apr_drg_code", "total_charges"
    )
    finite_lines = filter_without_recompute(lines, is_finite(F.col("total_charges")))
    return top_k(finite_lines, [F.desc("total_charges"), *LINE_KEY], k)
