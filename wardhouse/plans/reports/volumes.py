"""Discharge counts and totals by patient demographics and clinical code.

Window functions here run over aggregated rows, at most one per code or pair of codes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.money import to_cents
from wardhouse.operators.execution import filter_without_recompute
from wardhouse.operators.ranking import top_n_per_group
from wardhouse.plans.reports.amounts import count_and_cents
from wardhouse.plans.schemas import MORTALITY_RISKS, SEVERITY
from wardhouse.plans.star.convert import known_risk
from wardhouse.plans.star.dimensions import drg_dimension, facility_dimension
from wardhouse.sources.tables import Table

DEMOGRAPHICS = ("age_group", "gender", "race")
DEMOGRAPHIC_CUBE = Table(
    "demographic_cube",
    {
        "rolled_up": "int",
        **dict.fromkeys(DEMOGRAPHICS, "string"),
        "discharge_count": "bigint",
        "mean_stay": "double",
        "total_charges": "double",
        "total_costs": "double",
    },
)


def demographic_cube(facts: DataFrame, output_path: str) -> DataFrame:
    """Write a cube of discharge count, mean stay, charges and costs by age group, gender and race.

    ``rolled_up`` is the grouping ID bitmask (4, 2 and 1 respectively), which distinguishes subtotals from null values.
    Facts are pre-aggregated at the finest grain, so the cube expands only the aggregated rows.
    """
    base_totals = facts.groupBy(*DEMOGRAPHICS).agg(
        F.expr("count(*) AS discharges"),
        F.expr("count(days_of_stay) AS stays"),
        F.expr("sum(days_of_stay) AS days"),
        F.sum(to_cents("total_charges")).alias("charges"),
        F.sum(to_cents("total_costs")).alias("costs"),
    )
    cube = base_totals.cube(*DEMOGRAPHICS).agg(
        F.expr("int(grouping_id()) AS rolled_up"),
        F.expr("sum(discharges) AS discharge_count"),
        F.expr("try_divide(sum(days), sum(stays)) AS mean_stay"),
        F.expr("sum(charges) / 100 AS total_charges"),
        F.expr("sum(costs) / 100 AS total_costs"),
    )
    return DEMOGRAPHIC_CUBE.replace(cube, output_path)


def charges_rollup(facts: DataFrame) -> DataFrame:
    """Roll up charges by MDC and DRG, by MDC and overall, ranking rows within each ``grain``."""
    code_cols = ("apr_mdc_code", "apr_drg_code")
    return (
        facts.groupBy(*code_cols)
        .agg(*count_and_cents("total_charges"))
        .rollup(*code_cols)
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'drg' WHEN 1 THEN 'mdc' ELSE 'all' END AS grain"
            ),
            F.expr("sum(discharge_count) AS discharge_count"),
            F.expr("sum(cents) AS cents"),
        )
        .selectExpr(
            "grain",
            *code_cols,
            "discharge_count",
            "cents / 100 AS total_charges",
            "bigint(nvl2(cents, rank() OVER (PARTITION BY grain ORDER BY cents DESC), NULL)) AS charge_rank",
        )
    )


def procedure_mix_by_facility_kind(
    facts: DataFrame, facilities: DataFrame, drg_codes: DataFrame
) -> DataFrame:
    """Aggregate discharges and costs by facility type and DRG type (procedure or medical). Each fact counts once."""
    sum_exprs = (
        F.expr("sum(discharge_count) AS discharge_count"),
        F.expr("sum(cents) AS cents"),
    )
    drg_totals = facts.groupBy("facility_id", "apr_drg_code").agg(
        *count_and_cents("total_costs")
    )
    with_drg_type = drg_dimension(drg_codes).label(drg_totals, "drg_type")
    return (
        facility_dimension(facilities)
        .label(with_drg_type, "facility_description")
        .groupBy("facility_description", "drg_type")
        .agg(*sum_exprs)
        .selectExpr(
            "facility_description",
            "drg_type",
            "discharge_count",
            "discharge_count / sum(discharge_count) OVER (PARTITION BY facility_description) AS discharge_share",
            "cents / 100 AS total_costs",
        )
    )


def top_drgs_per_age_and_gender(
    facts: DataFrame, drg_codes: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` most frequent DRGs per age group and gender, with their share of the group's DRG-coded facts."""
    group_keys = ["age_group", "gender"]
    counts = (
        facts.filter("apr_drg_code IS NOT NULL")
        .groupBy(*group_keys, "apr_drg_code")
        .agg(F.expr("count(*) AS discharge_count"))
        .withColumn(
            "group_count",
            F.sum("discharge_count").over(Window.partitionBy(*group_keys)),
        )
    )
    top_drgs = top_n_per_group(
        counts, group_keys, [F.desc("discharge_count"), "apr_drg_code"], n
    )
    return (
        drg_dimension(drg_codes)
        .label(top_drgs, "drg_description")
        .selectExpr(
            *group_keys,
            "place",
            "apr_drg_code",
            "drg_description",
            "discharge_count",
            "discharge_count / group_count AS discharge_share",
        )
    )


def severity_by_mortality(facts: DataFrame) -> DataFrame:
    """Pivot discharge counts on mortality risk per MDC and severity. Unrecognized risks go in ``other_count``."""
    group_keys = ("apr_mdc_code", SEVERITY)
    risk_count_exprs = [
        f"sum(if(risk = '{risk}', count, 0)) AS {risk.lower()}_count"
        for risk in MORTALITY_RISKS
    ]
    return (
        facts.groupBy(*group_keys, "apr_risk_of_mortality")
        .count()
        .withColumn("risk", known_risk(F.col("apr_risk_of_mortality")))
        .groupBy(*group_keys)
        .agg(
            *map(F.expr, risk_count_exprs),
            F.expr("sum(if(risk IS NULL, count, 0)) AS other_count"),
        )
    )


def drg_yearly_growth(facts: DataFrame) -> DataFrame:
    """Compute each DRG's yearly volume and mean positive cost, with ratios to the previous calendar year."""
    prior_year_window = "PARTITION BY apr_drg_code ORDER BY bigint(discharge_year) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    costs = facts.select(
        "apr_drg_code", "discharge_year", to_cents("total_costs").alias("cents")
    )
    return (
        filter_without_recompute(
            costs, "apr_drg_code IS NOT NULL AND discharge_year IS NOT NULL"
        )
        .groupBy("apr_drg_code", "discharge_year")
        .agg(
            F.expr("count(*) AS discharge_count"),
            F.expr("avg(if(cents > 0, cents, NULL)) / 100 AS mean_costs"),
        )
        .selectExpr(
            "*",
            f"discharge_count / max(discharge_count) OVER ({prior_year_window}) AS volume_ratio",
            f"mean_costs / max(mean_costs) OVER ({prior_year_window}) AS cost_ratio",
        )
    )
