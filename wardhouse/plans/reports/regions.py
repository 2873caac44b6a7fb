"""Regional cost and competition reports. Each fact counts once, even if the facility dimension has duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import as_of_join
from wardhouse.operators.ordered import magnitude_bucket, with_running_totals
from wardhouse.operators.ranking import first_per_group
from wardhouse.plans.reports.amounts import count_and_cents, select_positive_amounts
from wardhouse.plans.star.dimensions import facility_dimension

ZIP_AREA_WIDTH = 3


def zip_code_cost_ranking(facts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Rank ZIP codes within each year by descending positive costs, with their individual and cumulative shares."""
    costs = select_positive_amounts(
        facts, "total_costs", "facility_id", "discharge_year"
    )
    by_facility = costs.groupBy("facility_id", "discharge_year").agg(
        F.expr("sum(cents) AS cents")
    )
    totals = (
        facility_dimension(facilities)
        .label(by_facility, "zip_code")
        .filter("zip_code IS NOT NULL")
        .groupBy("discharge_year", "zip_code")
        .agg(F.expr("sum(cents) AS cents"), F.expr("1L AS zip_codes"))
    )
    sort_key = -F.col("cents")
    ranked = with_running_totals(
        totals,
        ["discharge_year"],
        [sort_key, "zip_code"],
        magnitude_bucket(sort_key),
        ["cents", "zip_codes"],
    )
    return ranked.selectExpr(
        "discharge_year",
        "zip_code",
        "cents / 100 AS total_costs",
        "nvl(zip_codes_before, 0) + 1 AS cost_rank",
        "cents / cents_total AS cost_share",
        "(nvl(cents_before, 0) + cents) / cents_total AS running_share",
    )


def market_concentration(facts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index of facility discharge shares and the market leader per ZIP area and MDC."""
    volumes = (
        facts.filter("apr_mdc_code IS NOT NULL")
        .groupBy("facility_id", "apr_mdc_code")
        .count()
    )
    return (
        facility_dimension(facilities)
        .label(volumes, "zip_code")
        .filter("zip_code IS NOT NULL")
        .groupBy(
            F.expr(f"left(zip_code, {ZIP_AREA_WIDTH}) AS zip_area"), "apr_mdc_code"
        )
        .agg(
            F.expr("sum(count) AS discharge_count"),
            F.expr("count(*) AS facility_count"),
            F.expr("sum(double(count) * count) AS squares"),
            F.expr("min(struct(-count, facility_id, count)) AS leader"),
        )
        .selectExpr(
            "* EXCEPT (squares, leader)",
            "squares / (double(discharge_count) * discharge_count) AS concentration",
            "leader.facility_id AS leader_id",
            "leader.count / discharge_count AS leader_share",
        )
    )


def zip_costs_as_of(
    lines: DataFrame, facilities: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate discharges and costs by the facility's ZIP code as of each line's export time.

    Before a facility's first change, its ZIP code comes from ``facilities``. Deleted facilities have a null ZIP code.
    """
    version_keys = ["facility_id", "moment"]
    export_totals = (
        lines.withColumnRenamed("exported_at", "moment")
        .groupBy(*version_keys)
        .agg(*count_and_cents("total_costs"))
    )
    zip_changes = changes.selectExpr(
        "id AS facility_id",
        "changed_at AS moment",
        "change_id",
        "if(deleted, NULL, zip_code) AS moved_to",
    )
    timestamps = lines.selectExpr("exported_at AS moment").union(
        zip_changes.select("moment")
    )
    sum_exprs = (
        F.expr("sum(discharge_count) AS discharge_count"),
        F.expr("sum(cents) AS cents"),
    )
    location_totals = (
        as_of_join(
            export_totals,
            zip_changes,
            key="facility_id",
            time="moment",
            times=timestamps,
        )
        .groupBy("facility_id", F.col("as_of").alias("moment"))
        .agg(*sum_exprs)
        .join(
            first_per_group(zip_changes, version_keys, [F.desc("change_id")]),
            version_keys,
            "left",
        )
        .groupBy("facility_id", F.expr("moment IS NOT NULL AS changed"), "moved_to")
        .agg(*sum_exprs)
    )
    return (
        facility_dimension(facilities)
        .label(location_totals, "zip_code")
        .groupBy(F.expr("if(changed, moved_to, zip_code) AS zip_code"))
        .agg(*sum_exprs)
        .selectExpr("zip_code", "discharge_count", "cents / 100 AS total_costs")
    )
