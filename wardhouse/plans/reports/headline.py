"""The lake's three headline reports.

They follow inner join semantics: facts with unmatched keys are dropped, and a key that appears
twice in a dimension counts its facts twice. To avoid a row-level join, the facts are aggregated
first and then weighted by the number of matching dimension rows.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.ranking import first_per_group, top_k
from wardhouse.plans.reports.amounts import count_and_cents
from wardhouse.plans.star.dimensions import (
    drg_dimension,
    facility_dimension,
    mdc_dimension,
)


def facility_costs(facts: DataFrame) -> DataFrame:
    """Aggregate discharge count and costs in ``cents`` by ``facility_id``. Also supports streaming DataFrames."""
    return facts.groupBy("facility_id").agg(*count_and_cents("total_costs"))


def site_costs(costs: DataFrame, facilities: DataFrame) -> DataFrame:
    """Join ``facility_costs`` to each facility's ZIP codes, multiplying ``cents`` by the matching dimension row count."""
    sites = facilities.groupBy(F.col("id").alias("facility_id"), "zip_code").agg(
        F.expr("count(*) AS listings")
    )
    return (
        costs.join(sites, "facility_id")
        .withColumn("cents", F.expr("cents * listings"))
        .drop("listings")
    )


def zip_code_costs(sites: DataFrame) -> DataFrame:
    """Sum ``site_costs`` by ZIP code and count the facilities with at least one discharge."""
    return sites.groupBy("zip_code").agg(
        F.expr("count(*) AS number_of_facilities"),
        F.expr("sum(cents) / 100 AS zip_code_total_costs"),
    )


def top_zip_codes_by_cost(
    facts: DataFrame, facilities: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` ZIP codes by total cost, breaking ties by lowest ZIP code."""
    totals = zip_code_costs(site_costs(facility_costs(facts), facilities))
    return top_k(
        totals,
        [F.desc_nulls_last("zip_code_total_costs"), F.asc_nulls_last("zip_code")],
        k,
    )


def top_drg_by_charges(
    facts: DataFrame, drg_codes: DataFrame, mdc_codes: DataFrame, k: int = 1
) -> DataFrame:
    """Return the top ``k`` DRGs by total charges. A DRG with several MDCs gets the MDC description that sorts first."""
    drg_mdc_totals = facts.groupBy("apr_drg_code", "apr_mdc_code").agg(
        *count_and_cents("total_charges")
    )
    totals = (
        drg_mdc_totals.join(mdc_dimension(mdc_codes).per_key(), "apr_mdc_code")
        .groupBy("apr_drg_code")
        .agg(
            F.expr("sum(cents * listings) AS cents"),
            F.expr("min(mdc_description) AS mdc_description"),
        )
        .join(drg_dimension(drg_codes).per_key(), "apr_drg_code")
        .selectExpr(
            "apr_drg_code",
            "drg_description",
            "mdc_description",
            "cents * listings / 100 AS total_drg_charges",
        )
    )
    return top_k(totals, [F.desc_nulls_last("total_drg_charges"), "apr_drg_code"], k)


def most_prevalent_drg_per_facility(
    facts: DataFrame, facilities: DataFrame, drg_codes: DataFrame, mdc_codes: DataFrame
) -> DataFrame:
    """Return each facility's most frequent DRG (lowest code on ties), sorted by facility name descending."""
    counts = (
        mdc_dimension(mdc_codes)
        .label(facts, "listings", how="inner")
        .groupBy("facility_id", "apr_drg_code")
        .agg(F.expr("sum(listings) AS joined_rows"))
        .join(drg_dimension(drg_codes).per_key(), "apr_drg_code")
        .selectExpr(
            "facility_id",
            "apr_drg_code",
            "drg_description",
            "joined_rows * listings AS joined_rows",
        )
    )
    return (
        first_per_group(
            counts, ["facility_id"], [F.desc("joined_rows"), "apr_drg_code"]
        )
        .join(facility_dimension(facilities).per_key(), "facility_id")
        .selectExpr(
            "facility_name",
            "apr_drg_code",
            "drg_description",
            "joined_rows * listings AS discharge_count",
        )
        .orderBy(F.desc_nulls_last("facility_name"), "facility_id")
    )


def build_headline_reports(
    facts: DataFrame, facilities: DataFrame, drg_codes: DataFrame, mdc_codes: DataFrame
) -> DataFrame:
    """Union the three reports, tagging rows with their ``report`` name and filling missing columns with null."""
    reports = {
        "top_zip_codes_by_cost": top_zip_codes_by_cost(facts, facilities),
        "top_drg_by_charges": top_drg_by_charges(facts, drg_codes, mdc_codes),
        "most_prevalent_drg_per_facility": most_prevalent_drg_per_facility(
            facts, facilities, drg_codes, mdc_codes
        ),
    }
    tagged_reports = [
        report.select(F.lit(name).alias("report"), "*")
        for name, report in reports.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_reports
    )
