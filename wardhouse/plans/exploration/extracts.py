"""Row-level extracts for downstream analysis."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.money import to_cents, to_dollars
from wardhouse.operators.joins import star_join
from wardhouse.plans.lake import Lake
from wardhouse.plans.schemas import DISCHARGE, INFECTION, SEVERITY
from wardhouse.plans.star.dimensions import facility_dimension
from wardhouse.sources.scratch import new_scratch_path

HIGHEST_SEVERITY = 4

INFECTION_BY_YEAR = replace(INFECTION, partition_by=("report_year",))


def severe_discharges(
    spark: SparkSession, lake_dir: str, severity: int = HIGHEST_SEVERITY
) -> DataFrame:
    """Return the stored facts for one severity. Partition pruning skips all other files."""
    (facts,) = Lake(spark, lake_dir).stored(DISCHARGE)
    return facts.filter(F.col(SEVERITY) == severity)


def discharges_with_facility(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the facts of registered facilities with name, type and ZIP code, once per matching register row."""
    lake = Lake(spark, lake_dir)
    return star_join(lake.discharges, [facility_dimension(lake.facilities)])


def discharge_margins(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the facts with ``margin`` (charges minus costs) and ``costs_per_day`` added."""
    costs = to_cents("total_costs")
    days = F.col("days_of_stay")
    return Lake(spark, lake_dir).discharges.withColumns(
        {
            "margin": to_dollars(to_cents("total_charges") - costs),
            "costs_per_day": F.when(days > 0, to_dollars(costs) / days),
        }
    )


def last_register_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each facility's change count and the timestamp, id and delete flag of its latest change."""
    return (
        Lake(spark, lake_dir)
        .facility_changes.groupBy("id")
        .agg(
            F.count_distinct("change_id").alias("change_count"),
            F.max(F.struct("changed_at", "change_id", "deleted")).alias("last"),
        )
        .select("id", "change_count", "last.*")
    )


def store_infections(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the typed infection reports to a table and return it."""
    return INFECTION.replace(
        Lake(spark, lake_dir).infections, new_scratch_path(spark, INFECTION.name)
    )


def store_infections_by_year(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the typed infection reports to a table partitioned by year and return it."""
    return INFECTION_BY_YEAR.replace(
        Lake(spark, lake_dir).infections, new_scratch_path(spark, INFECTION.name)
    )
