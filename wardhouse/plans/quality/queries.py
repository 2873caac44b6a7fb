"""Entry points that run the data quality audits and gates on a lake directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.text import to_double, to_int
from wardhouse.operators import profiling
from wardhouse.operators.checks import log_report
from wardhouse.plans.lake import Lake
from wardhouse.plans.quality import drift, gates, integrity, masking
from wardhouse.plans.schemas import (
    RAW_DISCHARGES,
    RAW_FACILITIES,
    RAW_INFECTIONS,
    SEVERITY,
)
from wardhouse.sources.scratch import new_scratch_path

_DISCHARGE_NUMBERS = {
    "length_of_stay": to_int,
    "discharge_year": to_int,
    SEVERITY: to_int,
    "total_charges": to_double,
    "total_costs": to_double,
}
_FACILITY_NUMBERS = {"facility_latitude": to_double, "facility_longitude": to_double}


def profile_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Profile every string column of the raw discharges, facilities and infections."""
    lake = Lake(spark, lake_dir)
    profiles = [
        profiling.profile_columns(lake.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (RAW_DISCHARGES, RAW_FACILITIES, RAW_INFECTIONS)
    ]
    return reduce(DataFrame.unionByName, profiles)


def conversion_losses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count raw values that fail numeric conversion and load as null, and report the most frequent one."""
    lake = Lake(spark, lake_dir)
    discharge_failures = profiling.count_conversion_failures(
        lake.read(RAW_DISCHARGES), _DISCHARGE_NUMBERS
    )
    return discharge_failures.unionByName(
        profiling.count_conversion_failures(
            lake.read(RAW_FACILITIES), _FACILITY_NUMBERS
        )
    )


def orphan_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the fact table's foreign keys that have no matching dimension row."""
    lake = Lake(spark, lake_dir)
    return integrity.orphan_keys(lake.discharges, lake.facilities, lake.drg_codes)


def reconcile_star(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Measure the discharges and charges that each dimension join drops or duplicates."""
    lake = Lake(spark, lake_dir)
    return integrity.reconcile_star(
        lake.discharges, lake.facilities, lake.drg_codes, lake.mdc_codes
    )


def drg_mdc_mismatches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find discharges whose MDC is not mapped to their DRG in the reference table."""
    lake = Lake(spark, lake_dir)
    return integrity.drg_mdc_mismatches(lake.discharges, lake.drg_codes)


def canonical_mdc_labels(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write an MDC dimension with exactly one label per code."""
    return integrity.canonical_mdc_labels(
        Lake(spark, lake_dir).read(RAW_DISCHARGES), new_scratch_path(spark, "repaired")
    )


def check_facilities(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Audit the facility dimension's IDs, coordinates and ZIP codes."""
    return integrity.check_facilities(Lake(spark, lake_dir).facilities)


def quarantine_discharges(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load valid discharges, log their check results, and return the quarantined rows with rejection reasons."""
    raw = Lake(spark, lake_dir).read(RAW_DISCHARGES)
    result = gates.quarantine_discharges(raw, new_scratch_path(spark, "screened"))
    log_report(result.report)
    return result.quarantine.drop("raw")


def publish_checked_batches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Publish only the batches that pass the discharge validation rules, and return each batch's result."""
    raw = Lake(spark, lake_dir).read(RAW_DISCHARGES)
    return gates.publish_checked_batches(
        raw, new_scratch_path(spark, "checked_batches")
    )


def discharge_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Measure year-over-year distribution drift for each fact column."""
    return drift.discharge_drift(Lake(spark, lake_dir).discharges)


def publish_masked_extract(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write a k-anonymous extract in which each quasi-identifier combination covers at least 11 lines."""
    output_path = new_scratch_path(spark, masking.MASKED_DISCHARGE.name)
    return masking.publish_masked_extract(Lake(spark, lake_dir).lines, output_path).rows
