"""Entry points that run the facility register jobs against a lake directory."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.plans.facilities import changes, geography, matching, networks
from wardhouse.plans.lake import Lake
from wardhouse.plans.schemas import MEDICAL_FACILITY, RAW_DISCHARGES, RAW_FACILITIES
from wardhouse.sources.scratch import new_scratch_path


def upsert_facilities(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the facility dimension and upsert the change feed into it."""
    lake = Lake(spark, lake_dir)
    path = new_scratch_path(spark, changes.MAINTAINED_FACILITY.name)
    changes.initialize_from_register(lake.original(MEDICAL_FACILITY), path)
    return changes.upsert_facilities(lake.facility_changes, path).drop("changed_at")


def facility_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write every version of each facility record with its validity period (SCD Type 2)."""
    target_path = new_scratch_path(spark, changes.FACILITY_HISTORY.name)
    return changes.write_facility_history(
        Lake(spark, lake_dir).facility_changes, target_path
    )


def facility_networks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find each facility's root site and the total costs of its network."""
    lake = Lake(spark, lake_dir)
    return networks.facility_networks(lake.read(RAW_FACILITIES), lake.discharges)


def nearest_hospital(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find each facility's nearest hospital, excluding itself."""
    return geography.nearest_hospital(Lake(spark, lake_dir).facilities)


def facility_campuses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cluster nearby facilities into campuses."""
    return geography.facility_campuses(Lake(spark, lake_dir).facilities)


def match_unknown_facilities(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Suggest a registered facility for each unregistered id using fuzzy name matching."""
    lake = Lake(spark, lake_dir)
    return matching.match_unknown_facilities(
        lake.read(RAW_DISCHARGES), lake.read(RAW_FACILITIES)
    )
