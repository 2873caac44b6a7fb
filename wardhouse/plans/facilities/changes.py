"""Apply the facility register's change data capture (CDC) feed.

Changes to a facility are ordered by ``changed_at`` and then ``change_id``, never by arrival time,
so late-arriving and duplicate events are handled correctly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.operators.ordered import with_running_totals, with_time_buckets
from wardhouse.operators.ranking import deduplicate_by_key, first_per_group
from wardhouse.plans.schemas import MEDICAL_FACILITY
from wardhouse.sources.published import PublishedTable
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import Table

# Deleted facilities are kept as tombstones, so that an older change cannot reinsert them.
MAINTAINED_FACILITY = Table(
    "maintained_facility",
    {
        **MEDICAL_FACILITY.columns,
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "deleted": "boolean",
    },
    MEDICAL_FACILITY.partition_by,
)
FACILITY_HISTORY = Table(
    "facility_history",
    {
        "change_id": "bigint",
        **MEDICAL_FACILITY.columns,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each facility."""
    return first_per_group(changes, ["id"], [F.desc("changed_at"), F.desc("change_id")])


def read_current_facilities(spark: SparkSession, path: str) -> DataFrame:
    """Read the maintained dimension at ``path``, excluding deleted facilities."""
    return (
        PublishedTable(MAINTAINED_FACILITY, path)
        .read(spark)
        .filter("NOT deleted")
        .drop("deleted")
    )


def maintained_facilities(root: str) -> PublishedTable:
    """Return the maintained facility dimension table for the lake at ``root``."""
    return PublishedTable(MAINTAINED_FACILITY, f"{root}/{MAINTAINED_FACILITY.name}")


def to_baseline_records(facilities: DataFrame) -> DataFrame:
    """Convert the facility dimension to the maintained schema, as active records with null change metadata."""
    return facilities.selectExpr(
        "*",
        "bigint(NULL) AS change_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "false AS deleted",
    )


def apply_changes(records: DataFrame) -> DataFrame:
    """Reduce a union of baseline records and changes to each facility's latest change, or all its records if none."""
    latest_changes = materialize(
        get_latest_changes(records.filter("change_id IS NOT NULL"))
    )
    return (
        records.filter("change_id IS NULL")
        .join(latest_changes, "id", "left_anti")
        .unionByName(latest_changes)
    )


def initialize_from_register(facilities: DataFrame, path: str) -> None:
    """Publish the facility dimension as the merge target for changes."""
    PublishedTable(MAINTAINED_FACILITY, path).publish(to_baseline_records(facilities))


def upsert_facilities(changes: DataFrame, path: str) -> DataFrame:
    """Upsert changes into the maintained dimension at ``path`` and return the current facilities.

    A facility's latest change replaces all its rows across all partitions. Facilities without
    changes keep their rows. The feed can be applied in one batch or several, in any order.
    """
    table = PublishedTable(MAINTAINED_FACILITY, path)
    table.publish(
        apply_changes(table.together_with(changes)).hint(
            "rebalance", *MAINTAINED_FACILITY.partition_by
        )
    )
    return read_current_facilities(changes.sparkSession, path)


def write_facility_history(changes: DataFrame, target_path: str) -> DataFrame:
    """Write the SCD Type 2 facility history. A delete closes the previous version without adding a new one."""
    deduplicated = deduplicate_by_key(changes, ["change_id"])
    change_times = changes.groupBy("id", "changed_at").agg(
        F.max("change_id").alias("change_id")
    )
    change_times = with_time_buckets(change_times, "changed_at", changes)
    # In descending time order, the running minimum over preceding rows is the facility's next change time.
    end_times = with_running_totals(
        change_times,
        ["id"],
        [F.desc("changed_at")],
        -F.col("period"),
        ["changed_at"],
        F.min,
    ).selectExpr(
        "change_id", "true AS last_of_instant", "changed_at_before AS next_instant"
    )
    versions = (
        deduplicated.filter("NOT deleted")
        .join(end_times, "change_id", "left")
        .selectExpr(
            "*",
            "changed_at AS valid_from",
            "if(last_of_instant, next_instant, changed_at) AS valid_to",
            "valid_to IS NULL AS is_current",
        )
    )
    return FACILITY_HISTORY.replace(versions, target_path)
