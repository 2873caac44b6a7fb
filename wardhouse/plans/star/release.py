"""Publish validated facts and up-to-date dimensions as a single atomic release."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.plans import schemas
from wardhouse.plans.code_books.reconcile import get_latest_entries
from wardhouse.plans.facilities.changes import apply_changes, to_baseline_records
from wardhouse.plans.maintenance.line_ledger import deduplicate_lines
from wardhouse.plans.quality.gates import (
    quarantine_failed_batches,
    validate_batches_and_find_duplicates,
)
from wardhouse.plans.quality.integrity import get_most_frequent_mdc_labels
from wardhouse.plans.star.convert import (
    to_discharges,
    to_facilities,
    to_facility_changes,
)
from wardhouse.plans.star.refresh import TableLoader
from wardhouse.session import run_concurrently
from wardhouse.sources.published import get_current_version_dir, next_version
from wardhouse.sources.tables import Table

RELEASES_FOLDER = "releases"


def get_current_release(spark: SparkSession, root: str) -> str | None:
    """Return the directory containing the four tables of the latest complete release, or ``None``."""
    return get_current_version_dir(spark, f"{root}/{RELEASES_FOLDER}")


def build_release_loaders(
    read_raw: Callable[[Table], DataFrame], root: str
) -> dict[Table, TableLoader]:
    """Build the four table loaders for a release, using ``read_raw`` to read the raw tables.

    The fact table contains deduplicated lines from batches that pass validation. Failed batches are
    quarantined in full under ``root``, outside any release. The dimensions apply all facility changes
    to the register, merge all code book editions, and use the most frequent label for each MDC.
    """

    def build_facts() -> DataFrame:
        raw = read_raw(schemas.RAW_DISCHARGES)
        validation_results, duplicates = validate_batches_and_find_duplicates(raw)
        _, valid_lines = quarantine_failed_batches(raw, root, validation_results)
        return to_discharges(deduplicate_lines(valid_lines, duplicates))

    def build_facilities() -> DataFrame:
        baseline = to_baseline_records(to_facilities(read_raw(schemas.RAW_FACILITIES)))
        changes = to_facility_changes(read_raw(schemas.FACILITY_CHANGES))
        active_facilities = apply_changes(baseline.unionByName(changes)).filter(
            "NOT deleted"
        )
        return active_facilities.hint(
            "rebalance", *schemas.MEDICAL_FACILITY.partition_by
        )

    def build_drg_codes() -> DataFrame:
        return get_latest_entries(
            read_raw(schemas.DRG_CODE_BOOK), read_raw(schemas.CODE_BOOK_EDITIONS)
        )

    def build_mdc_codes() -> DataFrame:
        return get_most_frequent_mdc_labels(read_raw(schemas.RAW_DISCHARGES))

    def load_table(table: Table, builder: Callable[[], DataFrame], path: str) -> None:
        table.write(builder(), path)

    builders = zip(
        schemas.STAR_TABLES,
        (build_facts, build_facilities, build_drg_codes, build_mdc_codes),
    )
    return {table: partial(load_table, table, builder) for table, builder in builders}


def publish_release(
    spark: SparkSession, loaders: Mapping[Table, TableLoader], root: str
) -> None:
    """Load the tables into the inactive release directory, and make it current only after all loads succeed.

    An interrupted run can safely be rerun. The previous release stays intact for in-flight readers
    until the release after this one starts.
    """
    with next_version(spark, f"{root}/{RELEASES_FOLDER}") as release_dir:
        run_concurrently(
            spark,
            [
                partial(loader, table.under(release_dir))
                for table, loader in loaders.items()
            ],
        )


def release_star(
    spark: SparkSession, raw_paths: Mapping[Table, str], root: str
) -> None:
    """Build and publish a release under ``root`` from the raw tables at the given paths."""
    publish_release(
        spark,
        build_release_loaders(lambda table: table.read(spark, raw_paths[table]), root),
        root,
    )
