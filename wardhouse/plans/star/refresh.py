"""Daily full refresh: rebuild the four star schema tables from raw files, then validate the output."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.checks import Rule, run_checks
from wardhouse.operators.observed import DistinctValueObserver
from wardhouse.plans.schemas import (
    APR_DRG_CODE,
    APR_MDC_CODE,
    DISCHARGE,
    MEDICAL_FACILITY,
    STAR_TABLES,
)
from wardhouse.plans.star.loads import (
    build_discharge,
    build_drg_codes,
    build_facility,
    build_mdc_codes,
)
from wardhouse.plans.star.rules import STAR_SUITE
from wardhouse.session import run_concurrently
from wardhouse.sources import folders
from wardhouse.sources.tables import Table

log = logging.getLogger(__name__)

_KEYS = {
    DISCHARGE: "facility_id",
    MEDICAL_FACILITY: "id",
    APR_DRG_CODE: "code",
    APR_MDC_CODE: "code",
}

# Refreshes are numbered sequentially, and each writes a start marker and an end marker here.
_JOURNAL_FOLDER = "_refreshes"

TableLoader = Callable[[str], object]
"""A callable that overwrites one table at the given path."""


@dataclass(frozen=True)
class RawFiles:
    """Input paths (each a file, directory or glob pattern) and CSV reader options."""

    discharges: str
    facilities: str
    code_book: str
    csv_options: Mapping[str, object] = field(default_factory=dict)


class RefreshResult(NamedTuple):
    """The names of the tables written by one run attempt, and the validation report for all nine rules."""

    written: list[str]
    report: DataFrame


def build_star_loaders(
    spark: SparkSession, inputs: RawFiles
) -> dict[Table, TableLoader]:
    """Build the four table loaders for a refresh.

    Each can run independently, but the MDC load can skip rescanning the export if it runs after the fact load.
    """
    mdc_observer = DistinctValueObserver("apr_mdc_code", "apr_mdc_description")
    return {
        DISCHARGE: partial(
            build_discharge,
            spark,
            inputs.discharges,
            labels=mdc_observer,
            **inputs.csv_options,
        ),
        MEDICAL_FACILITY: partial(
            build_facility, spark, inputs.facilities, **inputs.csv_options
        ),
        APR_DRG_CODE: partial(build_drg_codes, spark, inputs.code_book),
        APR_MDC_CODE: partial(
            build_mdc_codes,
            spark,
            inputs.discharges,
            labels=mdc_observer,
            **inputs.csv_options,
        ),
    }


def _get_last_refresh(spark: SparkSession, root: str) -> tuple[int, bool]:
    """Return the latest refresh number and whether that refresh is still in progress."""
    refresh_id = folders.count_matching(spark, f"{root}/{_JOURNAL_FOLDER}", "*.begun")
    return refresh_id, bool(refresh_id) and not folders.exists(
        spark, f"{root}/{_JOURNAL_FOLDER}/{refresh_id}.ended"
    )


def is_refreshing(spark: SparkSession, root: str) -> bool:
    """Return whether a refresh has started but not finished, so tables may be incomplete or from different runs."""
    return _get_last_refresh(spark, root)[1]


def run_loaders(
    spark: SparkSession, loaders: Mapping[Table, TableLoader], root: str, run_id: str
) -> list[str]:
    """Run the loaders still pending for ``run_id`` and return the names of the tables written.

    Loaders run concurrently, except for the MDC loader, which runs last even if the others fail.

    Each completed load writes a success marker in its table's directory. Overwriting the table also
    deletes the marker, so it never refers to another run's files or to a partial write. A failed
    load is retried once. ``is_refreshing`` returns true for ``root`` until all loads have completed.
    """

    def get_marker_path(table: Table) -> str:
        return f"{table.under(root)}/_loaded_{quote(run_id, safe='')}"

    def load_with_retry(table: Table) -> None:
        try:
            loaders[table](table.under(root))
        except Exception:
            log.warning(
                "Loading %s failed; trying once more", table.name, exc_info=True
            )
            loaders[table](table.under(root))
        folders.create_marker(spark, get_marker_path(table))

    pending = [
        table for table in loaders if not folders.exists(spark, get_marker_path(table))
    ]
    refresh_id, in_progress = _get_last_refresh(spark, root)
    if not in_progress:
        refresh_id += 1
        folders.create_marker(spark, f"{root}/{_JOURNAL_FOLDER}/{refresh_id}.begun")
    try:
        run_concurrently(
            spark,
            [
                partial(load_with_retry, table)
                for table in pending
                if table is not APR_MDC_CODE
            ],
        )
    finally:
        if APR_MDC_CODE in pending:
            load_with_retry(APR_MDC_CODE)
    folders.create_marker(spark, f"{root}/{_JOURNAL_FOLDER}/{refresh_id}.ended")
    return [table.name for table in pending]


def check_star(
    spark: SparkSession, root: str, suite: Mapping[str, Sequence[Rule]] = STAR_SUITE
) -> DataFrame:
    """Validate the star schema tables under ``root`` and return one result row per rule in the suite."""
    tables = {
        table.name: table.read(spark, table.under(root))
        for table in STAR_TABLES
        if table.name in suite
    }
    return run_checks(tables, suite)


def refresh_star(
    spark: SparkSession, inputs: RawFiles, root: str, run_id: str | None = None
) -> RefreshResult:
    """Rebuild the star schema under ``root``, then validate the stored tables once all four are written.

    Passing the ``run_id`` of an interrupted run reruns only its unfinished loads. Failed checks do
    not roll back the writes; use ``require_passed`` on the report to enforce a quality gate.
    """
    written_tables = run_loaders(
        spark, build_star_loaders(spark, inputs), root, run_id or uuid.uuid4().hex
    )
    return RefreshResult(written_tables, check_star(spark, root))


def describe_tables(
    spark: SparkSession, root: str, written_tables: Sequence[str]
) -> DataFrame:
    """Return row and distinct key counts per stored table, flagging those in ``written_tables`` as ``redone``."""
    table_stats = [
        table.read(spark, table.under(root)).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS distinct_keys",
            f"{table.name in written_tables} AS redone",
        )
        for table, key in _KEYS.items()
    ]
    return reduce(DataFrame.unionByName, table_stats)
