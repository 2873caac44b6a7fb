"""Row-level and batch-level quality gates that validate discharges before they are visible to readers."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.checks import Rule, check_range, run_checks
from wardhouse.operators.execution import filter_without_recompute
from wardhouse.plans.maintenance.line_ledger import (
    BatchesWithDuplicates,
    aggregate_line_blocks,
)
from wardhouse.plans.schemas import DISCHARGE, LINE_KEY, RAW_DISCHARGES
from wardhouse.plans.star import rules
from wardhouse.plans.star.convert import to_discharges
from wardhouse.session import run_concurrently
from wardhouse.sources.published import PublishedTable
from wardhouse.sources.scratch import materialize, materialize_with_metric
from wardhouse.sources.tables import Table

BATCH_RULES = {
    "charges_ok": rules.CHARGES_RULE,
    "costs_ok": rules.COSTS_RULE,
    "drg_ok": rules.DRG_RULE,
    "mdc_ok": rules.MDC_RULE,
}

QUARANTINE = Table(
    "quarantine",
    {
        **LINE_KEY,
        **{
            rule.column: DISCHARGE.columns[rule.column]
            for rule in rules.DISCHARGE_RULES
        },
        "failed_columns": "string",
        "raw": f"struct<{RAW_DISCHARGES.schema}>",
    },
)
BATCH_VERDICTS = Table(
    "batch_verdicts",
    {
        "batch_id": "bigint",
        "row_count": "bigint",
        **dict.fromkeys([*BATCH_RULES, "published"], "boolean"),
    },
)
HELD_BATCHES = Table("held_batches", RAW_DISCHARGES.columns)


class QuarantineResult(NamedTuple):
    """The stored fact and quarantine tables from row-level validation, and the quality report on the facts."""

    facts: DataFrame
    quarantine: DataFrame
    report: DataFrame


def quarantine_discharges(raw: DataFrame, root: str) -> QuarantineResult:
    """Overwrite the fact table under ``root`` with the rows that pass validation, and quarantine the rest.

    Quarantined rows include their ``failed_columns`` and ``raw`` fields so they can be corrected
    and reloaded. Nulls do not count as violations.
    """
    failures = [F.when(rule.broken(), rule.column) for rule in rules.DISCHARGE_RULES]
    checked = to_discharges(
        raw, keep=[*LINE_KEY, F.struct(*RAW_DISCHARGES.columns).alias("raw")]
    )
    checked = checked.withColumn("failed_columns", F.concat_ws(",", *failures))
    valid_rows = filter_without_recompute(
        checked.select(*DISCHARGE.columns, "failed_columns"), "failed_columns = ''"
    )
    invalid_rows = filter_without_recompute(
        checked.select(*QUARANTINE.columns), "failed_columns <> ''"
    )
    facts, quarantine = run_concurrently(
        raw.sparkSession,
        [
            partial(DISCHARGE.replace, valid_rows, DISCHARGE.under(root)),
            partial(QUARANTINE.replace, invalid_rows, QUARANTINE.under(root)),
        ],
    )
    return QuarantineResult(
        facts, quarantine, run_checks({DISCHARGE.name: facts}, rules.DISCHARGE_SUITE)
    )


def published_discharges(root: str) -> PublishedTable:
    """Return the fact table that ``publish_checked_batches`` maintains under ``root``."""
    return PublishedTable(DISCHARGE, f"{root}/published_discharge")


def _evaluate_batch_rules(
    df: DataFrame, batch_rules: Mapping[str, Rule], *aggregations: Column
) -> DataFrame:
    return (
        df.groupBy("batch_id")
        .agg(
            *aggregations,
            *[rule.passed().alias(name) for name, rule in batch_rules.items()],
        )
        .withColumn("published", reduce(and_, map(F.col, batch_rules)))
    )


def validate_batches_and_find_duplicates(
    raw: DataFrame,
) -> tuple[DataFrame, BatchesWithDuplicates]:
    """Return each batch's verdict and the accepted batches that contain duplicate lines, in a single scan."""
    # The violation count is null for an all-null block, so a batch fails if a column is null in all its blocks.
    violation_counts = [
        F.sum(rule.broken().cast("int")).alias(name)
        for name, rule in BATCH_RULES.items()
    ]
    zero_violation_rules = {name: check_range(name, 0, 0) for name in BATCH_RULES}
    blocks = aggregate_line_blocks(
        to_discharges(raw, keep=list(LINE_KEY)),
        F.expr("count(*) AS row_count"),
        *violation_counts,
    )
    verdicts = _evaluate_batch_rules(
        blocks,
        zero_violation_rules,
        F.expr("sum(row_count) AS row_count"),
        F.expr("any(crowded) AS crowded"),
    )
    # Rows with a null batch ID are never quarantined, regardless of their verdict.
    needs_dedup = F.expr("crowded AND (published OR batch_id IS NULL)")
    verdicts, dedup_batch_count = materialize_with_metric(
        verdicts, F.count_if(needs_dedup)
    )
    return verdicts, BatchesWithDuplicates(
        verdicts.filter(needs_dedup), dedup_batch_count
    )


def quarantine_failed_batches(
    raw: DataFrame, root: str, verdicts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write batch verdicts and failed batches under ``root``; return the verdicts and the remaining raw rows.

    Pass precomputed ``verdicts`` to avoid an extra scan of the rows.
    """
    if verdicts is None:
        verdicts = _evaluate_batch_rules(
            to_discharges(raw, keep=["batch_id"]),
            BATCH_RULES,
            F.expr("count(*) AS row_count"),
        )
    verdicts = BATCH_VERDICTS.replace(verdicts, BATCH_VERDICTS.under(root))
    # Both outputs join against only the failed batch IDs, which are usually few enough to broadcast.
    failed_batch_ids = materialize(verdicts.filter("NOT published").select("batch_id"))
    HELD_BATCHES.write(
        raw.join(failed_batch_ids, "batch_id", "left_semi"), HELD_BATCHES.under(root)
    )
    return verdicts, raw.join(failed_batch_ids, "batch_id", "left_anti")


def publish_checked_batches(raw: DataFrame, root: str) -> DataFrame:
    """Publish the batches that pass all four rules, quarantine the others in full, and return the verdicts.

    Publishing is the last step and is atomic, so readers see the previous fact table until it
    completes. After that, reports on the lake at ``root`` read the published facts.
    """
    verdicts, accepted_rows = quarantine_failed_batches(raw, root)
    published_discharges(root).publish(to_discharges(accepted_rows))
    return verdicts
