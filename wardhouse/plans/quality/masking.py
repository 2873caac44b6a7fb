"""A k-anonymous discharge extract for broad release: each quasi-identifier combination covers at least 11 lines."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.plans.maintenance.line_ledger import deduplicate_lines
from wardhouse.plans.schemas import DISCHARGE
from wardhouse.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from wardhouse.sources.tables import Table

log = logging.getLogger(__name__)

# Columns that could re-identify a patient, in masking order. The year is never masked.
QUASI_IDENTIFIERS = ("race", "gender", "age_group", "facility_id", "discharge_year")
SUPPRESSED_LEVEL = len(QUASI_IDENTIFIERS)
MIN_GROUP_LINES = 11

MASKED_DISCHARGE = Table("masked_discharge", {"mask_level": "int", **DISCHARGE.columns})


class MaskedExtract(NamedTuple):
    """The stored extract, the released line count per mask level, and the suppressed line count."""

    rows: DataFrame
    released: list[int]
    withheld: int


def _compute_mask_levels(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return ``count`` and ``mask_level`` per quasi-identifier combination, using only aggregated counts."""
    groups = (
        lines.groupBy(*QUASI_IDENTIFIERS)
        .count()
        .withColumn("mask_level", F.when(F.col("count") >= min_lines, 0))
    )
    unassigned_count = F.sum(F.when(F.col("mask_level").isNull(), F.col("count")))
    # Every window's partition keys include those of the last window, so one shuffle serves them all.
    groups = groups.repartition(*QUASI_IDENTIFIERS[SUPPRESSED_LEVEL - 2 :])
    for level in range(1, SUPPRESSED_LEVEL - 1):
        meets_threshold = (
            unassigned_count.over(Window.partitionBy(*QUASI_IDENTIFIERS[level:]))
            >= min_lines
        )
        groups = groups.withColumn(
            "mask_level", F.coalesce("mask_level", F.when(meets_threshold, level))
        )
    # Groups at the last level span all facilities and are too large for a window partition.
    groups = materialize(groups)
    yearly_counts = materialize(
        groups.groupBy(F.col("discharge_year").alias("year")).agg(
            unassigned_count.alias("waiting")
        )
    )
    last_level = F.when(F.col("waiting") >= min_lines, SUPPRESSED_LEVEL - 1).otherwise(
        SUPPRESSED_LEVEL
    )
    joined = groups.join(yearly_counts, F.expr("discharge_year <=> year"))
    return joined.withColumn("mask_level", F.coalesce("mask_level", last_level))


def publish_masked_extract(
    lines: DataFrame, output_path: str, min_lines: int = MIN_GROUP_LINES
) -> MaskedExtract:
    """Write deduplicated lines, nulling the fewest ``QUASI_IDENTIFIERS`` needed for groups of at least ``min_lines``.

    Level n masks the first n quasi-identifiers. A line is released at the lowest level at which
    enough not-yet-released lines share its unmasked values, and is suppressed if no level qualifies.
    The output row order depends only on the published values.
    """
    identifier_struct = F.struct(*QUASI_IDENTIFIERS).alias("traits")
    join_conditions = [
        F.col(name).eqNullSafe(F.col("traits")[name]) for name in QUASI_IDENTIFIERS
    ]
    level_counts = F.array(
        *(
            F.expr(f"nvl(sum(if(mask_level = {level}, count, 0)), 0)")
            for level in range(SUPPRESSED_LEVEL + 1)
        )
    )
    with scratch_scope(lines.sparkSession):
        deduplicated = materialize(deduplicate_lines(lines).select(*DISCHARGE.columns))
        levels = _compute_mask_levels(deduplicated, min_lines).select(
            identifier_struct, "count", "mask_level"
        )
        levels, (*released_counts, suppressed_count) = materialize_with_metric(
            levels, level_counts
        )
        masked = (
            deduplicated.join(
                levels.filter(F.col("mask_level") < SUPPRESSED_LEVEL), join_conditions
            )
            .withColumns(
                {
                    name: F.when(F.col("mask_level") <= index, F.col(name))
                    for index, name in enumerate(QUASI_IDENTIFIERS)
                }
            )
            .select(*MASKED_DISCHARGE.columns)
        )
        rebalanced = masked.hint("rebalance", *masked.columns).sortWithinPartitions(
            *masked.columns
        )
        published = MASKED_DISCHARGE.replace(rebalanced, output_path)
    log.info(
        "Released %s lines at mask levels 0 to %d and withheld %d",
        released_counts,
        SUPPRESSED_LEVEL - 1,
        suppressed_count,
    )
    return MaskedExtract(published, released_counts, suppressed_count)
