"""A denormalized discharge table with dimension attributes, for analysts who work in SQL."""

from pyspark.sql import DataFrame

from wardhouse.operators.joins import star_join
from wardhouse.plans.schemas import DISCHARGE, STAR_TABLES
from wardhouse.plans.star import dimensions
from wardhouse.sources.tables import Table

_LABELS = (*dimensions.FACILITY_LABELS, *dimensions.DRG_LABELS, *dimensions.MDC_LABELS)
WIDE_DISCHARGE = Table(
    "wide_discharge", {**DISCHARGE.columns, **dict.fromkeys(_LABELS, "string")}
)


def publish_wide_table(
    facts: DataFrame,
    facilities: DataFrame,
    drg_codes: DataFrame,
    mdc_codes: DataFrame,
    target: str,
) -> DataFrame:
    """Write the facts joined to all three dimensions, and register all five tables as temp views.

    Uses inner joins without deduplication; ``reconcile_star`` reports the resulting row loss and fan-out.
    """
    # The facility dimension may be too large to broadcast. Join it first to keep the long code
    # descriptions out of its shuffle.
    joined = star_join(
        facts,
        [
            dimensions.facility_dimension(facilities),
            dimensions.drg_dimension(drg_codes),
            dimensions.mdc_dimension(mdc_codes),
        ],
    )
    wide_df = WIDE_DISCHARGE.replace(joined, target)
    for table, df in zip(
        (*STAR_TABLES, WIDE_DISCHARGE),
        (facts, facilities, drg_codes, mdc_codes, wide_df),
    ):
        df.createOrReplaceTempView(table.name)
    return wide_df
