"""Case-mix-adjusted comparisons between facilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.execution import (
    repartition_for_compute,
    filter_without_recompute,
)
from wardhouse.plans.reports.amounts import count_and_cents, select_positive_amounts
from wardhouse.plans.schemas import SEVERITY
from wardhouse.sources.scratch import materialize, materialize_with_metric

CELLS_PER_TASK = 25_000


def case_mix_index(facts: DataFrame) -> DataFrame:
    """Compute each facility's case-mix index and case-mix-adjusted mean cost.

    A case's weight is the mean cost of its DRG and severity divided by the mean cost of all cases,
    so an index of 1 is an average mix.
    """
    case_keys = ["apr_drg_code", SEVERITY]
    mean_cents = F.expr("sum(cents) / sum(discharge_count) AS usual_cents")
    costs = select_positive_amounts(facts, "total_costs", "facility_id", *case_keys)
    costs = materialize(
        costs.groupBy("facility_id", *case_keys).agg(*count_and_cents())
    )
    expected_cents = F.expr(
        "sum(discharge_count * usual_cents) / sum(discharge_count) AS expected_cents"
    )
    return (
        costs.join(materialize(costs.groupBy(*case_keys).agg(mean_cents)), case_keys)
        .groupBy("facility_id")
        .agg(
            F.expr("sum(discharge_count) AS discharges"),
            F.expr("sum(cents) AS cents"),
            expected_cents,
        )
        .withColumn(
            "case_mix_index", F.col("expected_cents") / costs.agg(mean_cents).scalar()
        )
        .selectExpr(
            "facility_id",
            "discharges AS discharge_count",
            "case_mix_index",
            "cents / discharges / 100 AS mean_costs",
            "mean_costs / case_mix_index AS adjusted_costs",
        )
    )


def stay_versus_expected(facts: DataFrame) -> DataFrame:
    """Compare observed and expected length of stay per facility, matching on DRG, severity and age group.

    The expected stay is the leave-one-out mean: subtracting a facility's totals from its peer group's
    avoids a pairwise facility join. Cases that no other facility treats are excluded.
    """
    stays = facts.select(
        "facility_id", "apr_drg_code", SEVERITY, "age_group", "days_of_stay"
    )
    facility_totals = materialize(
        filter_without_recompute(
            stays,
            "facility_id IS NOT NULL AND apr_drg_code IS NOT NULL AND days_of_stay >= 0",
        )
        .groupBy("facility_id", "apr_drg_code", SEVERITY, "age_group")
        .agg(F.expr("count(*) AS stays"), F.expr("sum(days_of_stay) AS days"))
        .selectExpr(
            "facility_id",
            f"struct(apr_drg_code, {SEVERITY}, age_group) AS peers",
            "stays",
            "days",
        )
    )
    peer_totals = facility_totals.groupBy("peers").agg(
        F.expr("sum(stays) AS all_stays"), F.expr("sum(days) AS all_days")
    )
    return (
        facility_totals.join(materialize(peer_totals), "peers")
        .filter("all_stays > stays")
        .groupBy("facility_id")
        .agg(
            F.expr("sum(stays) AS discharge_count"),
            F.expr("sum(days) AS observed_days"),
            F.expr(
                "sum((all_days - days) / (all_stays - stays) * stays) AS expected_days"
            ),
        )
        .selectExpr("*", "try_divide(observed_days, expected_days) AS stay_ratio")
    )


def _update_weights(weighted_totals: DataFrame) -> DataFrame:
    # A facility's case-mix index divided by its mean charge equals its total weight divided by its total charges.
    facility_window = "OVER (PARTITION BY facility_id)"
    relative_value = f"cents * sum(discharge_count * relative_weight) {facility_window} / sum(cents) {facility_window} AS value"
    return (
        weighted_totals.selectExpr(
            "apr_drg_code", "discharge_count AS facts", relative_value
        )
        .groupBy("apr_drg_code")
        .agg(
            F.expr("sum(facts) AS discharge_count"),
            F.expr("sum(value) / sum(facts) AS relative_weight"),
        )
    )


def drg_relative_weights(facts: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute DRG weights from charges, adjusted for facility price levels (hospital-specific relative values).

    Each charge is divided by its facility's mean charge and multiplied by its case-mix index.
    Indexes start at 1, then weights and indexes are updated alternately. Each iteration
    keeps the mean over all facts at 1, so the weights need no rescaling.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    charges = select_positive_amounts(
        facts, "total_charges", "facility_id", "apr_drg_code"
    )
    totals = charges.groupBy("facility_id", "apr_drg_code").agg(*count_and_cents())
    totals, row_count = materialize_with_metric(totals, F.count("*"))
    # Cache the totals partitioned and sorted by facility: no further shuffle or sort is needed if the weights are broadcast.
    totals = (
        repartition_for_compute(totals, "facility_id", tasks=row_count / CELLS_PER_TASK)
        .sortWithinPartitions("facility_id")
        .persist()
    )
    try:
        weighted_totals = totals.selectExpr("*", "1D AS relative_weight")
        for _ in range(iterations):
            weights = materialize(_update_weights(weighted_totals))
            weighted_totals = totals.join(
                weights.drop("discharge_count"), "apr_drg_code"
            )
        return weights
    finally:
        totals.unpersist()
