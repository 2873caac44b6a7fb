"""Billing anomaly detection, used to prioritize facilities for audit.

Scoring uses two baselines. First, each case is compared with the mean for its DRG and severity, and
the residuals are averaged into per-facility signals. Each signal is then standardized by its median
and spread across facilities. Means for small facilities are noisy, so they are shrunk towards the
median to keep a few outlier cases from putting a facility at the top of the ranking.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardhouse.operators.ordered import magnitude_bucket, with_running_totals
from wardhouse.plans.models.training import select_distinct_lines, prepare_model_lines
from wardhouse.plans.schemas import SEVERITY
from wardhouse.plans.star.dimensions import facility_dimension
from wardhouse.sources.scratch import materialize

# Per-case measures. Severity is compared within the DRG only, to detect upcoding.
_MEASURES = {
    "charges": "ln(total_charges)",
    "markup": "ln(total_charges) - ln(total_costs)",
    "stay": "log1p(days)",
    "severity": f"double({SEVERITY})",
}
# Inflating only some bills barely changes the mean markup, but it increases the variance.
SIGNALS = (*_MEASURES, "markup_spread")

_IQR_IN_SIGMAS = 1.349
_MIN_SPREAD = 0.01
# A facility's baseline weight grows with its case count but saturates, so no single facility dominates.
_FACILITY_WEIGHT = "ceil(1000 * discharge_count / (discharge_count + 30))"


def _prepare_cases(raw: DataFrame) -> DataFrame:
    keys = ["facility_id", "apr_drg_code", SEVERITY]
    conditions = [
        "facility_id IS NOT NULL AND apr_drg_code IS NOT NULL AND days IS NOT NULL",
        f"{SEVERITY} BETWEEN 1 AND 4",
        *[
            f"{amount} > 0 AND {amount} < double('Infinity')"
            for amount in ("total_charges", "total_costs")
        ],
    ]
    lines = select_distinct_lines(
        prepare_model_lines(raw),
        [*keys, "days", "total_charges", "total_costs"],
        " AND ".join(conditions),
    )
    return lines.selectExpr(
        *keys, *[f"{measure} AS {name}" for name, measure in _MEASURES.items()]
    )


def _compute_facility_signals(cases: DataFrame) -> DataFrame:
    """Compute each facility's signals, with the standard deviation of its case residuals as ``<signal>_noise``."""
    drg_window = "OVER (PARTITION BY apr_drg_code)"
    case_baselines = (
        cases.groupBy("apr_drg_code", SEVERITY)
        .agg(
            F.expr("count(*) AS cases"),
            *[F.avg(name).alias(f"usual_{name}") for name in _MEASURES],
        )
        .withColumn(
            "usual_severity",
            F.expr(
                f"sum(cases * usual_severity) {drg_window} / sum(cases) {drg_window}"
            ),
        )
    )
    return (
        cases.join(materialize(case_baselines), ["apr_drg_code", SEVERITY])
        .groupBy("facility_id")
        .agg(
            F.expr("count(*) AS discharge_count"),
            *[F.expr(f"avg({name} - usual_{name}) AS {name}") for name in _MEASURES],
            *[
                F.expr(f"stddev({name} - usual_{name}) AS {name}_noise")
                for name in _MEASURES
            ],
        )
        .selectExpr(
            "*", "markup_noise AS markup_spread", "markup_noise AS markup_spread_noise"
        )
    )


def _compute_signal_baselines(signals: DataFrame) -> Row:
    """Compute the weighted quartiles of each signal and its noise across all facilities.

    Signals are logarithms or severities, so rounding bounds the number of distinct values to count.
    """
    columns = [*SIGNALS, *[f"{name}_noise" for name in SIGNALS]]
    quartiles = [
        f"percentile(round({name}, 3), array(0.25, 0.5, 0.75), {_FACILITY_WEIGHT}) AS {name}"
        for name in columns
    ]
    return signals.selectExpr(*quartiles).first()


def _robust_z_score(signal: str, baselines: Row) -> Column:
    q1, median, q3 = baselines[signal] or (0, 0, 0)
    _, noise, _ = baselines[f"{signal}_noise"] or (0, 0, 0)
    spread = max((q3 - q1) / _IQR_IN_SIGMAS, _MIN_SPREAD)
    credibility = f"discharge_count / (discharge_count + {(noise / spread) ** 2}D)"
    return F.expr(f"nvl(({signal} - {median}D) / {spread}D * {credibility}, 0)")


def unusual_billing(raw: DataFrame, facilities: DataFrame) -> DataFrame:
    """Rank facilities by ``anomaly_score``, using only complete cases with positive charges and costs.

    Each ``<signal>_deviation`` is in standard deviations, and the score is their Euclidean norm.
    ``main_reason`` names the largest deviation, e.g. ``high markup``. IDs missing from ``facilities`` have no name.
    """
    signals = materialize(_compute_facility_signals(materialize(_prepare_cases(raw))))
    baselines = _compute_signal_baselines(signals)
    deviations = {
        f"{name}_deviation": _robust_z_score(name, baselines) for name in SIGNALS
    }
    reasons = [
        f"struct(abs({column}) AS size, if({column} < 0, 'low {name}', 'high {name}') AS reason)"
        for name, column in zip(SIGNALS, deviations)
    ]
    scored = signals.withColumns(deviations).selectExpr(
        "*",
        f"sqrt({' + '.join(f'pow({column}, 2)' for column in deviations)}) AS anomaly_score",
        f"greatest({', '.join(reasons)}).reason AS main_reason",
        "1L AS facilities",
    )
    sort_key = -F.col("anomaly_score")
    ranked = with_running_totals(
        scored,
        [],
        [sort_key, "facility_id"],
        magnitude_bucket(sort_key),
        ["facilities"],
    )
    return (
        facility_dimension(facilities)
        .label(ranked, "facility_name", "facility_description")
        .selectExpr(
            "nvl(facilities_before, 0) + 1 AS audit_rank",
            "facility_id",
            "facility_name",
            "facility_description",
            "discharge_count",
            "anomaly_score",
            "main_reason",
            *deviations,
        )
    )
