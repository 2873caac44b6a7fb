"""Predict the expected cost of a discharge.

Log cost is a linear function of DRG, severity, length of stay and year, plus a per-facility offset
(``level``). There are too many facilities to fit as coefficients, so the offsets are stored in a table.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.plans.models.training import (
    FIRST_SCORED_YEAR,
    select_distinct_lines,
    fit_and_save,
    prepare_model_lines,
)
from wardhouse.plans.schemas import LINE_KEY, SEVERITY
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import Table

FACILITY_LEVELS = Table("facility_levels", {"facility_id": "string", "level": "double"})

# Shrink each facility's offset as if it had this many extra cases with zero residual.
SHRINKAGE_CASES = 5
# Clamp the trend to this many years from the first scored year, to limit extrapolation on invalid years.
TREND_YEARS = 20
PRIOR_COSTS = (1_000, 100_000)

_CATEGORICAL_FEATURES = ("apr_drg_code", SEVERITY, "stay_band")
_NUMERIC_FEATURES = ("trend",)


def _prepare_examples(raw: DataFrame, year_filter: str) -> DataFrame:
    columns = [
        "facility_id",
        "apr_drg_code",
        SEVERITY,
        "days",
        "discharge_year",
        "total_costs",
    ]
    has_valid_cost = "total_costs > 0 AND total_costs < double('Infinity')"
    return select_distinct_lines(
        prepare_model_lines(raw).filter(year_filter), columns, has_valid_cost
    ).selectExpr(
        "*",
        "nvl(int(4 * log1p(days)), -1) AS stay_band",
        f"greatest(-{TREND_YEARS}, least(discharge_year - {FIRST_SCORED_YEAR}D, {TREND_YEARS})) AS trend",
    )


def train_cost_model(
    raw: DataFrame, path: str, before_year: int = FIRST_SCORED_YEAR
) -> None:
    """Train on lines with positive costs before ``before_year``, and save the model to a new ``path``."""
    features = [*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES]
    examples = _prepare_examples(raw, f"discharge_year < {before_year}")
    examples = materialize(
        examples.selectExpr("facility_id", *features, "ln(total_costs) AS label")
    )
    weighted_examples = examples.groupBy(*features).agg(
        F.expr("avg(label) AS label"), F.expr("double(count(*)) AS weight")
    )
    regression = LinearRegression(
        weightCol="weight", regParam=1e-3, tol=1e-4, solver="l-bfgs"
    )
    priors = [math.log(cost) for cost in PRIOR_COSTS]
    model = fit_and_save(
        weighted_examples,
        regression,
        f"{path}/regression",
        _CATEGORICAL_FEATURES,
        _NUMERIC_FEATURES,
        priors,
    )

    offset = F.expr(
        f"sum(label - prediction) / (count(*) + {SHRINKAGE_CASES}) AS level"
    )
    FACILITY_LEVELS.write(
        model.transform(examples).groupBy("facility_id").agg(offset),
        FACILITY_LEVELS.under(path),
    )


def predict_costs(
    raw: DataFrame, path: str, from_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Score lines with positive costs from ``from_year`` onwards, using the model saved at ``path``."""
    facility_offsets = FACILITY_LEVELS.read(
        raw.sparkSession, FACILITY_LEVELS.under(path)
    )
    return (
        PipelineModel.load(f"{path}/regression")
        .transform(_prepare_examples(raw, f"discharge_year >= {from_year}"))
        .join(facility_offsets, "facility_id", "left")
        .selectExpr(
            *LINE_KEY,
            "total_costs",
            "exp(prediction + nvl(level, 0)) AS predicted_costs",
        )
    )
