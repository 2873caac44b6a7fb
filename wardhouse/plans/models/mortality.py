"""Impute mortality risk using multinomial logistic regression on severity, age and MDC."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.plans.models.training import (
    FIRST_SCORED_YEAR,
    select_distinct_lines,
    fit_and_save,
    prepare_model_lines,
)
from wardhouse.plans.schemas import LINE_KEY, MORTALITY_RISKS, SEVERITY
from wardhouse.plans.star.convert import known_risk

_CATEGORICAL_FEATURES = (SEVERITY, "age_group", "apr_mdc_code")


def _prepare_examples(raw: DataFrame, before_year: int, training: bool) -> DataFrame:
    lines = prepare_model_lines(raw).withColumn(
        "known_risk", known_risk(F.col("apr_risk_of_mortality"))
    )
    is_training_row = (
        f"(known_risk IS NOT NULL AND discharge_year < {before_year}) IS TRUE"
    )
    return select_distinct_lines(
        lines,
        [*_CATEGORICAL_FEATURES, "discharge_year", "known_risk"],
        f"({is_training_row}) = {training}",
    )


def train_risk_model(
    raw: DataFrame, path: str, before_year: int = FIRST_SCORED_YEAR
) -> None:
    """Train on labelled lines before ``before_year``, and save the model to a new ``path``."""
    label = F.array_position(F.lit(list(MORTALITY_RISKS)), F.col("known_risk")) - 1.0
    weighted_examples = (
        _prepare_examples(raw, before_year, training=True)
        .groupBy(*_CATEGORICAL_FEATURES, label.alias("label"))
        .agg(F.expr("double(count(*)) AS weight"))
    )
    classifier = LogisticRegression(
        weightCol="weight", regParam=1e-3, tol=1e-4, family="multinomial"
    )
    fit_and_save(
        weighted_examples,
        classifier,
        path,
        _CATEGORICAL_FEATURES,
        prior_labels=range(len(MORTALITY_RISKS)),
    )


def impute_mortality_risk(
    raw: DataFrame, path: str, from_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict mortality risk for lines missing a label or year, and for all lines from ``from_year`` onwards.

    Where ``known_risk`` is present, it can be compared with the prediction to evaluate the model on unseen data.
    """
    scored = PipelineModel.load(path).transform(
        _prepare_examples(raw, from_year, training=False)
    )
    predicted_risk = F.get(
        F.lit(list(MORTALITY_RISKS)), F.col("prediction").cast("int")
    )
    return scored.select(
        *LINE_KEY, "known_risk", predicted_risk.alias("predicted_risk")
    )
