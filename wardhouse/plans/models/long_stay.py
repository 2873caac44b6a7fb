"""Predict the probability that a stay exceeds a week, using logistic regression on case and admission features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.plans.models.training import (
    FIRST_SCORED_YEAR,
    select_distinct_lines,
    fit_and_save,
    prepare_model_lines,
)
from wardhouse.plans.schemas import LINE_KEY, SEVERITY

LONG_STAY_DAYS = 7

_CATEGORICAL_FEATURES = ("apr_drg_code", SEVERITY, "age_group", "type_of_admission")


def _prepare_examples(raw: DataFrame, year_filter: str) -> DataFrame:
    lines = (
        prepare_model_lines(raw)
        .filter(year_filter)
        .withColumn("long_stay", F.col("days") > LONG_STAY_DAYS)
    )
    return select_distinct_lines(
        lines, [*_CATEGORICAL_FEATURES, "long_stay"], "long_stay IS NOT NULL"
    )


def train_long_stay_model(
    raw: DataFrame, path: str, before_year: int = FIRST_SCORED_YEAR
) -> None:
    """Train on lines with a known length of stay before ``before_year``, and save the model to a new ``path``."""
    weighted_examples = (
        _prepare_examples(raw, f"discharge_year < {before_year}")
        .groupBy(*_CATEGORICAL_FEATURES, F.expr("double(long_stay) AS label"))
        .agg(F.expr("double(count(*)) AS weight"))
    )
    classifier = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    fit_and_save(
        weighted_examples, classifier, path, _CATEGORICAL_FEATURES, prior_labels=(0, 1)
    )


def predict_long_stay(
    raw: DataFrame, path: str, from_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Score lines with a known length of stay from ``from_year`` onwards, using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(
        _prepare_examples(raw, f"discharge_year >= {from_year}")
    )
    return scored.select(
        *LINE_KEY,
        "long_stay",
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )
