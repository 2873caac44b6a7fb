"""Shared training utilities for the line-level models.

The features are a few codes and labels, so training data is aggregated into one weighted row per
combination. The source lines are scanned once, and the optimizer iterates over the small aggregate.
Features are hashed, so no vocabulary is needed and null or unseen values have no effect.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.execution import filter_without_recompute
from wardhouse.plans.schemas import LINE_KEY
from wardhouse.plans.star.convert import to_discharges
from wardhouse.sources.scratch import materialize

# Earlier years are used for training; this year and later ones are scored.
FIRST_SCORED_YEAR = 2014

# The export's top-coded length of stay, and the number of days substituted for it.
OPEN_ENDED_STAY = "120 +"
OPEN_ENDED_DAYS = 120

HASHED_FEATURES = 2**14
PRIOR_WEIGHT = 1e-3


def prepare_model_lines(raw: DataFrame) -> DataFrame:
    """Convert raw lines, keeping ``type_of_admission`` and adding ``days`` (length of stay, null if unknown)."""
    lines = to_discharges(raw, keep=[*LINE_KEY, "type_of_admission", "length_of_stay"])
    stay_days = F.col("days_of_stay")
    return lines.withColumn(
        "days",
        F.when(stay_days >= 0, stay_days).when(
            F.col("length_of_stay") == OPEN_ENDED_STAY, OPEN_ENDED_DAYS
        ),
    )


def select_distinct_lines(
    lines: DataFrame, columns: Sequence[str], condition: str
) -> DataFrame:
    """Select the line key and ``columns`` from lines matching ``condition``, dropping duplicates."""
    return filter_without_recompute(
        lines.select(*LINE_KEY, *columns), condition
    ).distinct()


def fit_and_save(
    weighted_examples: DataFrame,
    estimator: Estimator,
    path: str,
    categorical_features: Sequence[str],
    numeric_features: Sequence[str] = (),
    prior_labels: Sequence[float] = (),
) -> PipelineModel:
    """Fit an estimator to rows with features, ``label`` and ``weight``, and save the model at ``path``.

    Each of ``prior_labels`` adds a row with null features and negligible weight, so the model can
    be fitted and covers every class even with little or no training data.
    """
    prior_rows = weighted_examples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([float(label) for label in prior_labels])).alias("label"),
        F.lit(PRIOR_WEIGHT).alias("weight"),
    )
    hasher = FeatureHasher(
        inputCols=[*categorical_features, *numeric_features],
        categoricalCols=list(categorical_features),
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    # Rebalance to minimize the file count, and so the number of tasks per optimizer iteration.
    weighted_examples = materialize(
        weighted_examples.unionByName(prior_rows, allowMissingColumns=True).hint(
            "rebalance"
        )
    )
    model = Pipeline(stages=[hasher, estimator]).fit(weighted_examples)
    model.save(path)
    return model
