"""Cluster facilities into peer groups by MDC case mix, using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.operators.ordered import with_running_totals
from wardhouse.session import run_concurrently
from wardhouse.sources.scratch import (
    materialize,
    materialize_with_metric,
    new_scratch_path,
)

RESTARTS = 3


def _compute_case_mixes(facts: DataFrame, min_discharges: int) -> DataFrame:
    group_keys = ["facility_id", "apr_mdc_code"]
    return (
        facts.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .count()
        .withColumn(
            "discharge_count", F.sum("count").over(Window.partitionBy("facility_id"))
        )
        .filter(F.col("discharge_count") >= min_discharges)
        .selectExpr(*group_keys, "discharge_count", "count / discharge_count AS share")
    )


def _build_sparse_vectors(
    case_mixes: DataFrame, feature_indices: DataFrame, num_features: int
) -> DataFrame:
    """Build each facility's ``features`` by writing its case mix in MLlib's vector format and reading it back."""
    vector_expr = f"struct(0Y AS type, {num_features} AS size, entries.coordinate AS indices, entries.share AS values) AS features"
    path = new_scratch_path(case_mixes.sparkSession, "mixes")
    (
        case_mixes.join(feature_indices, "apr_mdc_code")
        .groupBy("facility_id")
        .agg(F.expr("sort_array(collect_list(struct(coordinate, share))) AS entries"))
        .selectExpr("facility_id", vector_expr)
        .write.parquet(path)
    )
    schema = StructType().add("facility_id", "string").add("features", VectorUDT())
    return case_mixes.sparkSession.read.schema(schema).parquet(path)


def _assign_groups(case_mixes: DataFrame, groups: int) -> DataFrame:
    codes = case_mixes.selectExpr("apr_mdc_code", "1L AS codes").distinct()
    indexed_codes = with_running_totals(
        codes, [], ["apr_mdc_code"], F.left("apr_mdc_code", F.lit(2)), ["codes"]
    )
    feature_indices = indexed_codes.selectExpr(
        "apr_mdc_code", "int(nvl(codes_before, 0)) AS coordinate"
    )
    feature_indices, num_features = materialize_with_metric(
        feature_indices, F.count("*")
    )
    if not num_features:
        return case_mixes.selectExpr("facility_id", "0 AS peer_group")
    vectors = _build_sparse_vectors(case_mixes, feature_indices, num_features)
    estimators = [
        KMeans(k=groups, seed=seed, maxIter=50, predictionCol="peer_group")
        for seed in range(RESTARTS)
    ]
    models = run_concurrently(
        case_mixes.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select("facility_id", "peer_group")


def facility_peer_groups(
    facts: DataFrame, groups: int = 6, min_discharges: int = 30
) -> DataFrame:
    """Return the ``peer_group`` and distance to its centroid for each facility with at least ``min_discharges``."""
    case_mixes = materialize(_compute_case_mixes(facts, min_discharges))
    assignments = _assign_groups(case_mixes, groups)
    clustered_mixes = case_mixes.join(assignments, "facility_id")
    centroids = materialize(
        clustered_mixes.groupBy("peer_group", "apr_mdc_code")
        .agg(F.sum("share").alias("shares"))
        .join(assignments.groupBy("peer_group").count(), "peer_group")
        .selectExpr("peer_group", "apr_mdc_code", "shares / count AS centre")
        .selectExpr(
            "*", "sum(centre * centre) OVER (PARTITION BY peer_group) AS squared_length"
        )
    )
    # Start from the centroid's squared norm to account for codes that the facility does not have.
    squared_distance = "max(squared_length) + sum(share * (share - 2 * centre))"
    return (
        clustered_mixes.join(centroids, ["peer_group", "apr_mdc_code"])
        .groupBy("facility_id", "discharge_count", "peer_group")
        .agg(F.expr(f"sqrt(greatest({squared_distance}, 0)) AS centre_distance"))
    )
