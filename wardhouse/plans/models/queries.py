"""Entry points for training and applying the models on a lake directory."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.plans.lake import Lake
from wardhouse.plans.models import billing, costs, long_stay, mortality, peer_groups
from wardhouse.plans.schemas import RAW_DISCHARGES
from wardhouse.sources.scratch import new_scratch_path


def predict_costs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Train the cost model on earlier years, save it, and score the latest year."""
    raw = Lake(spark, lake_dir).read(RAW_DISCHARGES)
    model_path = new_scratch_path(spark, "cost_model")
    costs.train_cost_model(raw, model_path)
    return costs.predict_costs(raw, model_path)


def predict_long_stay(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Train the long-stay (over a week) classifier on earlier years, save it, and score the latest year."""
    raw = Lake(spark, lake_dir).read(RAW_DISCHARGES)
    model_path = new_scratch_path(spark, "long_stay_model")
    long_stay.train_long_stay_model(raw, model_path)
    return long_stay.predict_long_stay(raw, model_path)


def impute_mortality_risk(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Train the mortality risk model on labelled lines from earlier years, save it, and score all other lines."""
    raw = Lake(spark, lake_dir).read(RAW_DISCHARGES)
    model_path = new_scratch_path(spark, "risk_model")
    mortality.train_risk_model(raw, model_path)
    return mortality.impute_mortality_risk(raw, model_path)


def facility_peer_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cluster facilities into six peer groups by MDC case mix."""
    return peer_groups.facility_peer_groups(Lake(spark, lake_dir).discharges)


def unusual_billing(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank facilities for audit by anomalies in charges, markup, length of stay and severity."""
    lake = Lake(spark, lake_dir)
    return billing.unusual_billing(lake.read(RAW_DISCHARGES), lake.facilities)
