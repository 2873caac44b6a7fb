"""Entry points for table maintenance on a lake directory."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.plans.lake import Lake
from wardhouse.plans.maintenance import layout
from wardhouse.plans.schemas import DISCHARGE
from wardhouse.sources.scratch import new_scratch_path


def repartition_discharges(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Repartition the stored fact table by year and severity, and return a summary of the output files."""
    source_path = Lake(spark, lake_dir).stored_path(DISCHARGE)
    return layout.repartition_discharges(
        spark, source_path, new_scratch_path(spark, "repartitioned")
    )
