"""Geospatial proximity between facilities. Rows without an id or valid coordinates are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.geo import has_valid_coordinates
from wardhouse.operators.graph import connected_components
from wardhouse.operators.nearest import find_nearest_neighbors
from wardhouse.operators.proximity import build_proximity_edges
from wardhouse.sources.scratch import materialize, materialize_result

HOSPITAL = "Hospital"
CAMPUS_RADIUS_KM = 0.25


def _filter_valid_locations(facilities: DataFrame) -> DataFrame:
    return facilities.filter(
        F.col("id").isNotNull() & has_valid_coordinates("latitude", "longitude")
    )


def nearest_hospital(facilities: DataFrame) -> DataFrame:
    """Find each facility's nearest hospital, excluding itself, with no distance limit; null if there is none."""
    locations = _filter_valid_locations(facilities)
    nearest = find_nearest_neighbors(
        locations, locations.filter(F.col("description") == HOSPITAL)
    )
    return (
        locations.select("id")
        .distinct()
        .join(nearest.withColumnRenamed("nearest_id", "hospital_id"), "id", "left")
    )


def facility_campuses(
    facilities: DataFrame, radius_km: float = CAMPUS_RADIUS_KM
) -> DataFrame:
    """Link facilities at most ``radius_km`` apart and label each connected component with its smallest id."""
    locations = _filter_valid_locations(facilities)
    members = materialize_result(
        facilities.sparkSession,
        lambda: connected_components(build_proximity_edges(locations, radius_km)),
    ).toDF("id", "campus_id")
    campus_sizes = materialize(members.groupBy("campus_id").count())
    return (
        locations.select("id")
        .distinct()
        .join(members.join(campus_sizes, "campus_id"), "id", "left")
        .selectExpr(
            "id", "nvl(campus_id, id) AS campus_id", "nvl(count, 1) AS campus_size"
        )
    )
