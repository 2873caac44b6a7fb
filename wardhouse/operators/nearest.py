"""Exact geospatial nearest-neighbour search at any distance, without a cross join.

Targets are sorted along a space-filling curve and packed into a bounding-box tree with ``FAN_OUT``
children per node. Each query point descends the tree with one join per level, pruning nodes whose
box cannot beat the best target found so far. Nodes are formed by count rather than by area, so
dense regions cost no more than sparse ones.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions import geo
from wardhouse.operators.execution import repartition_for_compute
from wardhouse.operators.ranking import top_n_per_group
from wardhouse.sources.scratch import materialize, materialize_with_metric

LEVEL_BITS = 4
FAN_OUT = 2**LEVEL_BITS

# Keep boxes up to a millimetre beyond the best distance, so rounding errors cannot drop a tie.
TOLERANCE_KM = 1e-6

_QUERY_POINT_COLUMNS = ("latitude", "longitude", "id")


def _get_distinct_points(locations: DataFrame) -> DataFrame:
    longitude = geo.canonical_longitude("latitude", "longitude").alias("longitude")
    deduplicated = locations.select("id", "latitude", longitude).distinct()
    return deduplicated.withColumn("point", geo.to_point("latitude", "longitude"))


def _assign_curve_index(targets: DataFrame) -> tuple[DataFrame, int]:
    """Return the targets with a ``slot`` index that increases in Z-order, and the maximum possible index."""
    # Among co-located targets only the lowest id can match, or the second lowest if the query has that id.
    eligible = top_n_per_group(
        _get_distinct_points(targets), ["latitude", "longitude"], ["id"], 2
    ).drop("place")
    indexed = eligible.orderBy(
        geo.z_order("latitude", "longitude"), "latitude", "longitude"
    ).selectExpr(
        "*",
        "bigint(spark_partition_id()) AS part",
        f"monotonically_increasing_id() % {2**33} AS offset",
    )
    indexed, maxima = materialize_with_metric(
        indexed, F.expr("array(nvl(max(part), 0), nvl(max(offset), 0))")
    )
    num_partitions = maxima[0] + 1
    partition_size = maxima[1] + 1
    return (
        indexed.withColumn("slot", F.expr(f"part * {partition_size} + offset")),
        num_partitions * partition_size - 1,
    )


def _build_bounding_box_tree(targets: DataFrame, num_levels: int) -> DataFrame:
    """Compute each tree node's bounding box and its targets with the lowest and highest id.

    Keeping both provides a fallback when one of them has the query's own id.
    """
    return materialize(
        targets.withColumn("level", F.expr(f"explode(sequence(1, {num_levels}))"))
        .groupBy("level", F.expr(f"shiftright(slot, level * {LEVEL_BITS}) AS slot"))
        .agg(
            geo.bounding_box("point").alias("box"),
            F.expr("min(struct(id, point)) AS lowest"),
            F.expr("max(struct(id, point)) AS highest"),
        )
    )


def _expand_child_nodes(frontier: DataFrame) -> DataFrame:
    return frontier.withColumn(
        "slot",
        F.expr(f"explode(sequence(slot * {FAN_OUT}, (slot + 1) * {FAN_OUT} - 1))"),
    )


def _prune_candidates(frontier: DataFrame, nodes: DataFrame) -> DataFrame:
    return (
        frontier.join(nodes, "slot")
        .withColumn("sample", F.expr("if(lowest.id <> id, lowest, highest)"))
        .filter("sample.id <> id")
        .select(
            *frontier.columns,
            geo.distance_to_box("point", "box").alias("at_least"),
            geo.point_distance("point", "sample.point").alias("at_most"),
        )
        .withColumn(
            "best", F.min("at_most").over(Window.partitionBy(*_QUERY_POINT_COLUMNS))
        )
        .filter(f"at_least <= best + {TOLERANCE_KM}")
        .select(*frontier.columns)
    )


def find_nearest_neighbors(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """For each id in ``queries``, return the ``nearest_id`` among targets with a different id and its ``distance_km``.

    Both inputs have ``id, latitude, longitude``, and an id may have multiple locations. Ties are
    broken by lowest id. Ids with no other target are excluded.
    """
    targets, max_index = _assign_curve_index(targets)
    num_levels = math.ceil(max_index.bit_length() / LEVEL_BITS) - 1
    frontier = repartition_for_compute(
        _get_distinct_points(queries), *_QUERY_POINT_COLUMNS
    ).withColumn("slot", F.expr("0L"))
    if num_levels > 0:
        tree = _build_bounding_box_tree(targets, num_levels)
        for level in range(num_levels, 0, -1):
            frontier = _prune_candidates(
                _expand_child_nodes(frontier), tree.filter(f"level = {level}")
            )

    distance = geo.great_circle_km(
        "latitude", "longitude", "target.latitude", "target.longitude"
    )
    return (
        _expand_child_nodes(frontier)
        .join(
            targets.selectExpr("slot", "struct(id, latitude, longitude) AS target"),
            "slot",
        )
        .filter("target.id <> id")
        .groupBy("id")
        .agg(
            F.min(F.struct(distance.alias("distance_km"), "target.id")).alias("nearest")
        )
        .selectExpr("id", "nearest.id AS nearest_id", "nearest.distance_km")
    )
