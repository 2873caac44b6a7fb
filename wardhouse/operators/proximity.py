"""Build a proximity graph of locations without enumerating every pair within the radius.

Space is divided into cubic grid cells small enough that any two points in a cell are within the
radius, so each point is linked to its cell's lowest id. Two nearby cells then need only one edge if
any pair of their points is within the radius. Sparse cells are compared point by point. Dense cells
are subdivided, and only the subcells that could still be within the radius are examined further.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions import geo
from wardhouse.sources.scratch import materialize, materialize_with_metric

MAX_DIRECT_COMPARISONS = 1024
# A power of two, so rounding cannot assign a point to a subcell outside its own cell.
SUBDIVISIONS = 4


def _grid_cell(cell_size: float) -> Column:
    return F.expr(geo.axis_struct_sql(f"floor(point.{{axis}} / {cell_size!r}D)")).alias(
        "cube"
    )


def _aggregate_grid_cells(points: DataFrame, cell_size: float) -> DataFrame:
    return points.groupBy(_grid_cell(cell_size)).agg(
        F.min("id").alias("id"),
        F.count("*").alias("sites"),
        F.min("point").alias("sample"),
        geo.bounding_box("point").alias("box"),
    )


def _find_neighbor_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return candidate cell pairs ``one, other`` with ids ``a, b``, including all pairs up to two cells apart.

    The join key is a block four cells wide, so a cell's neighbourhood spans two blocks per axis.
    """
    probes = cells.selectExpr("struct(*) AS one")
    for axis in geo.AXES:
        first_block = f"shiftright(one.cube.{axis} - 2, 2)"
        probes = probes.selectExpr(
            "*", f"explode(array({first_block}, {first_block} + 1)) AS {axis}"
        )
    targets = cells.selectExpr(
        "struct(*) AS other",
        *[f"shiftright(cube.{axis}, 2) AS {axis}" for axis in geo.AXES],
    )
    pairs = probes.join(targets, list(geo.AXES)).filter("one.id < other.id")
    return pairs.selectExpr("one.id AS a", "other.id AS b", "one", "other")


def _expand_cell_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Expand both cells of each pair into their ``content`` values, joining on ``outer_cube``."""
    for side in ("one", "other"):
        pairs = pairs.withColumn("outer_cube", F.col(f"{side}.cube")).join(
            contents, "outer_cube"
        )
        pairs = pairs.withColumn(side, F.col("content")).select(
            "a", "b", "one", "other"
        )
    return pairs


def build_proximity_edges(locations: DataFrame, radius_km: float) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as linking all pairs within the radius.

    ``locations`` has ``id, latitude, longitude``, and an id may have multiple locations. The edge
    count scales with the number of locations, regardless of their density.
    """
    max_chord = geo.chord_km(radius_km)
    cell_size = 0.999 * max_chord / math.sqrt(3)
    points = materialize(
        locations.select(
            "id", geo.to_point("latitude", "longitude").alias("point")
        ).distinct()
    )
    cells = materialize(_aggregate_grid_cells(points, cell_size))
    edges = [
        points.select("id", _grid_cell(cell_size))
        .join(cells.selectExpr("cube", "id AS b"), "cube")
        .select("id", "b")
    ]

    pair_category = (
        F.when(geo.point_distance("one.sample", "other.sample") <= max_chord, "close")
        .when(
            F.expr(f"double(one.sites) * other.sites <= {MAX_DIRECT_COMPARISONS}"),
            "sparse",
        )
        .otherwise("crowded")
    )
    pairs = _find_neighbor_cell_pairs(cells)
    while True:
        candidates = pairs.filter(
            geo.box_distance("one.box", "other.box") <= max_chord
        ).withColumn("verdict", pair_category)
        pairs, dense_pair_count = materialize_with_metric(
            candidates, F.expr("count_if(verdict = 'crowded')")
        )
        close_pairs = pairs.filter("verdict = 'close'").select("a", "b")
        cell_points = points.select(_grid_cell(cell_size), "point").toDF(
            "outer_cube", "content"
        )
        point_pairs = _expand_cell_pairs(
            pairs.filter("verdict = 'sparse'"), cell_points
        )
        edges += [
            close_pairs,
            point_pairs.filter(geo.point_distance("one", "other") <= max_chord).select(
                "a", "b"
            ),
        ]
        if not dense_pair_count:
            return reduce(DataFrame.union, edges).toDF("a", "b")

        cell_size /= SUBDIVISIONS
        parent_cell = geo.axis_struct_sql(
            f"(cube.{{axis}} - pmod(cube.{{axis}}, {SUBDIVISIONS})) DIV {SUBDIVISIONS}"
        )
        subcells = materialize(
            _aggregate_grid_cells(points, cell_size).selectExpr(
                f"{parent_cell} AS outer_cube", "struct(*) AS content"
            )
        )
        pairs = _expand_cell_pairs(
            pairs.filter("verdict = 'crowded'").join(
                close_pairs, ["a", "b"], "left_anti"
            ),
            subcells,
        )
