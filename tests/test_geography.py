"""Test nearest-hospital search and campus clustering against brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from tests.brute_force import components, distance_km
from tests.comparison import assert_same_rows
from wardhouse.operators.proximity import build_proximity_edges
from wardhouse.plans.facilities.geography import facility_campuses, nearest_hospital

SCHEMA = "id string, description string, latitude double, longitude double"
DEGREES_PER_METRE = 1 / 111_195


def random_coordinates(rng, count, latitude, longitude, extent_metres):
    extent_degrees = extent_metres * DEGREES_PER_METRE
    return [
        (
            latitude + rng.uniform(0, extent_degrees),
            longitude + rng.uniform(0, extent_degrees),
        )
        for _ in range(count)
    ]


def test_nearest_hospital_handles_global_points_and_dense_clusters(
    spark, many_partitions
):
    rng = random.Random(4)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(250)]
    points += (
        random_coordinates(rng, 400, 38, -127, 3)
        + random_coordinates(rng, 200, 38, -127, 50_000)
        + [(10.0, 10.0)] * 300
    )
    points += [(5.0, 179.999), (5.0, -179.998), (89.999, 3.0), (89.998, -170.0)] * 2
    rows = [
        (f"{rng.randrange(900)}", rng.choice(["Hospital", "Clinic"]), *point)
        for point in points
    ]
    hospitals = [row for row in rows if row[1] == "Hospital"]
    expected = {}
    for facility_id, _, *point in rows:
        nearest = min(
            (distance_km(point, hospital[2:]), hospital[0])
            for hospital in hospitals
            if hospital[0] != facility_id
        )
        expected[facility_id] = min(expected.get(facility_id, nearest), nearest)
    result_df = nearest_hospital(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(
        result_df.collect(),
        [
            (facility_id, hospital_id, distance)
            for facility_id, (distance, hospital_id) in expected.items()
        ],
    )


def test_single_hospital_has_no_neighbour_and_is_found_from_antipode(spark):
    rows = [("h", "Hospital", 40.0, 10.0)] * 2 + [("far", None, -40.0, -170.0)]
    invalid_rows = [
        ("zero", "Hospital", 0.0, 0.0),
        ("swapped", "Hospital", -127.0, 38.0),
        (None, "Hospital", 1.0, 1.0),
    ]
    result = sorted(
        map(
            tuple,
            nearest_hospital(
                spark.createDataFrame(rows + invalid_rows, SCHEMA)
            ).collect(),
        )
    )
    assert result == [
        ("far", "h", pytest.approx(20015.087, abs=1e-3)),
        ("h", None, None),
    ]


def test_facility_campuses_handles_chains_dense_clusters_and_boundary_distances(spark):
    rng = random.Random(5)
    points = random_coordinates(rng, 250, 38, -127, 4000) + [
        (1 + 249 * step * DEGREES_PER_METRE, 1.0) for step in range(25)
    ]
    points += [(5.0, 179.9995), (5.0, -179.9995), (89.9995, 0.0), (89.9995, 180.0)]
    # Pairs of dense clusters separated by just under or just over the distance threshold.
    for longitude, gap in enumerate([244, 247, 249, 250.1, 255], start=20):
        points += random_coordinates(rng, 90, 0.5, longitude, 20)
        points += random_coordinates(
            rng, 90, 0.5 + (20 + gap) * DEGREES_PER_METRE, longitude, 20
        )
    rng.shuffle(points)
    rows = [(str(index), None, *point) for index, point in enumerate(points)]
    rows += [("bridge", None, 5.0, 179.9995), ("bridge", None, 1.0, 1.0)]

    campus_labels = components(
        (a[0], b[0]) for a in rows for b in rows if distance_km(a[2:], b[2:]) <= 0.25
    )
    sizes = Counter(campus_labels.values())
    result_df = facility_campuses(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(
        result_df.collect(),
        [
            (facility_id, label, sizes[label])
            for facility_id, label in campus_labels.items()
        ],
    )


def test_dense_cluster_yields_about_one_edge_per_point(spark):
    rows = [
        (str(index), None, *point)
        for index, point in enumerate(
            random_coordinates(random.Random(6), 5000, 38, -127, 300)
        )
    ]
    assert build_proximity_edges(
        spark.createDataFrame(rows, SCHEMA), 0.25
    ).count() < 2 * len(rows)
