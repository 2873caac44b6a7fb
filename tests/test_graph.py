"""Test the graph operators against results computed in plain Python."""

import random

from tests.brute_force import components
from tests.comparison import assert_same_rows
from wardhouse.operators.graph import connected_components, find_roots


def test_find_roots_handles_long_chains_stars_and_cycles(spark, many_partitions):
    chain = {node: node - 1 if node else None for node in range(300)}
    star = dict.fromkeys(range(1000, 1200), 5)
    cycles = {
        2000: 2001,
        2001: 2000,
        2002: 2000,
        **{3000 + step: 3000 + (step + 1) % 16 for step in range(16)},
    }
    parents = chain | star | cycles | {4000: None}
    result_df = find_roots(
        spark.createDataFrame(list(parents.items()), "node int, parent int")
    )
    expected = (
        [(node, 0, node) for node in chain]
        + [(node, 0, 6) for node in star]
        + [(4000, 4000, 0)]
    )
    assert_same_rows(result_df.collect(), expected)


def test_find_roots_terminates_when_graph_has_only_cycles(spark):
    assert (
        find_roots(
            spark.createDataFrame([(1, 2), (2, 1)], "node int, parent int")
        ).collect()
        == []
    )


def test_connected_components_handles_paths_stars_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(500, 600)]]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ] * 2
    result_df = connected_components(
        spark.createDataFrame([*edges, (7777, 7777)], "a int, b int")
    )
    assert_same_rows(
        result_df.collect(),
        list(components((a, b) for a, b in edges if a != b).items()),
    )
