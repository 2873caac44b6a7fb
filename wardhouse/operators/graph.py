"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.sources.scratch import materialize, materialize_with_metric

JUMPS_PER_PASS = 3


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` and the number of ``hops`` to it along ``parent`` links.

    The input must have one row per node, including every parent. Nodes whose path leads into a cycle
    are excluded. Uses pointer jumping: each node's pointer is replaced by its ancestor's pointer,
    so every iteration multiplies the depth covered.
    """
    pointers = materialize(
        nodes.selectExpr(
            "node",
            "nvl(parent, node) AS ancestor",
            "bigint(parent IS NOT NULL) AS hops",
            "parent IS NULL AS done",
        )
    )
    covered_depth, max_depth = 0, 0
    # Depths are contiguous, so if no node resolves at the covered depth, only cycles remain.
    while max_depth == covered_depth:
        next_pointers = pointers.toDF(
            "ancestor", "next_ancestor", "next_hops", "next_done"
        )
        unresolved = pointers.filter("NOT done")
        for _ in range(JUMPS_PER_PASS):
            unresolved = unresolved.join(next_pointers, "ancestor").selectExpr(
                "node",
                "next_ancestor AS ancestor",
                "hops + next_hops AS hops",
                "next_done AS done",
            )
        updated_pointers = pointers.filter("done").unionByName(unresolved)
        pointers, max_depth = materialize_with_metric(
            updated_pointers, F.expr("max(if(done, hops, NULL))")
        )
        covered_depth = (covered_depth + 1) * (JUMPS_PER_PASS + 1) - 1
    return pointers.filter("done").selectExpr("node", "ancestor AS root", "hops")


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``a, b`` with its ``component``, the smallest reachable node.

    Self-loops are ignored. Each iteration links every node to its smallest lower neighbour and
    contracts the resulting trees to single nodes, so the graph at least halves every two iterations.
    """
    edges, edge_count = materialize_with_metric(
        _canonicalise_edges(edges), F.count("*")
    )
    contractions = []
    while edge_count:
        endpoints = edges.selectExpr(
            "stack(2, b, a, a, NULL) AS (node, lower_neighbour)"
        )
        roots = find_roots(
            endpoints.groupBy("node").agg(F.min("lower_neighbour").alias("parent"))
        ).drop("hops")
        contractions.append(roots)
        # Drop edges to a node's own root first, so the hub of a star does not skew the second join.
        remaining_edges = edges.join(roots.toDF("b", "root_b"), "b").filter(
            "a <> root_b"
        )
        contracted = remaining_edges.join(roots.toDF("a", "root_a"), "a").selectExpr(
            "root_a AS a", "root_b AS b"
        )
        edges, edge_count = materialize_with_metric(
            _canonicalise_edges(contracted).distinct(), F.count("*")
        )

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for roots in reversed(contractions):
        joined = roots.join(labels.toDF("root", "component"), "root", "left")
        labels = joined.selectExpr("node", "nvl(component, root) AS component")
    return labels
