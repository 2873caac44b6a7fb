"""Networks of facilities that share a root site in the ownership hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.graph import find_roots
from wardhouse.plans.reports.headline import facility_costs
from wardhouse.sources.scratch import materialize


def facility_networks(register: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each registered facility's root site, hop count to that root, and total network costs.

    A facility's parent is its smallest registered main site id, excluding self-references.
    If the parent chain leads to a cycle, there is no root and all three results are null.
    """
    raw_edges = register.filter("facility_id <> ''").selectExpr(
        "facility_id AS node", "main_site_id AS parent"
    )
    nodes = materialize(raw_edges.select("node").distinct())
    edges = raw_edges.filter("parent <> node").join(
        nodes.toDF("parent"), "parent", "left_semi"
    )
    parents = (
        nodes.unionByName(edges, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    roots = find_roots(parents).selectExpr(
        "node AS facility_id", "root AS top_site_id", "int(hops) AS hops"
    )
    costs = (
        facility_costs(facts)
        .join(roots, "facility_id")
        .groupBy("top_site_id")
        .agg(F.expr("sum(cents) / 100 AS network_costs"))
    )
    members = roots.join(materialize(costs), "top_site_id", "left")
    return nodes.toDF("facility_id").join(members, "facility_id", "left")
