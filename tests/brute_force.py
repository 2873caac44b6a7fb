"""Brute-force reference implementations for checking the library's optimised searches."""

import math


def components(edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def distance_km(start, end):
    """Return the haversine distance in kilometres between two ``(latitude, longitude)`` pairs."""
    delta_lat = math.radians(end[0] - start[0])
    delta_lon = math.radians(end[1] - start[1])
    cos_product = math.cos(math.radians(start[0])) * math.cos(math.radians(end[0]))
    return (
        2
        * 6371
        * math.asin(
            min(
                1,
                math.sqrt(
                    math.sin(delta_lat / 2) ** 2
                    + cos_product * math.sin(delta_lon / 2) ** 2
                ),
            )
        )
    )
