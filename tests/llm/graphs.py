"""Brute-force reference implementation of connected components."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
