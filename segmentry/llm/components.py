"""Distributed connected components for graphs of any size. Edges are never collected to the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from segmentry.operators.joins import lookup_join
from segmentry.operators.materialize import freeze


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Within a task, reduce the edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges as long columns ``node`` and ``other``.

    Roots themselves are omitted. Following Liu and Tarjan (2019), each iteration makes a node's smallest neighbour
    its parent, moves its other edges to the parents of their endpoints, and points it at its grandparent. Path
    lengths halve per iteration and the edge count never grows. Both sides of each join are plain shuffles, so
    adaptive query execution can split the skewed partition of a high-degree root.
    """

    def orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
        return greatest(src, dst).alias("node"), least(src, dst).alias("other")

    node = col("node")
    other = col("other")
    parent = col("parent")
    edges = freeze(
        edges_df.filter(node != other).select(*orient_edge(node, other)).distinct()
    )
    while True:
        edges = edges.filter(node != other).select(node, other)
        parents = freeze(edges.groupBy(node).agg(F.min(other).alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        new_endpoints = orient_edge(
            when(other == parent, node).otherwise(parent), coalesce("above", other)
        )
        moved = (other != parent) | col("above").isNotNull()
        edges = freeze(joined.groupBy(*new_endpoints).agg(F.max(moved).alias("moved")))
        if edges.filter("moved").isEmpty():
            return parents.withColumnRenamed("parent", "root")


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, value_col: str
) -> DataFrame:
    """Replace ``value_col`` with its minimum per component. ``nodes`` must be materialized, one row per ``node``."""
    roots = connected_components(edges)
    members = roots.unionByName(
        roots.select(col("root").alias("node"), "root").distinct()
    )
    members = freeze(members.join(nodes.select("node", value_col), "node"))
    component_mins = freeze(
        members.groupBy("root").agg(F.min(value_col).alias("least"))
    )
    mins = lookup_join(members.select("node", "root"), [component_mins], ["root"]).drop(
        "root"
    )
    return freeze(
        nodes.join(mins, "node", "left")
        .withColumn(value_col, coalesce("least", value_col))
        .drop("least")
    )
