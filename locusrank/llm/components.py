"""Distributed and task-local connected components for graphs with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from locusrank.plans.joins import broadcast_if_small, lookup
from locusrank.plans.scratch import compact_partitions, materialize, release

_EDGE_BYTES = 48


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest id reachable from it.

    The smallest node of each component is omitted from the result.

    Edges point from the larger id to the smaller, and a node's parent is its smallest neighbour. Each iteration moves
    every edge to the parents of its endpoints and points each node at its grandparent (Liu and Tarjan, 2019). The edge
    count never increases, and a component of n nodes converges in O(log^2 n) iterations.
    """
    edges, metrics = _materialize_edges(
        _deduplicate_edges(
            edge_list.toDF("node", "component").withColumn("moved", lit(True))
        )
    )
    while metrics["moved"]:
        previous_edges = edges
        size_bytes = _EDGE_BYTES * metrics["edges"]
        parents = broadcast_if_small(
            edges.groupBy(col("node").alias("child")).agg(F.min("component")),
            size_bytes,
        )
        with_parents = lookup(edges, parents.toDF("node", "parent"), "node", "left")
        with_parents = lookup(
            with_parents, parents.toDF("component", "onward"), "component", "left"
        )
        is_parent_edge = col("component") == col("parent")
        updated_edges = with_parents.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("node"),
            coalesce("onward", "component").alias("component"),
            (~is_parent_edge | col("onward").isNotNull()).alias("moved"),
        )
        edges, metrics = _materialize_edges(
            compact_partitions(_deduplicate_edges(updated_edges), size_bytes)
        )
        release(previous_edges)
    return edges


def find_local_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the component root of each id, given edges between the indices in ``left`` and ``right``.

    Linking each id to its root preserves the components with at most one edge per id, whatever the input edge count.
    """
    roots = np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return ids[roots]


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("node") != col("component"))
        .groupBy(
            greatest("node", "component").alias("node"),
            least("node", "component").alias("component"),
        )
        .agg(bool_or("moved").alias("moved"))
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    observation = Observation()
    observed = edges.observe(
        observation, count("*").alias("edges"), count_if("moved").alias("moved")
    )
    return materialize(observed.drop("moved")), observation.get
