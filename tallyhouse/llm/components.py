"""Distributed connected components for graphs too large for one machine.

Alternates the large-star and small-star steps from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Each step is a per-node minimum, partially aggregated before the
shuffle, and a join that adaptive query execution can split, so the edges of a high-degree node are
never concentrated in one task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.storage.scratch import TemporaryFolder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``root``, the smallest reachable node.

    Root nodes are omitted from the result. Self-loops and edges with a null endpoint are ignored.
    """
    spark = edges.sparkSession
    valid_edges = edges.toDF("one", "other").filter("one <> other")
    links = valid_edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    folder = TemporaryFolder(spark, "links")
    links = folder.store(links.distinct())
    while not _is_star_forest(links):
        previous_folder = folder
        folder = TemporaryFolder(spark, "links")
        links = folder.store(_small_star(_large_star(links)).distinct())
        previous_folder.remove()
    return links.toDF("node", "root")


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on pairs of rows within one task.

    ``roots`` maps each row to the first row of its component and is updated in place.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, minima, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges), "high")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0
