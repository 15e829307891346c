"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In practice it
converges in a logarithmic number of iterations regardless of graph diameter, and the edge count
never grows. Each step is an aggregation and a join, so high-degree nodes benefit from map-side
aggregation and Spark's skew join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import look_up
from pitwall.sources.scratch import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with the smallest node in its ``component``.

    Add a self-loop to include an isolated node. The result is materialised in ``scratch``.
    """
    nodes = input_edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = input_edges.filter("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    with Scratch(input_edges.sparkSession, "components") as iteration_scratch:
        while True:
            edges = iteration_scratch.pin(_small_star(_large_star(edges)))
            if _has_converged(edges):
                break
        labelled_nodes = nodes.join(edges, F.col("node") == F.col("high"), "left")
        return scratch.pin(
            labelled_nodes.select("node", F.coalesce("low", "node").alias("component"))
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = look_up(
        edges, _min_neighbours(edges), F.col("low") == F.col("node"), "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them, keeping only its edge to that one."""
    joined = look_up(edges, _min_neighbours(edges), F.col("high") == F.col("node"))
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, downward)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("downward").alias("down"), F.count("*").alias("total")
    )
    return degrees.filter("down > 0 AND total > 1").isEmpty()
